"""Operators that prepare a text corpus for training language models.

Each module implements one job and has the same layout: a report over the whole table, then the operator
and its executor-side functions, and finally a command that writes the operator's actual output.

Nothing else in the package imports this subpackage. Unless documented otherwise, each operator takes a
DataFrame with the columns ``doc_id`` (an integer) and ``text``, and follows these rules:

* Null text is treated as an empty string, and text is never truncated.
* A report has one row per input row, including duplicate rows and rows with a null ``doc_id``.
* When choosing among documents, a non-null ``doc_id`` always takes precedence over a null one.
* Other columns are ignored. Reports drop them, and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
