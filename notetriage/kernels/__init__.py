"""Python kernels that process whole Arrow or NumPy batches inside Spark tasks.

Spark has no hash lookup inside an array lambda, and it interprets those lambdas element by element.
N-gram counting and broadcast dictionary lookups are about ten times faster here.

These modules are pickled by value and shipped with each job, so executors need NumPy and PyArrow but
not this package. They must therefore not import anything else from it.
"""

from pyspark import cloudpickle

from notetriage.kernels import (
    faults,
    keywords,
    ngrams,
    phrases,
    portions,
    sieve,
    words,
)

for _module in (faults, keywords, ngrams, phrases, portions, sieve, words):
    cloudpickle.register_pickle_by_value(_module)
