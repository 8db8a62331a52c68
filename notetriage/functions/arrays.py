"""General-purpose array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it.

    An expression inside an array lambda is re-evaluated for every element, and the optimizer may
    inline a named column there. Binding the value to a lambda variable avoids both problems.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression for use in a ``select`` so that it is evaluated exactly once per row.

    Predicate pushdown copies a regular column's entire expression into a downstream filter.
    Generator output is never inlined this way.
    """
    return F.explode(F.array(value))


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into one column per field, evaluating it once as in ``with_pushdown_barrier``."""
    return F.inline(F.array(struct))


def array_sum(numbers: Column) -> Column:
    """Sum an array's elements in order as a double, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
