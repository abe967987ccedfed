"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a ``withColumn`` expression to block predicate pushdown without changing its value.

    Catalyst pushes a filter down by inlining the expression into the predicate. For a UDF or a lambda over a long
    array, that doubles the cost.
    """
    return F.explode(F.array(value))
