"""Helpers to avoid repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row. Use with ``withColumn``.

    The optimizer inlines a column's expression into every filter that references it, so a document would be
    re-parsed for each predicate. Wrapping the expression in a generator acts as an optimization barrier.
    """
    return explode(array(expr))
