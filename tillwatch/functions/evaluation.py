"""Prevent Spark from re-evaluating expensive column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(column: Column | str) -> Column:
    """Evaluate a column only once per row. Pass the result directly to ``withColumn`` or ``select``.

    Predicate pushdown inlines a column's full expression into every filter that references it,
    including inferred filters. A generator blocks this, while filters on other columns can still
    be pushed down.
    """
    return explode(array(column))
