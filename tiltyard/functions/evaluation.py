"""Helpers that stop Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate the expression only once per row. Use it as a top-level column in a ``select``.

    Predicate pushdown inlines a column's expression into every filter on that column. Spark cannot inline
    through a generator, so the expression is wrapped in a single-element array and exploded.
    """
    return F.explode(F.array(expression))
