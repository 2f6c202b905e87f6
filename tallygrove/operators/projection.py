"""An optimization barrier that prevents an expensive projection from being recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_projection_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, preventing downstream operators from re-evaluating the column expressions.

    Predicate pushdown inlines a projection's expressions into the filter once per reference, so a filter
    on five fields of a split line splits it five times. Spark does not push filters through a generator,
    even one that yields a single row. Nothing is shuffled or persisted.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
