"""Global row numbers and running totals without moving the table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrove.session import get_shuffle_partitions
from tallygrove.sources.scratch import ScratchFolder

_RANGE_ID_COLUMN = "_range"


def rank_rows(
    df: DataFrame, order: Sequence[Column], rank_col: str, accumulate: str | None = None
) -> DataFrame:
    """Add ``rank_col``, the 1-based row number of ``df`` sorted by ``order``.

    If ``accumulate`` names a column, which must have no nulls, also add its running total including the
    current row as ``cumulative_<name>`` and its grand total as ``total_<name>``.

    Rows are range-partitioned and numbered in parallel; each range is then offset by the totals of the
    preceding ranges. ``order`` should end in a unique key, so that ties can be split across partitions.
    """
    ranged_df = df.repartitionByRange(*order).withColumn(
        _RANGE_ID_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are resampled on each evaluation, so materialize the result to keep them stable.
    ranged_df = ScratchFolder(df.sparkSession).materialize(ranged_df, "ranges")

    increments = {rank_col: F.lit(1)}
    if accumulate:
        increments[f"cumulative_{accumulate}"] = F.col(accumulate)

    # One row per shuffle partition, regardless of table size.
    totals_df = ranged_df.groupBy(_RANGE_ID_COLUMN).agg(
        *(F.sum(increment).alias(name) for name, increment in increments.items())
    )
    range_window = Window.orderBy(_RANGE_ID_COLUMN)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in increments
    ]
    if accumulate:
        unbounded_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offset_cols.append(
            F.sum(f"cumulative_{accumulate}")
            .over(unbounded_window)
            .alias(f"total_{accumulate}")
        )

    # Hash partitioning on the range id would give some tasks several ranges and others none.
    partitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _RANGE_ID_COLUMN
    )
    running_window = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(
            F.broadcast(totals_df.select(_RANGE_ID_COLUMN, *offset_cols)),
            _RANGE_ID_COLUMN,
        )
        .withColumns(
            {
                name: F.col(name) + F.sum(increment).over(running_window)
                for name, increment in increments.items()
            }
        )
        .drop(_RANGE_ID_COLUMN)
    )
