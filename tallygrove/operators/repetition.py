"""Replicate rows an integer number of times in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.session import get_shuffle_partitions

COPIES_PER_BLOCK = 10_000

_FIRST_COPY_COLUMN = "_first_copy"


def repeat_rows(
    df: DataFrame, num_copies: Column, most: int, block_copies: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a 1-based ``copy_no``.

    ``num_copies`` must be between 1 and ``most``. A row with too many copies for one task is first split into
    blocks, which are distributed across partitions.
    """
    if most <= block_copies:
        return df.withColumn(
            "copy_no",
            F.explode(F.sequence(F.lit(1).cast("bigint"), num_copies.cast("bigint"))),
        )
    # Set the partition count explicitly, or adaptive query execution would coalesce these few rows into one partition.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    blocks_df = _explode_blocks(df, num_copies, block_copies).repartition(
        num_partitions, _FIRST_COPY_COLUMN, *df.columns
    )
    return _explode_copies(blocks_df, num_copies, block_copies)


def repeat_in_order(
    df: DataFrame, num_copies: Column, key: str, num_partitions: int
) -> DataFrame:
    """Repeat rows like ``repeat_rows``, with deterministic partitioning and ordering based on the unique ``key``.

    Only one row per block of copies is shuffled.
    """
    blocks_df = _explode_blocks(df, num_copies, COPIES_PER_BLOCK).repartition(
        num_partitions, key, _FIRST_COPY_COLUMN
    )
    return _explode_copies(
        blocks_df.sortWithinPartitions(key, _FIRST_COPY_COLUMN),
        num_copies,
        COPIES_PER_BLOCK,
    )


def _explode_blocks(df: DataFrame, num_copies: Column, block_copies: int) -> DataFrame:
    start, stop, step = (
        F.lit(value).cast("bigint") for value in (1, num_copies, block_copies)
    )
    return df.withColumn(_FIRST_COPY_COLUMN, F.explode(F.sequence(start, stop, step)))


def _explode_copies(
    blocks_df: DataFrame, num_copies: Column, block_copies: int
) -> DataFrame:
    last_copy = F.least(
        F.col(_FIRST_COPY_COLUMN) + (block_copies - 1), num_copies.cast("bigint")
    )
    return blocks_df.withColumn(
        "copy_no", F.explode(F.sequence(_FIRST_COPY_COLUMN, last_copy))
    ).drop(_FIRST_COPY_COLUMN)
