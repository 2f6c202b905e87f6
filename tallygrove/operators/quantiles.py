"""Approximate quantiles per group, with one row per group and percentile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.lanes import merge_salt

# A KLL sketch of this size takes under 1 MB. It is exact up to that many values; beyond that, its normalized
# rank error is below 0.0001 with 99% confidence.
_SKETCH_SIZE = 1 << 15


def approximate_quantiles(
    df: DataFrame, key: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``percent_point``, the exact ``value_count`` and the approximate ``quantile`` for each group.

    ``value_col`` names a column of doubles, and each quantile is one of the group's values. Each task
    aggregates its values into one sketch per group, so only sketches are shuffled.
    """
    sketches_df = (
        df.filter(F.col(value_col).isNotNull())
        .select(key, value_col, merge_salt())
        .groupBy(key, "lane")
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_double(value_col, _SKETCH_SIZE).alias("sketch"),
        )
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles_df = sketches_df.groupBy(key).agg(
        F.sum("value_count").alias("value_count"),
        F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE), probabilities
        ).alias("quantiles"),
    )
    exploded_df = quantiles_df.select(
        key, "value_count", F.posexplode("quantiles").alias("position", "quantile")
    )
    percentile = F.get(F.lit(list(percentiles)), "position")
    return exploded_df.select(
        key, percentile.alias("percent_point"), "value_count", "quantile"
    )
