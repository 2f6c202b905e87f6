"""Many-to-one joins that salt hot keys to distribute them across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The lookup
table here is usually an aggregate on the join key, which is not shuffled again, so skew is handled by salting.
Spark still broadcasts the table if it estimates it to be small enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallygrove.functions.constants import literal_array
from tallygrove.session import get_broadcast_threshold, estimate_size_bytes

BUCKETS = 4096
MIN_SLICE_ROWS = 25_000

_ID_BYTES = 8
_SLICE = "_slice"
_LOOKUP_KINDS = ("inner", "left", "left_semi", "left_anti")


def _bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))


@dataclass(frozen=True)
class KeySkew:
    """The number of salt values (slices) for each skewed hash bucket of the join key."""

    slices: dict[int, int]

    def slices_of(self, key: str) -> Column:
        salt_counts = [self.slices.get(bucket, 1) for bucket in range(BUCKETS)]
        return F.get(literal_array(salt_counts, "int"), _bucket(key))


def measure_key_skew(df: DataFrame, key: str, weight: str | None = None) -> KeySkew:
    """Measure skew by counting rows per hash bucket of ``key``. ``weight`` names a column of precomputed counts.

    No other column is read, and each task emits at most ``BUCKETS`` counts regardless of key cardinality.
    A DataFrame small enough to broadcast cannot overload a task, so its rows are not counted.
    """
    if weight is None and estimate_size_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    ):
        return KeySkew({})
    bucket_counts = dict(
        df.groupBy(_bucket(key)).agg(F.sum(weight or F.lit(1))).collect()
    )
    rows_per_salt = max(MIN_SLICE_ROWS, 2 * sum(bucket_counts.values()) // BUCKETS)
    return KeySkew(
        {
            bucket: ceil(count / rows_per_salt)
            for bucket, count in bucket_counts.items()
            if count > rows_per_salt
        }
    )


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    spread: KeySkew | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with one row per key, like ``df.join(table, key, how)``.

    Rows in a skewed bucket are salted, and the lookup rows for that bucket are replicated once per salt
    value. Pass ``spread`` to reuse skew statistics, possibly from a cheaper DataFrame with the same keys;
    it affects only task balance, never the result. The salt hashes every column of ``df``, so drop unused
    columns first.
    """
    if how not in _LOOKUP_KINDS:
        raise ValueError(f"a lookup is one of {_LOOKUP_KINDS}, not {how!r}")
    if df.schema[key].simpleString() != table.schema[key].simpleString():
        raise TypeError(
            f"{key} must have the same type on both sides to fall into the same bucket"
        )
    spread = spread or measure_key_skew(df, key)
    if not spread.slices:
        return df.join(table, key, how)
    num_salts = spread.slices_of(key)
    # Row content varies the salt within a task, and the partition id varies it for duplicate rows across tasks.
    # Both are stable across retries.
    salted_df = df.withColumn(
        _SLICE, F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    )
    replicated_df = table.withColumn(
        _SLICE, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, _SLICE], how).drop(_SLICE)


def split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that do and do not match ``ids``, a single column of distinct 64-bit ids.

    Spark overestimates the size of a few ids filtered from a large table, and shuffles all of ``df``.
    The ids are therefore counted and broadcast if within the threshold; otherwise this falls back to ``skew_join``.
    The matched side also filters on the id range, so that a scan can skip files and row groups outside it.
    """
    (key_field,) = ids.schema
    if key_field.dataType != LongType():
        raise TypeError(
            f"only 64-bit ids have a known size, and {key_field.name} is {key_field.dataType.simpleString()}"
        )
    id_count, min_id, max_id = ids.agg(
        F.count("*"), F.min(key_field.name), F.max(key_field.name)
    ).first()
    if id_count * _ID_BYTES <= get_broadcast_threshold(df.sparkSession):
        ids, skew = F.broadcast(ids), KeySkew({})
    else:
        skew = measure_key_skew(df, key_field.name)
    in_range_df = df.filter(F.col(key_field.name).between(min_id, max_id))
    return (
        skew_join(in_range_df, ids, key_field.name, "left_semi", skew),
        skew_join(df, ids, key_field.name, "left_anti", skew),
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Return the ``left_semi`` (matched) or ``left_anti`` (unmatched) result of ``split_by_ids``."""
    return dict(zip(("left_semi", "left_anti"), split_by_ids(df, ids), strict=True))[
        how
    ]
