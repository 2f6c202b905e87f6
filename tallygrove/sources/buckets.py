"""A published table hash-bucketed on one key, so that updating a few keys rewrites only their buckets.

Each version writes the buckets it changes, plus a manifest mapping every bucket to the version that stores its rows.
Reading the whole table, or only the buckets for some keys, is a plain scan of those directories.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygrove.session import estimate_size_bytes
from tallygrove.sources.filesystem import StorePath
from tallygrove.sources.versions import Version

BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table stored as part ``name`` of a versioned output. Rows with a null ``key`` go to bucket 0."""

    spark: SparkSession
    name: str
    key: str
    schema: StructType

    def create(self, df: DataFrame, version: Version) -> None:
        """Write the full table, deriving the number of buckets from its estimated size."""
        num_buckets = min(
            max(ceil(estimate_size_bytes(df) / BUCKET_BYTES), 1), MAX_BUCKETS
        )
        self._write(df, [None] * num_buckets, version)

    def buckets_of(self, keys_df: DataFrame, version: Version) -> list[int]:
        """Return the buckets that the keys in ``keys_df`` hash to, whether or not those keys exist in the table."""
        num_buckets = len(version.borrowed(self.name))
        if num_buckets == 1:
            return [0]
        return [
            row.bucket
            for row in keys_df.select(self._bucket(num_buckets)).distinct().collect()
        ]

    def read(self, version: Version, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the given ``buckets``, or all buckets by default."""
        manifest = version.borrowed(self.name)
        bucket_ids = range(len(manifest)) if buckets is None else buckets
        paths = [
            f"{version.part_of(manifest[bucket], self.name)}/bucket={bucket}"
            for bucket in bucket_ids
            if manifest[bucket]
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        buckets: Iterable[int],
        base_version: Version,
        version: Version,
    ) -> None:
        """Write ``df`` as the contents of ``buckets`` in ``version``, reusing other buckets from ``base_version``."""
        manifest = list(base_version.borrowed(self.name))
        for bucket in buckets:
            manifest[bucket] = None
        self._write(df, manifest, version)

    def _bucket(self, count: int) -> Column:
        hash_bucket = F.when(
            F.col(self.key).isNotNull(),
            1 + F.pmod(F.xxhash64(self.key), F.lit(max(count - 1, 1))),
        )
        return (hash_bucket.otherwise(0) if count > 1 else F.lit(0)).alias("bucket")

    def _write(
        self, df: DataFrame, manifest: list[str | None], version: Version
    ) -> None:
        df = df.select(*self.schema.names, self._bucket(len(manifest)))
        if len(manifest) > 1:
            # Unlike repartition, rebalance can split a hot key's bucket across multiple write tasks.
            df = df.hint("rebalance", "bucket")
        df.write.partitionBy("bucket").parquet(version.part(self.name))
        for bucket_dir in StorePath(self.spark, version.part(self.name)).child_names(
            "bucket=*"
        ):
            manifest[int(bucket_dir.removeprefix("bucket="))] = version.name
        version.borrow(self.name, manifest)
