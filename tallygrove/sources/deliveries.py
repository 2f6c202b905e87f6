"""Append-only tables partitioned by delivery, suitable as streaming sources.

Each delivery is written to a staging directory that readers ignore and then renamed, so it appears atomically::

    table/_DELIVERIES
    table/delivery=3f9c.../part-...parquet
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallygrove.errors import SetupError
from tallygrove.sources.filesystem import StorePath

_MARKER = "_DELIVERIES"


def is_delivery_table(spark: SparkSession, table_dir: str) -> bool:
    return StorePath(spark, f"{table_dir}/{_MARKER}").exists()


def append_delivery(df: DataFrame, table_dir: str, source: str) -> DataFrame:
    """Append ``df`` to the table and read the stored delivery back. The append is idempotent per ``source``."""
    spark = df.sparkSession
    if not is_delivery_table(spark, table_dir):
        if StorePath(spark, table_dir).child_names("*"):
            raise SetupError(
                f"{table_dir} holds something other than deliveries; append to a new folder"
            )
        StorePath(spark, f"{table_dir}/{_MARKER}").write_text("")
    path = f"{table_dir}/delivery=d{hashlib.sha256(source.encode()).hexdigest()[:20]}"
    if not StorePath(spark, path).exists():
        staging_path = f"{table_dir}/_incoming-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(staging_path)
        StorePath(spark, staging_path).rename(path)
    return spark.read.schema(df.schema).parquet(path)
