"""Salting for two-stage aggregation of sketches from a large number of tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def merge_salt() -> Column:
    """Return the salt column ``lane``. Group by it first so that no single task has to merge every sketch."""
    return (F.spark_partition_id() % _SALT_BUCKETS).alias("lane")
