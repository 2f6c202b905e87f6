"""Execution history with a validity interval for each version (SCD Type 2).

Initial rows are version 0 and have a null ``valid_from``. Revisions are deduplicated by execution and timestamp,
keeping the highest revision id, then numbered from 1 in time order. Each version is valid until the next starts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from tallygrove.operators.joins import skew_join, split_by_ids
from tallygrove.schemas import EXECUTIONS, build_schema
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.spending.revisions import EXECUTION_KEY

_VALIDITY_FIELDS = build_schema(
    revision_id=LongType(), valid_from=TimestampNTZType(), valid_to=TimestampNTZType()
)
HISTORY = StructType(
    [*EXECUTIONS, *build_schema(version_no=LongType()), *_VALIDITY_FIELDS]
)


def initialize_history(executions: DataFrame) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in _VALIDITY_FIELDS
    ]
    return executions.select(
        *EXECUTIONS.names, F.lit(0).cast("bigint").alias("version_no"), *null_columns
    )


def extend_history(
    history: DataFrame, revisions: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Merge ``revisions`` into ``history``, recomputing only the affected executions."""
    new_revisions = revisions.filter(
        F.col(EXECUTION_KEY).isNotNull()
    ).withColumnRenamed("revised_at", "valid_from")
    affected_ids = scratch.materialize(
        new_revisions.select(EXECUTION_KEY).distinct(), "ids"
    )
    affected, unaffected = split_by_ids(history, affected_ids)
    existing_revisions = affected.filter(F.col("version_no") > 0).select(
        new_revisions.columns
    )
    versions = scratch.materialize(
        _assign_version_numbers(existing_revisions.union(new_revisions)), "versions"
    )
    initial_end_times = versions.filter(F.col("version_no") == 1).select(
        EXECUTION_KEY, F.col("valid_from").alias("valid_to")
    )
    initial_versions = skew_join(
        affected.filter(F.col("version_no") == 0).drop("valid_to"),
        initial_end_times,
        EXECUTION_KEY,
    )
    return (
        unaffected.unionByName(initial_versions)
        .unionByName(versions)
        .select(HISTORY.names)
    )


def executions_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the executions at ``as_of``, each with its ``revision_id`` (null if unrevised)."""
    timestamp = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).select(
        *EXECUTIONS.names, "revision_id"
    )


def _assign_version_numbers(revisions: DataFrame) -> DataFrame:
    """Deduplicate and number revisions, using hourly buckets so no task sorts all revisions of an execution."""
    state = F.struct(
        *(
            name
            for name in revisions.columns
            if name not in (EXECUTION_KEY, "valid_from")
        )
    )
    deduplicated = revisions.groupBy(EXECUTION_KEY, "valid_from").agg(
        F.max_by(state, "revision_id").alias("state")
    )
    hour = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', valid_from)")
    deduplicated = deduplicated.select(
        EXECUTION_KEY, "valid_from", "state.*", hour.alias("hour")
    )

    bucket_window = Window.partitionBy(EXECUTION_KEY).orderBy("hour")
    hourly_buckets = deduplicated.groupBy(EXECUTION_KEY, "hour").agg(
        F.count("*").alias("count"), F.min("valid_from").alias("first")
    )
    hourly_buckets = hourly_buckets.select(
        EXECUTION_KEY,
        "hour",
        (F.sum("count").over(bucket_window) - F.col("count")).alias("earlier"),
        F.lead("first").over(bucket_window).alias("next_hour"),
    )
    revision_window = Window.partitionBy(EXECUTION_KEY, "hour").orderBy("valid_from")
    version_columns = {
        "version_no": F.col("earlier") + F.row_number().over(revision_window),
        "valid_to": F.coalesce(F.lead("valid_from").over(revision_window), "next_hour"),
    }
    return (
        deduplicated.join(hourly_buckets, [EXECUTION_KEY, "hour"])
        .withColumns(version_columns)
        .select(HISTORY.names)
    )
