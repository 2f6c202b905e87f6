"""Helpers for reading streams and for starting and awaiting streaming queries.

Each query stores its checkpoint in its output directory, so the two cannot be separated by accident.
Restarting a query on the same directory resumes from that checkpoint.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallygrove.errors import SetupError
from tallygrove.schemas import TABLE_SCHEMAS
from tallygrove.sources.deliveries import is_delivery_table
from tallygrove.sources.filesystem import StorePath
from tallygrove.sources.tables import table_path
from tallygrove.sources.versions import VersionedFolder, resolve_table

# Caps the micro-batch size when processing a backlog, which bounds the work lost to an interruption.
MAX_BATCH_BYTES = 1 << 40


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``.

    Every new file adds its rows, so the table must be append-only, as it is when loaded with ``append``.
    Raises ``SetupError`` for a published table, which is replaced on each run.
    """
    if VersionedFolder(spark, path).has_versions():
        raise SetupError(
            f"the table in {path} is replaced by each run, so no stream can follow it; load with --append"
        )
    if StorePath(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = (
            parent_dir
            + separator
            + "{"
            + re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", file_name)
            + "}"
        )
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes,
        recursiveFileLookup=is_delivery_table(spark, path),
    )
    return reader.schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table in ``schemas.TABLE_SCHEMAS`` for a single run, pinned to its current version if published."""
    return read_stream(
        spark,
        resolve_table(spark, table_path(data_dir, table_name)),
        TABLE_SCHEMAS[table_name],
    )


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
