"""Load source files into typed Parquet tables.

By default, a load replaces the previously published table. With ``append``, it adds a delivery to a table that
can be read as a stream. Appends are idempotent: reloading the same unchanged files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.schemas import LINES
from tallygrove.sources.delimited import (
    read_contacts,
    read_executions,
    read_institutions,
)
from tallygrove.sources.deliveries import append_delivery, is_delivery_table
from tallygrove.sources.lines import archive_lines
from tallygrove.sources.tables import fingerprint, read_parquet
from tallygrove.sources.versions import publish_table


def load_institutions(
    spark: SparkSession, input_path: str, output_folder: str, append: bool = False
) -> DataFrame:
    """Load registry files, keeping rows that have malformed fields."""
    return _store(
        read_institutions(spark, input_path), input_path, output_folder, append
    )


def load_executions(
    spark: SparkSession, input_path: str, output_folder: str, append: bool = False
) -> DataFrame:
    """Load spending files, parsing amounts to exact cents and dates as day-first."""
    return _store(read_executions(spark, input_path), input_path, output_folder, append)


def load_contacts(
    spark: SparkSession, input_path: str, output_folder: str, append: bool = False
) -> DataFrame:
    """Load campaign files, excluding the call duration."""
    return _store(read_contacts(spark, input_path), input_path, output_folder, append)


def load_lines(
    spark: SparkSession, input_path: str, output_folder: str, append: bool = False
) -> DataFrame:
    """Load text files, unparsed, into the line archive used by the audits."""
    lines = archive_lines(spark, input_path)
    if append and is_delivery_table(spark, output_folder):
        (next_line_id,) = (
            read_parquet(spark, output_folder, LINES).agg(F.max("line_id") + 1).first()
        )
        lines = lines.withColumn("line_id", F.col("line_id") + (next_line_id or 0))
    return _store(lines, input_path, output_folder, append)


def _store(
    df: DataFrame, input_path: str, output_folder: str, append: bool
) -> DataFrame:
    if append:
        return append_delivery(
            df, output_folder, source=fingerprint(df.sparkSession, input_path)
        )
    return publish_table(df, output_folder)
