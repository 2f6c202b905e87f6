"""Helpers for reading Parquet tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.schemas import TABLE_SCHEMAS
from tallygrove.sources.versions import resolve_table


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, a directory of Parquet files, or a table that a job has published at ``path``."""
    return (
        spark.read.schema(schema)
        .parquet(resolve_table(spark, path))
        .select(schema.names)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in ``schemas.TABLE_SCHEMAS``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_spending(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the institutions and executions tables from ``data_dir``."""
    return read_table(spark, data_dir, "institutions"), read_table(
        spark, data_dir, "executions"
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model settings, via Arrow so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short fingerprint that changes when a file under ``path`` is added, removed or rewritten.

    Only file paths, sizes and modification times are hashed; no file is opened.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    num_files, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{num_files}:{digest}"
