"""Readers for the corpus tables in a data directory. All columns are read so that extra ones can be passed through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``quality`` and ``toxic``, each 0 or 1, for a subset of ``doc_id`` values."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and the raw ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))
