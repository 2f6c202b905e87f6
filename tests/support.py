"""Test helpers for comparing results and configuring the Spark session."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.schemas import TABLE_SCHEMAS
from tallygrove.sources.filesystem import StorePath

# Disable automatic broadcast joins and shuffle partition coalescing so small inputs behave like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.10g}"))
    return (1, value)


def _equal(one: Any, other: Any) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _equal(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def assert_documented_schema(df: DataFrame, query_name: str) -> None:
    """Assert that ``df`` has the column names and types documented in QUERIES.md for ``query_name``."""
    lines = (
        (Path(__file__).parents[1] / "QUERIES.md")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    (documented_schema,) = (
        line.split(" | ")[2].strip("`| ")
        for line in lines
        if line.startswith(f"| `{query_name}` |")
    )
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == documented_schema
    )


def run_checked_query(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a named query, check its schema against QUERIES.md and return the result."""
    result = query(spark, data_dir)
    assert_documented_schema(result, query.__name__)
    return result


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def assert_binomial_count(successes: int, trials: int, probability: float) -> None:
    """Assert that ``successes`` is within five standard deviations of the binomial mean."""
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def assert_proportion(outcomes: Sequence[bool], probability: float) -> None:
    assert outcomes
    assert_binomial_count(sum(outcomes), len(outcomes), probability)


class SimulatedStop(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_publishing(nth: int = 1, after_marker: bool = False) -> Iterator[None]:
    """Crash the ``nth`` publish once its data is written, just before or after writing the commit marker."""
    write_text = StorePath.write_text
    call_counter = count(1)

    def write_or_stop(path: StorePath, text: str) -> None:
        should_stop = next(call_counter) == nth
        if after_marker or not should_stop:
            write_text(path, text)
        if should_stop:
            raise SimulatedStop

    with patch.object(StorePath, "write_text", write_or_stop):
        yield
