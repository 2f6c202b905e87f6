"""Tests for both report jobs against hand-computed results, using files with one edge case per line."""

import logging
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallygrove.errors import RejectedInputError
from tallygrove.jobs.overrun_reports import register_views, report_by_id, report_by_name
from tests.datasets import EDGE_EXECUTION_LINES, EDGE_INSTITUTION_LINES, write_text
from tests.support import assert_rows

RUN_TIMESTAMP = datetime(2024, 5, 6, 15, 4, 5, 678_000)
UNREADABLE_EXECUTIONS = ("107", "111", "113")

EXPECTED_WHOLE_UNIT_ROWS = [
    ("Beta", "222", 10),
    ("Gama", "444", 30),
    ("Delta", "555", 2),
    (None, "666", 5),
    ("Teta", None, 8),
    ("Iota", "999", 1500),
]
EXPECTED_CENTS_ONLY_ROWS = [
    ("Alfa, Lda", "111", Decimal("1.39")),
    ("Eta", "777", 99999999899),
]
EXPECTED_LINES_BY_ID = [
    "1;1.39;Alfa, Lda",
    "2;50.0;Beta",
    "4;30.0;Gama",
    "5;1.0;Delta",
    "5;1.0;Delta",
    "6;5.0;",
    "7;9.9999999899E10;Eta",
    "8;8.0;Teta",
]


@pytest.fixture
def paths(tmp_path):
    return (
        write_text(tmp_path / "registry.csv", EDGE_INSTITUTION_LINES),
        write_text(tmp_path / "spending.csv", EDGE_EXECUTION_LINES),
        str(tmp_path / "out" / "report"),
    )


def read_report_lines(report):
    return sorted(
        line
        for part in Path(report.path).glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    )


@pytest.mark.parametrize("use_sql", [False, True])
def test_by_name_rounds_to_whole_units_unless_keep_cents_is_set(spark, paths, use_sql):
    assert_rows(
        report_by_name(spark, *paths, use_sql=use_sql).rows, EXPECTED_WHOLE_UNIT_ROWS
    )
    assert_rows(
        report_by_name(spark, *paths, use_sql=use_sql, keep_cents=True).rows,
        EXPECTED_WHOLE_UNIT_ROWS + EXPECTED_CENTS_ONLY_ROWS,
    )


def test_by_name_uses_minimal_quoting_and_preserves_whitespace(spark, paths):
    write_text(
        Path(paths[0]), ["2;1;Alfa, Lda;01", '4;1;Beta "B" Ltda;', "5;1; Gama ;03"]
    )
    report = report_by_name(spark, *paths)
    assert read_report_lines(report) == [
        " Gama ,03,1",
        '"Alfa, Lda",01,50',
        '"Beta ""B"" Ltda",,30',
    ]
    assert_rows(
        report.rows,
        [("Alfa, Lda", "01", 50), ('Beta "B" Ltda', None, 30), (" Gama ", "03", 1)],
    )


def test_registered_views_support_ad_hoc_sql(spark, paths):
    register_views(spark, *paths[:2])
    count_df = spark.sql(
        "SELECT count(*) FROM instituicoes NATURAL JOIN execucoes WHERE nome = 'Delta'"
    )
    assert_rows(count_df, [(2,)])


@pytest.mark.parametrize(("job", "joint"), [(report_by_name, ""), (report_by_id, "_")])
def test_report_path_is_timestamped_and_never_overwritten(spark, paths, job, joint):
    report = job(spark, *paths, run_time=RUN_TIMESTAMP)
    original_lines = read_report_lines(report)
    assert report.path == f"{paths[2]}{joint}2024_05_06_15_04_05_678"
    with pytest.raises(AnalysisException, match="already exists"):
        job(spark, *paths, run_time=RUN_TIMESTAMP)
    assert read_report_lines(report) == original_lines


def test_by_id_writes_plain_text_and_quarantines_rejects(spark, paths, caplog):
    caplog.set_level(logging.INFO, "tallygrove")
    report = report_by_id(spark, *paths)
    assert read_report_lines(report) == EXPECTED_LINES_BY_ID
    assert all(line in caplog.text for line in EXPECTED_LINES_BY_ID)
    rejected_df = spark.read.parquet(report.rejected_path).selectExpr(
        "left(line_text, 3)", "field_no", "reason"
    )
    assert_rows(
        rejected_df, [("107", 6, "empty"), ("111", 3, "empty"), ("113", 6, "malformed")]
    )


def test_by_id_counts_duplicate_rejects_from_both_inputs(spark, paths):
    write_text(Path(paths[0]), ["1;1;Alfa", "x", "x"])
    write_text(Path(paths[1]), [";;1;;;1;2", "", "", ""])
    rejected_df = spark.read.parquet(report_by_id(spark, *paths).rejected_path)
    expected = [("institution_lines", "x", 2), ("execution_lines", "", 3)]
    assert_rows(rejected_df.groupBy("source", "line_text").sum("copies"), expected)


def test_by_id_strict_mode_fails_before_writing(spark, paths):
    with pytest.raises(RejectedInputError, match="spending.csv"):
        report_by_id(spark, *paths, strict=True)
    assert not Path(paths[2]).parent.exists()

    write_text(
        Path(paths[1]),
        [
            line
            for line in EDGE_EXECUTION_LINES
            if not line.startswith(UNREADABLE_EXECUTIONS)
        ],
    )
    assert (
        read_report_lines(report_by_id(spark, *paths, strict=True))
        == EXPECTED_LINES_BY_ID
    )


def test_by_id_excludes_exact_zeros_and_ids_with_nan(spark, paths):
    write_text(
        Path(paths[1]),
        [
            ";;1;;;0;0.1",
            ";;1;;;0.3;0.2",
            ";;2;;;1;9",
            ";;2;;;NaN;1",
            ";;4;;; 1 ;1250E-2",
        ],
    )
    assert read_report_lines(report_by_id(spark, *paths)) == ["4;11.5;Gama"]
