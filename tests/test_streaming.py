"""Tests for the streaming jobs across multiple micro-batches, with failures between and within batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallygrove.jobs.loading import load_executions
from tallygrove.jobs.scoring import publish_classifier
from tallygrove.plans import streams
from tallygrove.schemas import TABLE_SCHEMAS
from tallygrove.sources import buckets
from tallygrove.sources.tables import read_table, table_path
from tallygrove.streaming.landing import ExecutionLanding
from tallygrove.streaming.overruns import (
    StreamingMonthlyTotals,
    StreamingReportByName,
    StreamingRevisedReport,
)
from tallygrove.streaming.runner import read_stream, await_termination
from tallygrove.streaming.scoring import StreamingProspectScores
from tests.datasets import (
    make_archive_rows,
    append_parquet_file,
    make_execution,
    make_df,
    make_revision,
    write_text,
)
from tests.support import assert_matches_sql, assert_rows, stop_at_publishing

parametrize_crash_point = pytest.mark.parametrize("after_marker", [False, True])


def stream_one_file_per_batch(spark, data_dir, table_name):
    return read_stream(
        spark,
        table_path(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        batch_bytes=1,
    )


def inject_failure_in_second_file(df):
    failure_expr = F.when(
        F.col("_metadata.file_name") == "part-001.parquet",
        F.raise_error("simulated loss"),
    )
    return df.filter(failure_expr.isNull())


def stop_and_resume(start_query, after_marker):
    with stop_at_publishing(2, after_marker), pytest.raises(
        StreamingQueryException, match="SimulatedStop"
    ):
        await_termination(start_query())
    await_termination(start_query())


@parametrize_crash_point
def test_report_by_name_processes_exactly_once_after_restart(
    spark, odd_data, tmp_path, after_marker
):
    inputs = stream_one_file_per_batch(spark, odd_data, "executions"), read_table(
        spark, odd_data, "institutions"
    )
    stop_and_resume(
        lambda: StreamingReportByName(spark, str(tmp_path)).start(*inputs), after_marker
    )
    assert_matches_sql(
        StreamingReportByName(spark, str(tmp_path)).report(),
        streams.STREAM_OVERRUN_BY_NAME_SQL,
        odd_data,
    )


@parametrize_crash_point
def test_monthly_totals_process_exactly_once_after_restart(
    spark, odd_data, tmp_path, after_marker
):
    executions_df = stream_one_file_per_batch(spark, odd_data, "executions")
    stop_and_resume(
        lambda: StreamingMonthlyTotals(spark, str(tmp_path)).start(executions_df),
        after_marker,
    )
    assert_matches_sql(
        StreamingMonthlyTotals(spark, str(tmp_path)).report(),
        streams.STREAM_MONTHLY_OVERRUN_SQL,
        odd_data,
    )


@parametrize_crash_point
def test_revised_report_processes_exactly_once_after_restart(
    spark, odd_data, tmp_path, after_marker
):
    job = StreamingRevisedReport(
        spark, table_path(odd_data, "executions"), str(tmp_path)
    )
    stop_and_resume(
        lambda: job.start(
            stream_one_file_per_batch(spark, odd_data, "execution_revisions")
        ),
        after_marker,
    )
    assert_matches_sql(job.report(), streams.STREAM_REVISED_OVERRUN_SQL, odd_data)


def test_report_includes_name_only_while_net_overrun_is_positive(spark, tmp_path):
    institutions_df = make_df(
        spark, "institutions", [{"id_instituicao": 1, "nome": "Alfa"}]
    )
    job = StreamingReportByName(spark, str(tmp_path / "out"))
    assert_rows(job.report(), [])
    for paid, expected in [
        (150, [("Alfa", None, 1, 50)]),
        (20, []),
        (135, [("Alfa", None, 3, 5)]),
    ]:
        append_parquet_file(
            tmp_path, "executions", [make_execution(None, 1, 100, paid)]
        )
        await_termination(
            job.start(
                stream_one_file_per_batch(spark, tmp_path, "executions"),
                institutions_df,
            )
        )
        assert_rows(job.report(), expected)


def test_running_stream_processes_new_revisions(spark, tmp_path):
    job = StreamingRevisedReport(
        spark,
        append_parquet_file(tmp_path, "executions", [make_execution(1, 10, 1, 9)]),
        str(tmp_path / "out"),
    )
    append_parquet_file(tmp_path, "execution_revisions", [])
    query = job.start(
        stream_one_file_per_batch(spark, tmp_path, "execution_revisions"),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert_rows(job.report(), [(10, 1, 8)])
        append_parquet_file(
            tmp_path,
            "execution_revisions",
            [make_revision(1, 1, make_execution(1, 20, 1, 4))],
        )
        query.processAllAvailable()
        assert_rows(job.report(), [(20, 1, 3)])
    finally:
        query.stop()


def test_running_stream_processes_appended_executions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 100)
    institutions_df = make_df(
        spark,
        "institutions",
        [{"id_instituicao": i, "nome": f"n{i % 2}"} for i in range(9)],
    )
    executions_path = f"{tmp_path}/executions"
    job = StreamingReportByName(spark, f"{tmp_path}/out")
    load_executions(
        spark,
        write_text(tmp_path / "first.csv", ["1;1;1;0;0;5;6"]),
        executions_path,
        append=True,
    )
    query = job.start(
        read_stream(spark, executions_path, TABLE_SCHEMAS["executions"]),
        institutions_df,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        load_executions(
            spark,
            write_text(tmp_path / "second.csv", ["2;1;3;0;0;5;9"]),
            executions_path,
            append=True,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.report(), [("n1", None, 2, 5)])


def test_landing_stores_each_line_exactly_once_after_failed_batch(
    spark, odd_data, tmp_path
):
    landing = ExecutionLanding(spark, str(tmp_path))
    lines_df = stream_one_file_per_batch(spark, odd_data, "execution_lines")
    with pytest.raises(StreamingQueryException, match="simulated loss"):
        await_termination(landing.start(inject_failure_in_second_file(lines_df)))
    # A failed task can leave behind an uncommitted orphan file.
    committed_file = next(Path(tmp_path, "lines", "outcome=landed").glob("*.parquet"))
    committed_file.with_name("part-orphan.parquet").write_bytes(
        committed_file.read_bytes()
    )
    await_termination(landing.start(lines_df))

    assert_matches_sql(
        landing.control_totals(), streams.STREAM_EXECUTION_LANDING_SQL, odd_data
    )
    source_df = read_table(spark, odd_data, "execution_lines")
    assert landing.quarantine().exceptAll(source_df).isEmpty()
    assert (
        landing.executions().count() + landing.quarantine().count() == source_df.count()
    )


def test_landing_accepts_lines_with_malformed_optional_fields(spark, tmp_path):
    # Synthetic test lines, deliberately malformed.
    append_parquet_file(
        tmp_path,
        "execution_lines",
        make_archive_rows({"f": ["x;2;-1;;; 1.005 ;2E1;31/02/2020", "1;2;3;;;1,5;2"]}),
    )
    landing = ExecutionLanding(spark, str(tmp_path / "out"))
    await_termination(
        landing.start(stream_one_file_per_batch(spark, tmp_path, "execution_lines"))
    )
    assert landing.executions().schema == TABLE_SCHEMAS["executions"]
    expected_row = make_execution(None, -1, "1.01", 20, id_empreendimento=2)
    assert_rows(landing.executions(), make_df(spark, "executions", [expected_row]))
    assert_rows(landing.quarantine(), [(1, "f", 2, "1;2;3;;;1,5;2")])


def test_streaming_scores_match_batch_scores_after_failed_batch(
    spark, odd_data, tmp_path
):
    model_dir = str(tmp_path / "model")
    classifier = publish_classifier(
        read_table(spark, odd_data, "bank_contacts"), model_dir
    )
    job = StreamingProspectScores(spark, str(tmp_path / "out"))
    prospects_df = stream_one_file_per_batch(spark, odd_data, "bank_prospects")
    with pytest.raises(StreamingQueryException, match="simulated loss"):
        await_termination(
            job.start(inject_failure_in_second_file(prospects_df), model_dir)
        )
    await_termination(job.start(prospects_df, model_dir))
    assert_rows(
        job.scores(),
        classifier.score_prospects(read_table(spark, odd_data, "bank_prospects")),
    )
