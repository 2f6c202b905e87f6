"""Tests for the CLI, run in-process against the test Spark session."""

from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from tallygrove.catalog import named_queries
from tallygrove.cli import main
from tallygrove.jobs.revisions import ExecutionStore
from tallygrove.sources.tables import read_table, table_path
from tallygrove.sources.versions import read_published
from tests.datasets import EDGE_EXECUTION_LINES, EDGE_INSTITUTION_LINES, write_text
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def registry(tmp_path):
    return write_text(tmp_path / "registry.csv", EDGE_INSTITUTION_LINES)


@pytest.fixture
def spending(tmp_path):
    return write_text(tmp_path / "spending.csv", EDGE_EXECUTION_LINES)


def test_report_by_name_writes_to_output_prefix(registry, spending, tmp_path):
    assert (
        main(
            [
                "report-by-name",
                registry,
                spending,
                f"{tmp_path}/report",
                "--use-sql",
                "--keep-cents",
            ]
        )
        == 0
    )
    assert '"Alfa, Lda",111,1.39' in "".join(
        part.read_text() for part in tmp_path.glob("report2*/part-*")
    )


def test_invalid_input_logs_error_and_exits_nonzero(
    registry, spending, tmp_path, caplog
):
    assert (
        main(["report-by-id", registry, spending, f"{tmp_path}/report", "--strict"])
        == 1
    )
    assert "field 6 is empty" in caplog.text


def test_missing_input_logs_error_and_exits_nonzero(tmp_path, caplog):
    assert (
        main(["load-executions", f"{tmp_path}/nowhere", f"{tmp_path}/executions"]) == 1
    )
    assert "does not exist" in caplog.text


def test_loaded_tables_can_be_queried_as_data_directory(
    spark, registry, spending, tmp_path, capsys
):
    main(["load-institutions", registry, f"{tmp_path}/data/institutions.parquet"])
    main(["load-executions", spending, f"{tmp_path}/data/executions.parquet"])
    main(
        ["query", "overrun_top_ten", f"{tmp_path}/data", "--output", f"{tmp_path}/top"]
    )
    assert (
        read_published(spark, f"{tmp_path}/top").filter("place = 1").first().nome
        == "Eta"
    )
    main(["versions", f"{tmp_path}/top"])
    assert f"current {tmp_path}/top/v000001" in capsys.readouterr().out


def test_reloaded_file_is_streamed_exactly_once(spark, spending, tmp_path, capsys):
    second_path = write_text(tmp_path / "second.csv", ["1;1;1;0;0;5;6", "unreadable"])
    for input_path in (spending, second_path, second_path):
        assert main(["load-lines", input_path, f"{tmp_path}/lines", "--append"]) == 0
        capsys.readouterr()
        assert main(["stream-landing", f"{tmp_path}/lines", f"{tmp_path}/landing"]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|12|3|" in stdout
    assert "|1|1|5.00|6.00|" in stdout
    assert (
        spark.read.parquet(f"{tmp_path}/lines").select("line_id").distinct().count()
        == 17
    )


def test_stream_rejects_table_loaded_in_overwrite_mode(spending, tmp_path, caplog):
    main(["load-executions", spending, f"{tmp_path}/executions"])
    assert (
        main(["stream-by-month", f"{tmp_path}/executions", f"{tmp_path}/months"]) == 1
    )
    assert "--append" in caplog.text
    assert (
        main(["load-executions", spending, f"{tmp_path}/executions", "--append"]) == 1
    )


def test_merged_revisions_can_be_published_as_report_input(spark, odd_data, tmp_path):
    input_paths = [
        table_path(odd_data, name) for name in ("executions", "execution_revisions")
    ]
    main(
        [
            "merge-revisions",
            *input_paths,
            f"{tmp_path}/store",
            "--output",
            f"{tmp_path}/data/executions.parquet",
        ]
    )
    merged_df = ExecutionStore(spark, f"{tmp_path}/store").table()
    assert_rows(
        read_table(spark, f"{tmp_path}/data", "executions"),
        merged_df.drop("revision_id"),
    )


def test_train_export_and_score_end_to_end(spark, odd_data, tmp_path):
    contacts_path, prospects_path = (
        table_path(odd_data, name) for name in ("bank_contacts", "bank_prospects")
    )
    assert main(["split", contacts_path, f"{tmp_path}/split", "--seed", "7"]) == 0
    assert main(["train-untuned", contacts_path, f"{tmp_path}/model"]) == 0
    assert (
        main(
            [
                "export-encoder",
                f"{tmp_path}/model",
                f"{tmp_path}/stages",
                "--handle-invalid",
                "skip",
            ]
        )
        == 0
    )
    assert (
        main(["score", prospects_path, f"{tmp_path}/model", f"{tmp_path}/calls"]) == 0
    )

    encoded_df = PipelineModel.load(f"{tmp_path}/stages/v000001/stages").transform(
        spark.read.parquet(prospects_path)
    )
    scored_df = read_published(spark, f"{tmp_path}/calls").filter("status = 'ok'")
    assert_rows(encoded_df.select("prospect_id"), scored_df.select("prospect_id"))


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in named_queries())


def test_queries_md_lists_every_query_with_its_purpose():
    lines = (
        (Path(__file__).parents[1] / "QUERIES.md")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    documented_queries = [
        line.split(" | ")[:2] for line in lines if line.startswith("| `")
    ]
    assert documented_queries == [
        [f"| `{name}`", query.purpose] for name, query in named_queries().items()
    ]
