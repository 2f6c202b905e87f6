"""Tests for the execution history table and for editions published to a fixed path."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallygrove.errors import SetupError
from tallygrove.jobs.history import ExecutionHistory, publish_quarterly_reports
from tallygrove.plans.reconciliation import EXECUTION_HISTORY_SQL
from tallygrove.sources import buckets
from tallygrove.sources.editions import EditionStore
from tallygrove.sources.filesystem import StorePath
from tallygrove.sources.tables import read_table
from tests.datasets import (
    append_parquet_file,
    make_execution,
    make_df,
    make_edge_case_tables,
    make_revision,
)
from tests.support import SimulatedStop, assert_matches_sql, assert_rows


def test_late_arriving_revision_updates_adjacent_validity_intervals(spark, tmp_path):
    history = ExecutionHistory(spark, str(tmp_path))
    history.start_from(
        make_df(
            spark,
            "executions",
            [make_execution(1, 10, 0, 100), make_execution(None, 10, 0, 7)],
        )
    )
    history.extend(
        make_df(
            spark,
            "execution_revisions",
            [make_revision(5, 9, make_execution(1, 10, 0, 109))],
        )
    )
    tied_revisions = [
        make_revision(6, 3, make_execution(1, 10, 0, 102)),
        make_revision(7, 3, make_execution(1, 10, 0, 103)),
    ]
    history.extend(make_df(spark, "execution_revisions", tied_revisions))

    jan_3 = datetime(2025, 1, 3)
    jan_9 = datetime(2025, 1, 9)
    assert_rows(
        history.table().select("valor_total", "version_no", "valid_from", "valid_to"),
        [
            (7, 0, None, None),
            (100, 0, None, jan_3),
            (103, 1, jan_3, jan_9),
            (109, 2, jan_9, None),
        ],
    )
    assert_rows(
        history.at(jan_3).select("valor_total", "revision_id"), [(7, None), (103, 7)]
    )


def test_history_is_independent_of_batching_and_arrival_order(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 8_000)
    revisions = make_edge_case_tables(seed=1)["execution_revisions"]
    random.Random(5).shuffle(revisions)
    history = ExecutionHistory(spark, str(tmp_path))
    history.start_from(read_table(spark, odd_data, "executions"))
    for batch in (revisions[2:], revisions[:4]):
        history.extend(make_df(spark, "execution_revisions", batch))
    assert_matches_sql(history.table(), EXECUTION_HISTORY_SQL, odd_data)


def test_rerun_publishes_only_quarters_after_latest_edition(spark, tmp_path):
    def publish():
        return publish_quarterly_reports(
            spark, registry, f"{tmp_path}/history", f"{tmp_path}/report", keep=2
        )

    registry = append_parquet_file(
        tmp_path, "institutions", [{"id_instituicao": 10, "nome": "Alfa"}]
    )
    history = ExecutionHistory(spark, f"{tmp_path}/history")
    history.start_from(make_df(spark, "executions", [make_execution(1, 10, 0, 100)]))
    assert_rows(publish(), [(0, None, "Alfa", None, 100, True)])
    history.extend(
        make_df(
            spark,
            "execution_revisions",
            [make_revision(5, 9, make_execution(1, 10, 0, 109))],
        )
    )
    for _ in range(2):
        assert_rows(
            publish(),
            [
                (0, None, "Alfa", None, 100, False),
                (1, date(2025, 3, 31), "Alfa", None, 109, True),
            ],
        )


def test_readers_see_latest_edition_and_store_prunes_only_its_own_editions(
    spark, tmp_path
):
    path = str(tmp_path / "report")
    EditionStore(spark, path, keep=2).publish(spark.range(9))
    store = EditionStore(spark, path, keep=2)
    for n_rows in (1, 0, 3):
        store.publish(spark.range(n_rows), size=n_rows)
        assert (
            spark.read.parquet(path).count() == pq.read_table(path).num_rows == n_rows
        )
    assert store.kept() == [2, 3]
    assert store.edition(2).notes["size"] == 0
    assert store.stale() == [f"{path}.editions/000000"]
    assert pq.read_table(store.edition(0).path).num_rows == 9


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_crash_between_renames_does_not_lose_editions(
    spark, tmp_path, monkeypatch, renames
):
    path = str(tmp_path / "report")
    original_rename = StorePath.rename
    allowed_renames = iter(range(renames))

    def rename_or_stop(source, target):
        if next(allowed_renames, None) is None:
            raise SimulatedStop
        original_rename(source, target)

    EditionStore(spark, path).publish(spark.range(1))
    with monkeypatch.context() as patched, pytest.raises(SimulatedStop):
        patched.setattr(StorePath, "rename", rename_or_stop)
        EditionStore(spark, path).publish(spark.range(2))
    store = EditionStore(spark, path, keep=2)
    row_counts = [
        pq.read_table(store.edition(edition_no).path).num_rows
        for edition_no in store.kept()
    ]
    assert row_counts == ([1, 2] if renames else [1])
    assert pq.read_table(path).num_rows == row_counts[-1]


def test_edition_store_rejects_unmanaged_directory(spark, tmp_path):
    with pytest.raises(SetupError, match="no published table"):
        EditionStore(spark, str(tmp_path))
