"""Tests for stored executions and totals with batched revisions, replays and interrupted runs."""

import random

import pyarrow.parquet as pq
import pytest

from tallygrove.errors import SetupError
from tallygrove.jobs.revisions import ExecutionStore, IncrementalTotals
from tallygrove.jobs.stored_totals import StoredTotals
from tallygrove.plans.reconciliation import UPSERT_EXECUTION_REVISIONS_SQL
from tallygrove.sources import buckets
from tallygrove.sources.tables import read_table, table_path
from tallygrove.sources.versions import VersionedFolder
from tallygrove.spending.totals import institution_totals
from tests.datasets import (
    append_parquet_file,
    make_execution,
    make_df,
    make_edge_case_tables,
    make_revision,
)
from tests.support import (
    SimulatedStop,
    assert_matches_sql,
    assert_rows,
    executed_plan,
    stop_at_publishing,
)

ORIGINALS = [
    make_execution(1, 10, 100, 150),
    make_execution(1, 10, 100, 150),
    make_execution(2, 20, 100, 90),
    make_execution(3, 30, 0, 5),
]


def test_table_and_totals_are_independent_of_batching_and_order(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 5_000)
    revisions = make_edge_case_tables(seed=1)["execution_revisions"]
    random.Random(5).shuffle(revisions)
    store = ExecutionStore(spark, str(tmp_path / "store"))
    store.start_from(read_table(spark, odd_data, "executions"))
    totals = IncrementalTotals(
        spark, table_path(odd_data, "executions"), str(tmp_path / "totals")
    )
    assert_rows(
        store.table().drop("revision_id"), read_table(spark, odd_data, "executions")
    )

    for batch in (revisions[:50], revisions[100:], [], revisions[30:110]):
        store.merge(make_df(spark, "execution_revisions", batch))
        totals.apply(make_df(spark, "execution_revisions", batch))
        assert_rows(totals.totals(), institution_totals(store.table()))

    assert_matches_sql(store.table(), UPSERT_EXECUTION_REVISIONS_SQL, odd_data)
    expected_rejects = {
        (row["revision_id"],) for row in revisions if row["id_execucao"] is None
    }
    assert expected_rejects
    assert_rows(store.rejected().select("revision_id"), expected_rejects)


def count_parquet_rows(directory):
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_small_batch_rewrites_few_rows_and_table_read_avoids_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2_000)
    path = append_parquet_file(
        tmp_path,
        "executions",
        [make_execution(i, i % 2000, 1, 2) for i in range(6_000)],
    )
    batch_df = make_df(
        spark,
        "execution_revisions",
        [make_revision(i, 1, make_execution(1999 * i, 7, 1, 9)) for i in range(3)],
    )
    store = ExecutionStore(spark, f"{tmp_path}/store")
    totals = IncrementalTotals(spark, path, f"{tmp_path}/totals")
    store.start_from(spark.read.parquet(path))
    store.merge(batch_df)
    totals.apply(batch_df)

    assert count_parquet_rows(tmp_path / "store" / "v000002") < 1_200
    assert count_parquet_rows(tmp_path / "totals" / "v000002" / "contributions") < 1_500
    assert count_parquet_rows(tmp_path / "totals" / "v000002" / "totals") == 4
    assert "Exchange" not in executed_plan(store.table())
    assert_rows(totals.totals(), institution_totals(store.table()))


def test_stored_totals_compact_layers_and_retain_referenced_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path), keep=2)
    totals = StoredTotals(spark, ("id_instituicao",))
    select_exprs = (
        "id AS id_instituicao",
        "1L AS execution_rows",
        "CAST(2 AS decimal(38,2)) AS overrun",
    )
    for row_count in [5_000] + [2] * 6:
        previous_version = folder.current()
        with folder.publish() as version:
            totals.add(
                spark.range(row_count, numPartitions=1).selectExpr(*select_exprs),
                previous_version,
                version,
            )
    assert "v000001" in version.needs()
    assert len(version.needs()) <= 4
    assert f"{tmp_path}/v000001" not in folder.stale()
    assert not (tmp_path / "v000002").exists()
    assert_rows(
        totals.read(version),
        [(0, 7, 14), (1, 7, 14), *((i, 1, 2) for i in range(2, 5_000))],
    )


def test_interrupted_merge_preserves_previous_table_and_can_be_retried(spark, tmp_path):
    store = ExecutionStore(spark, str(tmp_path))
    store.start_from(make_df(spark, "executions", ORIGINALS))
    store.merge(
        make_df(
            spark,
            "execution_revisions",
            [make_revision(1, 1, make_execution(2, 20, 1, 2))],
        )
    )
    previous_rows = store.table().collect()
    next_batch_df = make_df(
        spark, "execution_revisions", [make_revision(2, 2, make_execution(1, 10, 1, 2))]
    )

    with stop_at_publishing(), pytest.raises(SimulatedStop):
        store.merge(next_batch_df)
    reopened_store = ExecutionStore(spark, str(tmp_path))
    assert_rows(reopened_store.table(), previous_rows)
    reopened_store.merge(next_batch_df)
    assert_rows(
        reopened_store.table().select("id_execucao", "revision_id"),
        [(1, 2), (2, 1), (3, None)],
    )


def test_refresh_reports_changes_and_is_idempotent(spark, tmp_path):
    paths = append_parquet_file(tmp_path, "executions", ORIGINALS), str(
        tmp_path / "totals"
    )
    revisions = [
        make_revision(1, 5, make_execution(1, 20, 100, 130)),
        make_revision(2, 5, make_execution(9, 30, 0, 1)),
    ]
    changes_df = IncrementalTotals(spark, *paths).refresh(
        make_df(spark, "execution_revisions", revisions)
    )
    assert_rows(
        changes_df,
        [(10, 100, 0, "left"), (20, -10, 20, "entered"), (30, 5, 6, "changed")],
    )

    stale_revision = make_revision(3, 4, make_execution(1, 10, 0, 999))
    totals = IncrementalTotals(spark, *paths)
    assert_rows(
        totals.refresh(
            make_df(spark, "execution_revisions", [*revisions, stale_revision])
        ),
        [],
    )
    assert_rows(totals.report(), [(20, 2, 20), (30, 2, 6)])


def test_incremental_totals_reject_modified_base_table(spark, tmp_path):
    IncrementalTotals(
        spark,
        append_parquet_file(tmp_path, "executions", ORIGINALS),
        str(tmp_path / "totals"),
    )
    with pytest.raises(SetupError, match="other files"):
        IncrementalTotals(
            spark,
            append_parquet_file(tmp_path, "executions", ORIGINALS),
            str(tmp_path / "totals"),
        )
