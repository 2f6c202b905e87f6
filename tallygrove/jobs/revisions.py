"""Incrementally apply revisions to the stored executions and totals.

Both stores publish each batch as one new version. A failed run leaves the previous version readable, and reruns
are idempotent whether the run failed or succeeded. Executions are bucketed by id, so each run reads and rewrites
only the buckets affected by its batch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.errors import SetupError
from tallygrove.jobs.stored_totals import StoredTotals
from tallygrove.operators.joins import split_by_ids
from tallygrove.schemas import EXECUTION_REVISIONS, EXECUTIONS
from tallygrove.session import run_concurrently
from tallygrove.sources.buckets import BucketedTable
from tallygrove.sources.tables import fingerprint, read_parquet
from tallygrove.sources.versions import (
    Version,
    VersionedFolder,
    publish_table,
    resolve_table,
)
from tallygrove.spending.revisions import (
    CONTRIBUTION,
    EXECUTION_KEY,
    STATE,
    compute_totals_delta,
    classify_report_changes,
    to_initial_state,
    find_invalid_revisions,
    get_latest_revisions,
)
from tallygrove.spending.totals import INSTITUTION_KEY, institution_totals

_CHANGES = "changes"


def _read_executions(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, EXECUTIONS)


def _read_revisions(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, EXECUTION_REVISIONS)


class _MergePlan(NamedTuple):
    """Upsert plan for the affected ``buckets``: ``winners`` replace ``withdrawn`` rows and ``rest`` is unchanged."""

    buckets: list[int]
    withdrawn: DataFrame
    winners: DataFrame
    rest: DataFrame

    @classmethod
    def of(
        cls, revisions: DataFrame, table: BucketedTable, previous: Version
    ) -> _MergePlan:
        batch = revisions.filter(F.col(EXECUTION_KEY).isNotNull())
        buckets = table.buckets_of(batch, previous)
        matched, unmatched = split_by_ids(
            table.read(previous, buckets), batch.select(EXECUTION_KEY).distinct()
        )
        return cls(buckets, matched, get_latest_revisions(batch, matched), unmatched)

    def write(self, table: BucketedTable, previous: Version, version: Version) -> None:
        table.replace(self.rest.union(self.winners), self.buckets, previous, version)


class ExecutionStore:
    """Copy-on-write executions table that revisions are upserted into. Reads are plain scans."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._rows = BucketedTable(spark, "executions", EXECUTION_KEY, STATE)
        self._rejected_path = f"{folder}/rejected"

    def start_from(self, executions: DataFrame) -> None:
        """Initialize the store from ``executions``. Does nothing if it is already initialized."""
        if self._versions.current() is None:
            with self._versions.publish(revised=False) as version:
                self._rows.create(to_initial_state(executions), version)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert a batch of revisions and quarantine those without an execution id."""
        previous = self._versions.require()
        rejected = find_invalid_revisions(revisions).select(EXECUTION_REVISIONS.names)
        with self._versions.publish(revised=True) as version:
            run_concurrently(
                self._spark,
                lambda: _MergePlan.of(revisions, self._rows, previous).write(
                    self._rows, previous, version
                ),
                lambda: rejected.write.mode("append").parquet(self._rejected_path),
            )

    def table(self) -> DataFrame:
        """Return the current executions with their source ``revision_id``, which is null for unrevised rows."""
        return self._rows.read(self._versions.require()).drop("revised_at")

    def rejected(self) -> DataFrame:
        """Return all quarantined revisions, deduplicated."""
        if not self._versions.require().notes["revised"]:
            return self._spark.createDataFrame([], EXECUTION_REVISIONS)
        return _read_revisions(self._spark, self._rejected_path).distinct()


class IncrementalTotals:
    """Stored overrun totals per institution, updated incrementally from revisions without a full recompute.

    The totals are initialized from the Parquet table at ``executions_path``. Each execution's contribution is stored
    too, so that a revision can retract it. The source table must not change, as rows appended later would be missed.
    """

    def __init__(self, spark: SparkSession, executions_path: str, folder: str) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._totals = StoredTotals(spark, (INSTITUTION_KEY,))
        self._contributions = BucketedTable(
            spark, "contributions", EXECUTION_KEY, CONTRIBUTION
        )

        source_fingerprint = fingerprint(spark, resolve_table(spark, executions_path))
        current_version = self._versions.current()
        if current_version is None:
            contributions = to_initial_state(
                _read_executions(spark, executions_path)
            ).select(CONTRIBUTION.names)
            with self._versions.publish(source=source_fingerprint) as version:
                run_concurrently(
                    spark,
                    lambda: self._contributions.create(contributions, version),
                    lambda: self._totals.add(
                        institution_totals(contributions), None, version
                    ),
                )
        elif current_version.notes["source"] != source_fingerprint:
            raise SetupError(
                f"the totals in {folder} started from other files than those in {executions_path}"
            )

    def apply(self, revisions: DataFrame) -> None:
        """Update the totals from a batch of revisions."""
        previous = self._versions.require()
        plan = _MergePlan.of(revisions, self._contributions, previous)
        delta = compute_totals_delta(plan.withdrawn, plan.winners)
        with self._versions.publish(source=previous.notes["source"]) as version:
            run_concurrently(
                self._spark,
                lambda: plan.write(self._contributions, previous, version),
                lambda: self._totals.add(
                    version.store(delta, _CHANGES), previous, version
                ),
            )

    def refresh(self, revisions: DataFrame) -> DataFrame:
        """``apply`` a batch and return the resulting changes to the report."""
        previous = self._versions.require()
        self.apply(revisions)
        delta = self._spark.read.parquet(self._versions.require().part(_CHANGES))
        return classify_report_changes(
            self._totals.read(previous, delta.select(INSTITUTION_KEY)), delta
        )

    def totals(self) -> DataFrame:
        """Return the current totals for all institution ids, including zero and negative overruns."""
        return self._totals.read(self._versions.require())

    def report(self) -> DataFrame:
        """Return the current totals for overpaid institution ids."""
        return self._totals.report(self._versions.require())


def merge_revisions(
    spark: SparkSession,
    executions_path: str,
    revisions_path: str,
    store_folder: str,
    output: str | None = None,
) -> DataFrame:
    """Merge Parquet revisions into the store, initializing it from the executions on the first run.

    If ``output`` is set, the merged table is also published there as plain Parquet for downstream reports.
    """
    store = ExecutionStore(spark, store_folder)
    store.start_from(_read_executions(spark, executions_path))
    store.merge(_read_revisions(spark, revisions_path))
    return publish_table(store.table(), output) if output else store.table()


def refresh_totals(
    spark: SparkSession, executions_path: str, revisions_path: str, store_folder: str
) -> DataFrame:
    """Update the stored totals from Parquet revisions and return the resulting changes to the report."""
    return IncrementalTotals(spark, executions_path, store_folder).refresh(
        _read_revisions(spark, revisions_path)
    )
