"""Maintain the execution history and publish quarter-end snapshots of the overrun report."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.schemas import EXECUTION_REVISIONS, EXECUTIONS, INSTITUTIONS
from tallygrove.sources.buckets import BucketedTable
from tallygrove.sources.editions import EditionStore
from tallygrove.sources.scratch import ScratchFolder
from tallygrove.sources.tables import read_parquet
from tallygrove.sources.versions import VersionedFolder
from tallygrove.spending.history import (
    HISTORY,
    executions_at,
    extend_history,
    initialize_history,
)
from tallygrove.spending.reports import by_name
from tallygrove.spending.revisions import EXECUTION_KEY

RETAINED_VERSIONS = 3


class ExecutionHistory:
    """A persisted ``spending.history`` table. Revision batches can be merged idempotently and in any order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._rows = BucketedTable(spark, "history", EXECUTION_KEY, HISTORY)

    def start_from(self, executions: DataFrame) -> None:
        """Initialize the history from ``executions``, unless it already exists."""
        if self._versions.current() is None:
            with self._versions.publish() as version:
                self._rows.create(initialize_history(executions), version)

    def extend(self, revisions: DataFrame) -> None:
        """Merge a batch, rewriting only affected buckets. Late revisions correct the adjacent validity periods."""
        previous_version = self._versions.require()
        affected_buckets = self._rows.buckets_of(
            revisions.filter(F.col(EXECUTION_KEY).isNotNull()), previous_version
        )
        with ScratchFolder(self._spark) as scratch, self._versions.publish() as version:
            batch = revisions.select(EXECUTION_REVISIONS.names)
            updated_history = extend_history(
                self._rows.read(previous_version, affected_buckets), batch, scratch
            )
            self._rows.replace(
                updated_history, affected_buckets, previous_version, version
            )

    def table(self) -> DataFrame:
        return self._rows.read(self._versions.require())

    def at(self, moment: datetime) -> DataFrame:
        """Return the executions as of ``moment``."""
        return executions_at(self.table(), moment)


def record_history(
    spark: SparkSession, executions_path: str, revisions_path: str, store_folder: str
) -> DataFrame:
    """Merge Parquet revisions into the stored history, initializing it from the executions on the first run."""
    history = ExecutionHistory(spark, store_folder)
    history.start_from(read_parquet(spark, executions_path, EXECUTIONS))
    history.extend(read_parquet(spark, revisions_path, EXECUTION_REVISIONS))
    return history.table()


def executions_as_of(spark: SparkSession, store_folder: str, moment: str) -> DataFrame:
    """Return the executions in a stored history as of an ISO timestamp such as 2025-03-31T18:00."""
    return ExecutionHistory(spark, store_folder).at(datetime.fromisoformat(moment))


def publish_quarterly_reports(
    spark: SparkSession,
    institutions_path: str,
    store_folder: str,
    output_path: str,
    keep: int = RETAINED_VERSIONS,
) -> DataFrame:
    """Publish the report by name to a fixed path: a baseline edition 0, then one per quarter with revisions.

    Existing editions are skipped, so an interrupted run can be safely retried. Returns the latest ``keep``
    editions, read back from storage. Older editions written by this run are deleted; those from earlier runs
    remain and are listed by ``EditionStore.stale``.
    """
    institutions = read_parquet(spark, institutions_path, INSTITUTIONS)
    history = ExecutionHistory(spark, store_folder).table()
    quarter_end = F.last_day(
        F.add_months(F.trunc(F.col("valid_from").cast("date"), "quarter"), 2)
    )
    quarter_end_rows = (
        history.filter(F.col("version_no") > 0).select(quarter_end).distinct().collect()
    )
    as_of_dates: list[date | None] = sorted(as_of for (as_of,) in quarter_end_rows)

    store = EditionStore(spark, output_path, keep)
    if not (published_editions := store.kept()):
        as_of_dates.insert(0, None)
    elif latest_as_of := store.edition(published_editions[-1]).notes["as_of"]:
        as_of_dates = [
            as_of for as_of in as_of_dates if as_of > date.fromisoformat(latest_as_of)
        ]
    for as_of in as_of_dates:
        executions = (
            executions_at(history, datetime.combine(as_of, time.max))
            if as_of
            else history.filter("version_no = 0")
        )
        store.publish(
            by_name(institutions, executions), as_of=as_of and as_of.isoformat()
        )

    def read_edition(edition_no: int) -> DataFrame:
        edition = store.edition(edition_no)
        return spark.read.parquet(edition.path).select(
            F.lit(edition_no).alias("edition"),
            F.lit(edition.notes["as_of"]).cast("date").alias("as_of"),
            "*",
            F.lit(edition_no == retained_editions[-1]).alias("is_current"),
        )

    retained_editions = store.kept()
    return reduce(DataFrame.union, map(read_edition, retained_editions))
