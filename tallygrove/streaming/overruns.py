"""Overrun reports updated incrementally from streams of executions or revisions.

Executions can arrive months or years late and must still be included, so no query here uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrove.jobs.revisions import IncrementalTotals
from tallygrove.jobs.stored_totals import StoredTotals
from tallygrove.schemas import EXECUTIONS
from tallygrove.sources.buckets import BucketedTable
from tallygrove.sources.versions import TABLE, VersionedFolder
from tallygrove.spending.breakdowns import by_signing_month
from tallygrove.spending.reports import registry_entries, totals_by_entry
from tallygrove.spending.totals import INSTITUTION_KEY, NAME_COLUMNS, institution_totals
from tallygrove.streaming.runner import start


class StreamingReportByName:
    """Overruns by institution name, from a stream of executions and a static registry.

    A streaming query cannot aggregate, join and aggregate again, and joining first would shuffle all executions of
    an institution to one task. Each micro-batch is therefore aggregated like a batch report and merged into stored
    totals. The registry is reduced and bucketed on first start, so a batch reads only the buckets for its own ids.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._folder = output_dir
        self._versions = VersionedFolder(spark, f"{output_dir}/report")
        self._totals = StoredTotals(spark, NAME_COLUMNS)

    def start(
        self,
        executions: DataFrame,
        institutions: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        entries = registry_entries(institutions)
        registry = BucketedTable(
            entries.sparkSession, "entries", INSTITUTION_KEY, entries.schema
        )
        registry_store = VersionedFolder(
            entries.sparkSession, f"{self._folder}/registry"
        )
        if registry_store.current() is None:
            with registry_store.publish() as initial_version:
                registry.create(entries, initial_version)
        registry_version = registry_store.require()

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_version = self._versions.current()
            # Spark replays the batch if the query stops between publishing and committing the checkpoint.
            if (
                previous_version is None
                or previous_version.notes["batch_id"] < batch_id
            ):
                batch_entries = registry.read(
                    registry_version, registry.buckets_of(batch_df, registry_version)
                )
                deltas = totals_by_entry(batch_entries, institution_totals(batch_df))
                with self._versions.publish(batch_id=batch_id) as version:
                    self._totals.add(deltas, previous_version, version)

        return start(
            executions.writeStream.foreachBatch(merge_batch), self._folder, interval
        )

    def report(self) -> DataFrame:
        """Return the currently overpaid institutions by name."""
        return self._totals.report(self._versions.current())


class StreamingMonthlyTotals:
    """Totals per signing month. The state is only one row per month, so each batch publishes it in full."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = output_dir
        self._versions = VersionedFolder(spark, f"{output_dir}/report")

    def start(
        self, executions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def publish_batch(monthly_totals: DataFrame, batch_id: int) -> None:
            with self._versions.publish(batch_id=batch_id) as version:
                version.store(monthly_totals)

        writer = (
            by_signing_month(executions)
            .writeStream.outputMode("complete")
            .foreachBatch(publish_batch)
        )
        return start(writer, self._folder, interval)

    def report(self) -> DataFrame:
        """Return the latest totals, one row per month."""
        empty_df = by_signing_month(self._spark.createDataFrame([], EXECUTIONS))
        version = self._versions.current()
        return (
            self._spark.read.schema(empty_df.schema).parquet(version.part(TABLE))
            if version
            else empty_df
        )


class StreamingRevisedReport:
    """Overruns per institution, from a base table and a stream of revisions.

    Applying a revision is idempotent, so replayed batches need no special handling.
    """

    def __init__(
        self, spark: SparkSession, executions_path: str, output_dir: str
    ) -> None:
        self._folder = output_dir
        self._totals = IncrementalTotals(spark, executions_path, f"{output_dir}/report")

    def start(
        self, revisions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._totals.apply(batch_df)

        return start(
            revisions.writeStream.foreachBatch(apply_batch), self._folder, interval
        )

    def report(self) -> DataFrame:
        """Return the currently overpaid institutions by id."""
        return self._totals.report()
