"""Versioned storage of overrun totals for jobs that update them incrementally.

Each update writes only its delta, and reads sum a small number of delta layers. A layer is compacted into the new
one once the layers after it add up to its size. This leaves about log n layers after n updates, and the base layer
is rewritten only when the deltas have grown as large as it. Groups with a zero or negative overrun are excluded
from the report but retained, since later rows may make them positive again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallygrove.operators.joins import filter_by_ids
from tallygrove.schemas import CENTS_TOTAL, INSTITUTIONS, build_schema
from tallygrove.session import estimate_size_bytes
from tallygrove.sources.versions import Version
from tallygrove.spending.totals import is_overpaid, money_sum

_PART = "totals"
_METRICS_SCHEMA = build_schema(execution_rows=LongType(), overrun=CENTS_TOTAL)


@dataclass(frozen=True)
class StoredTotals:
    """Totals of ``execution_rows`` and ``overrun``, grouped by the registry columns in ``keys``."""

    spark: SparkSession
    keys: tuple[str, ...]

    def add(self, delta: DataFrame, previous: Version | None, version: Version) -> None:
        """Store the totals of ``previous`` plus ``delta`` in ``version``. ``delta`` must have one row per group."""
        layers = previous.borrowed(_PART) if previous else []
        sizes = [estimate_size_bytes(self._scan(version, [layer])) for layer in layers]
        num_retained = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(layers),
        )
        if layers_to_compact := layers[num_retained:]:
            delta = self._summed(
                self._scan(version, layers_to_compact).unionByName(delta)
            )
        version.store(delta, _PART)
        version.borrow(_PART, [*layers[:num_retained], version.name])

    def read(self, version: Version | None, ids: DataFrame | None = None) -> DataFrame:
        """Return totals of any sign, optionally filtered to the distinct ``ids``. Empty if nothing is stored yet."""
        layers = version.borrowed(_PART) if version else []
        df = self._scan(version, layers)
        if ids is not None:
            df = filter_by_ids(df, ids, "left_semi")
        return self._summed(df) if len(layers) > 1 else df

    def report(self, version: Version | None) -> DataFrame:
        """Return the totals for overpaid groups."""
        return self.read(version).filter(is_overpaid())

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = F.sum("execution_rows").alias("execution_rows"), money_sum(
            "overrun"
        ).alias("overrun")
        return (
            df.groupBy(*self.keys)
            .agg(*sums)
            .filter("execution_rows != 0 OR overrun != 0")
        )

    def _scan(self, version: Version | None, layers: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*(INSTITUTIONS[key] for key in self.keys), *_METRICS_SCHEMA]
        )
        if not layers:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *(version.part_of(layer, _PART) for layer in layers)
        )
