"""Runtime support for corpus operators: code distribution to executors and scratch space for intermediate tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrove.sources.filesystem import StorePath, write_and_read
from tallygrove.sources.scratch import ScratchFolder, scratch_path

Batches = Iterator[pa.RecordBatch]

_ARCHIVE = "tallygrove.zip"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Intermediate text and hashes do not benefit from dictionary encoding. Small row groups keep the files splittable.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
}


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so Python workers can import it even if it is not installed."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # Imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = StorePath(spark, scratch_path(spark, _ARCHIVE))
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``df.mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


class ScratchWorkspace(ScratchFolder):
    """Scratch space for steps with corpus-sized shuffles.

    Spark retains shuffle files until garbage collection finds them unreferenced. They are not needed once a step's
    table is written, so they are cleaned up immediately and a job only needs disk space for one step at a time.
    """

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return write_and_read(df, self.path(label), **_TABLE_OPTIONS)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
