"""Scratch space on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from itertools import count
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallygrove.errors import SetupError
from tallygrove.sources.filesystem import ManagedFolder, write_and_read


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session gets a temporary one instead."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise SetupError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir(spark)


@cache
def _get_local_temp_dir(spark: SparkSession) -> str:
    path = Path(tempfile.gettempdir(), f"tallygrove-{uuid.uuid4().hex}").as_uri()
    ManagedFolder(spark, path).remove_when_application_ends()
    return path


class ScratchFolder:
    """A temporary directory under the shared scratch root.

    When used as a context manager, it is deleted on exit. Otherwise it remains until the application ends, as
    required for results that are read lazily.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._root = (
            f"{get_scratch_root(spark).rstrip('/')}/tallygrove-{uuid.uuid4().hex}"
        )
        self._numbers = count(1)
        self._folder = ManagedFolder(spark, self._root)
        self._folder.remove_when_application_ends()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def path(self, label: str) -> str:
        """Return a new unique path in this directory."""
        return f"{self._root}/{next(self._numbers)}-{label}"

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Compute ``df`` once and truncate its lineage by writing it to Parquet and reading it back."""
        return write_and_read(df, self.path(label))


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path for temporary output that is deleted when the application ends."""
    return ScratchFolder(spark).path(label)
