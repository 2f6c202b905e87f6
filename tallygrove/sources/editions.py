"""A table published at a fixed path for any Parquet reader, with previous editions archived alongside it::

    report/part-...parquet            the latest edition
    report.editions/000002/...        previous editions, by number

An edition is written to its numbered directory and then swapped in for the current one. The swap takes two renames
and is not atomic: the path is briefly missing, and an interrupted swap is completed by the next run. Prefer
``versions`` for readers that cannot retry and for file systems that implement rename as a copy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallygrove.errors import SetupError
from tallygrove.sources.filesystem import ManagedFolder, StorePath
from tallygrove.sources.versions import Version

_MARKER = "_EDITION"
# Parquet readers ignore names that start with an underscore.
_ATTACHMENTS = "_attachments"


def get_attachments(spark: SparkSession, path: str) -> Version | None:
    """Return the attachments published with the table at ``path``, or ``None`` if it is not an edition."""
    marker = StorePath(spark, f"{path}/{_MARKER}")
    return (
        Version(f"{path}/{_ATTACHMENTS}", json.loads(marker.read_text()))
        if marker.exists()
        else None
    )


class EditionStore:
    """A single-writer store for the editions at ``path``, numbered from 0.

    A writer retains the latest ``keep`` editions and deletes older ones only if it published them. Editions from
    previous runs are never deleted; ``stale`` lists the expired ones.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 1) -> None:
        if keep < 1:
            raise ValueError("the current edition must be kept")
        self._spark = spark
        self._path = path.rstrip("/")
        self._archive = f"{self._path}.editions"
        self._keep = keep
        self._own: dict[int, ManagedFolder] = {}
        if StorePath(spark, self._path).exists() and self._current_number() is None:
            raise SetupError(
                f"{self._path} exists and is no published table; name a new path"
            )
        if (
            latest_number := max(self._numbers(), default=None)
        ) != self._current_number():
            self._make_current(latest_number)

    def kept(self) -> list[int]:
        return self._numbers()[-self._keep :]

    def stale(self) -> list[str]:
        """Return the paths of editions past the retention limit, which can be deleted once no reader uses them."""
        return [self._archived(number) for number in self._numbers()[: -self._keep]]

    def edition(self, number: int) -> Version:
        """Return an edition's current path and the metadata it was published with."""
        path = (
            self._path if number == self._current_number() else self._archived(number)
        )
        if (attachments := get_attachments(self._spark, path)) is None:
            raise SetupError(f"{self._path} has no edition {number}")
        return Version(path, attachments.notes)

    def publish(
        self,
        df: DataFrame,
        attach: Callable[[Version], None] | None = None,
        **metadata: Any,
    ) -> None:
        """Publish ``df`` as the next edition. ``attach`` may write extra parts, which are committed with it."""
        number = max(self._numbers(), default=-1) + 1
        staging_path = f"{self._archive}/_draft-{uuid.uuid4().hex}"
        edition_dir = ManagedFolder(self._spark, staging_path)
        df.write.mode("append").parquet(staging_path)
        if attach:
            attach(Version(f"{staging_path}/{_ATTACHMENTS}", metadata))
        StorePath(self._spark, f"{staging_path}/{_MARKER}").write_text(
            json.dumps(metadata | {"edition": number})
        )
        edition_dir.rename(self._archived(number))
        self._own[number] = edition_dir
        self._make_current(number)
        if expired_dir := self._own.pop(number - self._keep, None):
            expired_dir.remove()

    def _make_current(self, number: int) -> None:
        if (previous_number := self._current_number()) is not None:
            self._own.get(previous_number, StorePath(self._spark, self._path)).rename(
                self._archived(previous_number)
            )
        self._own.get(number, StorePath(self._spark, self._archived(number))).rename(
            self._path
        )

    def _archived(self, number: int) -> str:
        return f"{self._archive}/{number:06d}"

    def _current_number(self) -> int | None:
        attachments = get_attachments(self._spark, self._path)
        return attachments.notes["edition"] if attachments else None

    def _numbers(self) -> list[int]:
        archived_numbers = map(
            int, StorePath(self._spark, self._archive).child_names("[0-9]*")
        )
        return sorted({*archived_numbers, self._current_number()} - {None})
