"""Publish versioned outputs without deleting the version that readers are using.

Overwriting a directory deletes it first, so a job that fails midway loses the data. Instead, each run writes a
new numbered subdirectory and commits it with a marker file; readers use the latest committed version::

    output/v000001/table/...
    output/v000001/_FINISHED
    output/v000002/table/...      incomplete run; ignored

A version may contain several parts, such as an encoder and a model, which are committed together. A directory
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallygrove.errors import SetupError
from tallygrove.sources.filesystem import ManagedFolder, StorePath, write_and_read

TABLE = "table"

_MARKER = "_FINISHED"
_HOLDERS = "holders"
_VERSION_NAME = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class Version:
    """A single version of an output, with its writer's metadata in ``notes``."""

    path: str
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def part(self, name: str) -> str:
        return f"{self.path}/{name}"

    def part_of(self, version_name: str, part_name: str) -> str:
        """Return the path of ``part_name`` in version ``version_name`` of the same output."""
        return f"{self.path.rpartition('/')[0]}/{version_name}/{part_name}"

    def borrow(self, part: str, version_names: list[str | None]) -> None:
        """Record that ``part`` references data in ``version_names``, which must be retained while this version is."""
        self.notes.setdefault(_HOLDERS, {})[part] = version_names

    def borrowed(self, part: str) -> list[str | None]:
        if part not in self.notes.get(_HOLDERS, {}):
            raise SetupError(f"{self.path} holds no {part}")
        return self.notes[_HOLDERS][part]

    def needs(self) -> set[str]:
        """Return the names of the versions required to read this one, including its own."""
        return {self.name}.union(*self.notes.get(_HOLDERS, {}).values()) - {None}

    def store(self, df: DataFrame, name: str = TABLE) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` in this version and read it back."""
        return write_and_read(df, self.part(name))


class VersionedFolder:
    """An output directory that resolves to its latest committed version.

    A long-running writer, such as a stream, retains the last ``keep`` versions it published and deletes its
    older ones, unless a retained version still references them. Versions from earlier runs are never deleted;
    ``stale`` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 10) -> None:
        if keep < 2:
            raise ValueError("the current version and the one before it must be kept")
        self._spark = spark
        self._path = path.rstrip("/")
        self._recent: deque[Version] = deque(maxlen=keep)
        self._published: dict[str, ManagedFolder] = {}

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for number in reversed(self._numbers()):
            path = self._version_path(number)
            marker = StorePath(self._spark, f"{path}/{_MARKER}")
            if marker.exists():
                return Version(path, json.loads(marker.read_text()))
        return None

    def has_versions(self) -> bool:
        """Return whether any version exists, committed or not."""
        return bool(self._numbers())

    def require(self) -> Version:
        """Return the latest committed version, or raise ``SetupError`` if there is none."""
        version = self.current()
        if version is None:
            raise SetupError(f"nothing has been published in {self._path}")
        return version

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block succeeds."""
        previous_version = self.current()
        version = Version(
            self._version_path(max(self._numbers(), default=0) + 1), metadata
        )
        folder = ManagedFolder(self._spark, version.path)
        yield version
        if self.current() != previous_version:
            raise SetupError(f"another run published to {self._path} in the meantime")
        StorePath(self._spark, version.part(_MARKER)).write_text(
            json.dumps(version.notes)
        )
        self._recent.append(version)
        self._published[version.name] = folder
        for name in set(self._published).difference(
            *(retained.needs() for retained in self._recent)
        ):
            self._published.pop(name).remove()

    def stale(self) -> list[str]:
        """List older version directories that the current one does not reference; deletable once no longer read."""
        if (version := self.current()) is None:
            return []
        paths = [self._version_path(number) for number in self._numbers()]
        referenced_paths = {f"{self._path}/{name}" for name in version.needs()}
        return [
            path
            for path in paths[: paths.index(version.path)]
            if path not in referenced_paths
        ]

    def _numbers(self) -> list[int]:
        names = StorePath(self._spark, self._path).child_names("v[0-9]*")
        return sorted(
            int(match[1]) for match in map(_VERSION_NAME.fullmatch, names) if match
        )

    def _version_path(self, number: int) -> str:
        return f"{self._path}/v{number:06d}"


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as a new version of the Parquet table at ``path`` and read it back."""
    with VersionedFolder(df.sparkSession, path).publish() as version:
        return version.store(df)


def resolve_table(spark: SparkSession, path: str) -> str:
    """Return the directory of the table published at ``path``, or ``path`` itself if it is unversioned."""
    folder = VersionedFolder(spark, path)
    return folder.require().part(TABLE) if folder.has_versions() else path


def read_published(spark: SparkSession, path: str, part: str = TABLE) -> DataFrame:
    """Read a table from the current version at ``path``."""
    return spark.read.parquet(VersionedFolder(spark, path).require().part(part))
