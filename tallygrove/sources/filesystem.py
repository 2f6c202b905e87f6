"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_and_read(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist, and read it back."""
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StorePath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._parse = sc._jvm.org.apache.hadoop.fs.Path
        self._path = self._parse(path)
        self._store = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority, so it is valid outside this session."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def child_names(self, pattern: str) -> list[str]:
        """Names of the entries of this folder that match a glob ``pattern``; none if it does not exist."""
        statuses = self._store.globStatus(self._path.suffix(f"/{pattern}"))
        return [status.getPath().getName() for status in statuses or ()]

    def rename(self, path: str) -> None:
        """Move to ``path``, which must not exist, and update this object to point to it."""
        target = self._parse(path)
        if self._store.exists(target) or not self._store.rename(self._path, target):
            raise OSError(f"could not move {self._path} to {path}")
        self._path = target

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a staging file and renaming it."""
        staging_path = self._path.suffix(".draft")
        stream = self._store.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._store.rename(staging_path, self._path):
            raise OSError(f"could not create {self._path}")


class ManagedFolder(StorePath):
    """A directory created by this run. It is the only kind of path that the library can delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        if not self._store.mkdirs(self._path):
            raise OSError(f"could not create {path}")

    def remove(self) -> None:
        self._store.cancelDeleteOnExit(self._path)
        self._store.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self._store.deleteOnExit(self._path)
