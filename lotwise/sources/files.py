"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    def as_pattern(self) -> str:
        """Return a glob matching only this path, since streams cannot read a plain file path."""
        parent, separator, name = self.uri.rstrip("/").rpartition("/")
        return f"{parent}{separator}{{{name}}}"

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        fs, path = self._resolve()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create the folder {self}")

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_parquet(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Write `df` to a new Parquet folder and return the row count observed during the write."""
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(*) AS n"))
        observed_df.write.parquet(self.uri, partitionBy=partition_by)
        return observation.get["n"]

    def publish_as(self, target: Location) -> None:
        """Atomically rename this file or folder, so readers of `target` never see partial data."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(f"{target} was written by another job")
        if not fs.rename(path, target_path):
            raise OSError(f"cannot rename {self} to {target}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ScratchFolder(Location):
    """A uniquely named folder created by this run. The library deletes no other folders.

    When used as a context manager, the folder is deleted on exit.
    """

    @classmethod
    def under(cls, parent: Location, prefix: str) -> ScratchFolder:
        folder = cls(parent.spark, str(parent / f"{prefix}-{uuid.uuid4().hex}"))
        folder.make_folder()
        return folder

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)
