"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. No method deletes or overwrites files."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(location)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def full_name(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List entry names in sorted order, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this directory. The destination must not already exist."""
        target_path = self._path_type(self._path, new_name)
        self._files.mkdirs(target_path.getParent())
        if self.has(new_name) or not self._files.rename(
            self._path_type(self._path, name), target_path
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {self.full_name()}.")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(
                f"Another job has just written {self.full_name()}/{name}."
            )
