"""File operations that PySpark does not expose, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self._files.exists(self._at(name)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def parent_and_name(self) -> tuple[Folder, str]:
        qualified_path = self._files.makeQualified(self._hadoop_path(self.path))
        return (
            Folder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise OSError if the target exists or the rename fails."""
        target_path = self._at(new_name)
        if self._files.exists(target_path) or not self._files.rename(
            self._at(name), target_path
        ):
            raise OSError(f"cannot rename {self.path}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_temporary(self, name: str) -> None:
        """Create a subdirectory that is deleted on application exit. Raise FileExistsError if it exists."""
        if self._files.exists(self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self.make(name)
        self._files.deleteOnExit(self._at(name))
