"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def file_fingerprints(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """List data files in `paths` recursively, with a hash (`mark`) of each file's path, size and mtime."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(sorted(paths))
    )
    return files_df.selectExpr(
        "path", "xxhash64(path, length, modificationTime) as mark"
    )


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
