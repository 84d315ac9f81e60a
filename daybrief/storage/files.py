"""File operations for the storage layer, using the Spark session's Hadoop FileSystem API."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A path on the cluster's file system. `location / "name"` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the `column=value` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def make_folder(self) -> None:
        """Create a directory at this path if it does not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        file_system, path = self._resolve()
        file_system.createNewFile(path)

    def move_to(self, target: Location) -> None:
        """Rename this directory to `target`, which must not exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so joins against it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)
