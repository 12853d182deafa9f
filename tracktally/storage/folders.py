"""Folder operations on any Hadoop-compatible file system configured in Spark."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def absolute_path(self) -> str:
        """Return the absolute path, without the URI scheme or host."""
        return self._file_system.makeQualified(self._location).toUri().getPath()

    def uri(self) -> str:
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def has_entry_like(self, pattern: str) -> bool:
        """Check whether any entry name matches a glob, without copying entries out of the JVM."""
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return len(self._file_system.listStatus(self._location, glob_filter)) > 0

    def names(self) -> list[str]:
        """Return entry names, or an empty list if the folder is missing. For small folders only."""
        return [entry.getPath().getName() for entry in self._entries()]

    def n_entries(self) -> int:
        return len(self._entries())

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._file_system.create(self._location.suffix(f"/{name}"), False).close()

    def _entries(self):
        return self._file_system.listStatus(self._location) if self.exists() else []


class TemporaryFolder(Folder):
    """A folder created and owned by this process, deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(
                f"{path} exists already and cannot be used as a temporary folder"
            )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
