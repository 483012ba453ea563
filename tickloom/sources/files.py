"""File system helpers for tables on any storage that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self._spark = spark
        self.path = path
        self._path_type = (
            parent._path_type
            if parent
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._location = self._path_type(path)
        self._system = (
            parent._system
            if parent
            else self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}", self)

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def write(self, df: DataFrame, file_format: str = "parquet") -> None:
        """Create the folder from ``df`` and add a ``_SUCCESS`` marker, even if Spark is configured to omit it."""
        df.write.format(file_format).save(self.path)
        self.mark("_SUCCESS")

    def is_complete(self) -> bool:
        """Return whether a `write` to this folder has committed."""
        return self.child("_SUCCESS").exists()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def count(self) -> int:
        """Count the entries in this folder without fetching their names."""
        return len(self._system.listStatus(self._location)) if self.exists() else 0

    def stamp(self) -> str:
        """Return a fingerprint made of the recursive file count and total size. The path may be a single file."""
        summary = self._system.getContentSummary(self._location)
        return f"{summary.getFileCount()}-{summary.getLength()}"

    def added_since(self, fingerprint: str) -> list[str] | None:
        """Return the files added to this flat folder since ``fingerprint``, or None if they cannot be determined.

        The most recently modified files count as added only if the rest are strictly older and match the fingerprint.
        """
        statuses = self._system.listStatus(self._location)
        files = sorted(
            (status.getModificationTime(), status.getLen(), status.getPath().toString())
            for status in statuses
        )
        previous_count = int(fingerprint.partition("-")[0])
        old = files[:previous_count]
        new = files[previous_count:]
        if fingerprint != f"{len(old)}-{sum(size for _, size, _ in old)}" or (
            old and new and old[-1][0] == new[0][0]
        ):
            return None
        return [path for *_, path in new]

    def delivery_stamp(self) -> str:
        """Return `stamp` plus the modification time, since a delivery may be replaced by one of the same size."""
        return f"{self.stamp()}-{self._system.getFileStatus(self._location).getModificationTime()}"

    def qualified_path(self) -> str:
        """Return the fully qualified path, including scheme and authority, as Spark reports it."""
        return self._system.makeQualified(self._location).toString()

    def mark(self, name: str) -> None:
        """Create an empty marker file called ``name`` in this folder."""
        self._system.createNewFile(self.child(name)._location)

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Yield a uniquely named temporary subfolder that is deleted on success and retained on failure."""
        temp_folder = self.child(uuid.uuid4().hex)
        yield temp_folder
        self._system.delete(temp_folder._location, True)
