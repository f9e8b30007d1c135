"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._make_path = self._java("org.apache.hadoop.fs.Path")
        self.location = self._make_path(self.path)
        self.file_system = self.location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.path, child.location = f"{self.path}/{name}", self._make_path(
            self.location, name
        )
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self.file_system.makeQualified(self.location).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def create(self) -> None:
        self.file_system.mkdirs(self.location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return (
            self.file_system.getContentSummary(self.location).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        # Fetch the listing as one string, "{<folder>/a,<folder>/b}", to avoid three JVM calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.location)
        )
        if len(paths) == 0:
            return []
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return sorted(
            path.rpartition("/")[2]
            for path in listing.split(f",{paths[0].getParent().toString()}")
        )

    def data_names(self) -> list[str]:
        """Return the names that Spark would read, excluding marker files and uncommitted writes."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self.file_system.createNewFile((self / name).location)

    def rename(self, name: str, new_name: str) -> None:
        if not self.file_system.rename(
            (self / name).location, (self / new_name).location
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        with closing(self.file_system.create((self / name).location, True)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self.file_system.open((self / name).location)) as stream:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self.file_system.setTimes((self / name).location, epoch_millis, -1)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
