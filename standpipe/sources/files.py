"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object-store path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, because one Py4J call per entry is slow for large folders.
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rsplit("/", 1)[1] for path in listing.splitlines())

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def make_temporary_folder(self) -> Callable[[], object]:
        """Create this folder, which must not exist, and mark it for deletion when Spark exits.

        Returns a cleanup function that deletes it immediately.
        """
        if self.exists():
            raise FileExistsError(self.uri())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return lambda: self._files.delete(self._path, True)
