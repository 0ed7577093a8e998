"""List directories and read and write small text files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default file system if the path has no scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob. Unlike `names`, this avoids per-entry JVM calls."""
        return len(self._files.globStatus(self._path_type(self._path, pattern)) or ())

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_note(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._path_type(self._path, f".draft-{uuid4().hex}")
        target_path = self._path_type(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. Use only for directories created by this run."""
        self._files.deleteOnExit(self._path)
