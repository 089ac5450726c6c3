"""Small-file I/O and directory listing on any file system accessible to Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._hadoop_path(str(location))
        self.file_system = unqualified_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self.file_system.makeQualified(unqualified_path)
        self.uri: str = self.path.toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.exists() and self.file_system.getFileStatus(self.path).isFile()

    def names(self) -> list[str]:
        """List entry names non-recursively. Return an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        ]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``.

        Only that name is transferred from the JVM.
        """
        matches = self.file_system.globStatus(self._hadoop_path(self.path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self.path, f".{uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._hadoop_path(self.path, name)
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")
