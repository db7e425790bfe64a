"""File utilities for any Spark-readable storage, built on the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of all entries matching a glob, including nested files."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return sum(
            self._files.getContentSummary(entry.getPath()).getLength()
            for entry in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str, staging_name: str) -> None:
        """Write a new file to `staging_name` and rename it, so readers never see partial writes."""
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(staging_name, name)

    def remove(self, name: str) -> None:
        """Recursively delete a file or subfolder."""
        self._files.delete(self._child(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this folder, creating parent folders as needed."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"cannot move {self._child(name)} to {target}")
