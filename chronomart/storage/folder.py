"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Return a unique file or directory name starting with `prefix`."""
    return f"{prefix}-{uuid.uuid4().hex}"


class Folder:
    """A directory accessed through the session's Hadoop configuration. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._file_system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._file_system.makeQualified(root_path).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in subdirectory `name`, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._file_system.listStatus(self._locate(name))
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. An existing file is never overwritten."""
        temp_name = generate_unique_name(f"{name}.draft")
        stream = self._file_system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        target = self._locate(new_name)
        self._file_system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._file_system.rename(
            self._locate(name), target
        ):
            raise FileExistsError(self.path_of(new_name))

    def make(self, name: str) -> None:
        self._file_system.mkdirs(self._locate(name))

    def remove(self, name: str) -> None:
        self._file_system.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))
