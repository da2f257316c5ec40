"""Read and write small metadata files on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API.

    Each instance tracks the entries it created and can only delete those.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str = ".") -> bool:
        """Return whether the entry exists. Defaults to checking the directory itself."""
        return self._fs.exists(self._child(name))

    def size(self, name: str = ".") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return (
            self._fs.getContentSummary(self._child(name)).getLength()
            if self.has(name)
            else 0
        )

    def modified_at(self, name: str) -> float:
        """Return an entry's modification time in seconds since the epoch."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime() / 1000

    def names(self, directory: str = ".") -> list[str]:
        """List a directory's entries sorted by name, excluding temporary files and Spark marker files."""
        entries = (
            self._fs.listStatus(self._child(directory)) if self.has(directory) else []
        )
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith("_")
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if nothing matches."""
        matches = self._fs.globStatus(self._child(pattern))
        if not matches:
            return None
        return matches[len(matches) - 1].getPath().getName()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Like :meth:`create_bytes`, for UTF-8 text."""
        self.create_bytes(name, content.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        self._made.add(name)

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique name for a directory that the caller is about to write."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def made(self, name: str) -> bool:
        """Return whether this instance created the entry or its top-level directory."""
        top_level, *subpath = name.split("/")
        return top_level in self._made and ".." not in subpath

    def remove(self, name: str) -> None:
        """Recursively delete an entry created by this instance."""
        if not self.made(name):
            raise PermissionError(f"{self.path}/{name} was not made by this job")
        self._fs.delete(self._child(name), True)
        self._made.discard(name)
