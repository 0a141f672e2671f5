"""File and folder operations for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Files and folders created by this process. Deletion is restricted to these paths and their contents.
_created_folders: set[str] = set()


def unique_name() -> str:
    """Generate a random folder name that is unique across runs."""
    return uuid.uuid4().hex[:16]


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        root = self._path(location)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(self / name))

    def create(self) -> None:
        self._fs.mkdirs(self._path(self.location))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        matches = self._fs.globStatus(self._path(self / pattern)) or []
        prefix_length = len(self.location) + 1
        return sorted(match.getPath().toString()[prefix_length:] for match in matches)

    def claim(self, name: str) -> str:
        """Register an unused path as owned by this run, so it can be deleted later, and return its location."""
        if self.exists(name):
            raise FileExistsError(self / name)
        _created_folders.add(self / name)
        return self / name

    def remove_own(self, name: str) -> bool:
        """Delete a path if this run created it or one of its ancestors. Return whether it was deleted."""
        parts = name.split("/")
        path_prefixes = (
            self / "/".join(parts[:depth]) for depth in range(1, len(parts) + 1)
        )
        if ".." in parts or _created_folders.isdisjoint(path_prefixes):
            return False
        _created_folders.discard(self / name)
        return self._fs.delete(self._path(self / name), True)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. The path must not already exist."""
        temp_name = f"{name}.{unique_name()}.tmp"
        stream = self._fs.create(self._path(self / temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)
        _created_folders.add(self / name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(self / name), target
        ):
            raise FileExistsError(self / new_name)


class TemporaryFolder(Folder):
    """A new folder under ``parent`` that is deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/spokehouse-{unique_name()}")
        self.create()
        self._fs.deleteOnExit(self._path(self.location))

    def remove(self) -> None:
        self._fs.delete(self._path(self.location), True)
        self._fs.cancelDeleteOnExit(self._path(self.location))
