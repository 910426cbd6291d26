"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any location Spark can read.
"""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in later applications."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def visible_names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, excluding the hidden ones that Spark ignores."""
        return [
            name for name in self.names_in(folder) if not name.startswith(("_", "."))
        ]

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"Could not rename {source} to {target}")

    def move_once(self, source: str, target: str) -> None:
        """Move ``source`` unless ``target`` already exists, so that retries are idempotent."""
        if not self.exists(target):
            self.move(source, target)

    def move_contents(self, source: str, target: str) -> None:
        """Move the entries of ``source`` missing from ``target``, recursively merging partitions."""
        for name in self.names_in(source):
            if not self.exists(f"{target}/{name}"):
                self.move(f"{source}/{name}", f"{target}/{name}")
            elif "=" in name:
                self.move_contents(f"{source}/{name}", f"{target}/{name}")

    def make_folder(self, path: str) -> None:
        """Create a folder and any missing parents."""
        self._fs.mkdirs(self._path(path))


class TemporaryFolder(FileSystem):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier.

    These folders are the only thing the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(self.path)
        self._fs.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.cancelDeleteOnExit(self._path(self.path))
        self._fs.delete(self._path(self.path), True)
