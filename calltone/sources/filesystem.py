"""File operations used by the jobs, on any file system that Spark is configured for."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyarrow import fs
from pyspark.sql import SparkSession

# The marker file that Spark creates once a write has completed.
SUCCESS_MARKER = "_SUCCESS"


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path for use in a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Location:
    """A file or folder, addressed by any path or URI that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString()
        self._is_own = False

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def is_empty(self) -> bool:
        """Return whether this location is an empty folder or does not exist."""
        return not (
            self.exists() and self._files.listStatusIterator(self._path).hasNext()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match the pattern."""
        return len(self._matches(pattern))

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self._is_own = True

    def remove_temporary_folder(self) -> None:
        """Delete the folder, which must have been created by ``make_temporary_folder`` on this instance."""
        if not self._is_own:
            raise PermissionError(f"{self.uri} is not a temporary folder of this job")
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
        self._is_own = False

    def touch(self) -> None:
        """Create an empty marker file, and its parent folders, unless it exists."""
        self._files.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Write a small new file atomically."""
        temp_file = Location(self._spark, "/.".join(self.uri.rsplit("/", 1)))
        with closing(self._files.create(temp_file._path, True)) as file:
            file.write(text.encode())
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as file:
            return file.readAllBytes().decode()

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
