"""File system operations for sinks, on any storage that Spark supports."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop file system for ``root``.

    Operations never overwrite existing paths, and an instance only deletes paths it created.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI so that non-Spark libraries can resolve the path."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        return self._system.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in matches]

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"cannot move {source} to {target}; is another run writing here?"
            )
        self._made.add(target)

    def claim(self, path: str) -> None:
        """Mark a path as owned by this instance before writing to it, failing if it exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._made.add(path)

    def discard(self, path: str) -> None:
        """Delete a file or directory only if this instance created it."""
        if path in self._made:
            self._made.remove(path)
            self._system.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def keep_json(self, path: str, value: Any) -> Any:
        """Write a small value as JSON unless the file exists, and return the stored value."""
        if not self.exists(path):
            temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
            stream = self._system.create(self._path(temp_path), False)
            try:
                stream.write(json.dumps(value, indent=2).encode())
            finally:
                stream.close()
            self.move(temp_path, path)
        return self.read_json(path)
