"""Small-file I/O on any file system that Spark is configured for.

Used only for metadata; table data is always read and written by executors.
"""

import json
import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def plain_uri(uri: str) -> str:
    """Strip an empty authority from the URI to match the format of Spark's file metadata."""
    return re.sub(r"^(\w+):///", r"\1:/", uri)


class HadoopFileSystem:
    """Wraps the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, location: str) -> str:
        return self._fs.makeQualified(self._path(location)).toString()

    def mount(self, location: str) -> tuple[str, str]:
        """Return the location's URI before and after resolving mount tables and symlinks."""
        path = self._fs.makeQualified(self._path(location))
        logical_uri, resolved_uri = (
            p.toUri().toString() for p in (path, self._fs.resolvePath(path))
        )
        return plain_uri(logical_uri), plain_uri(resolved_uri)

    def exists(self, location: str) -> bool:
        return self._fs.exists(self._path(location))

    def is_file(self, location: str) -> bool:
        return self._fs.isFile(self._path(location))

    def stamp(self, location: str) -> tuple[int, int]:
        """Return a file's size and modification time."""
        status = self._fs.getFileStatus(self._path(location))
        return status.getLen(), status.getModificationTime()

    def move(self, location: str, target: str) -> None:
        """Move a file or directory; raises ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(location), self._path(target)):
            raise OSError(f"could not move {location} to {target}")

    def remove(self, location: str) -> None:
        """Delete a file or directory. Use only on paths that the caller created in this run."""
        self._fs.delete(self._path(location), True)

    def remove_at_exit(self, location: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path(location))

    def names_in(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def data_sizes(self, directory: str) -> list[int]:
        """Return the size of each Parquet file directly under the directory."""
        return list(self.data_files(directory).values())

    def data_files(self, directory: str) -> dict[str, int]:
        """Return the size of each Parquet file directly under the directory, keyed by name."""
        pattern = self._path(f"{escape_glob(directory)}/*.parquet")
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.globStatus(pattern)
        }

    def footprint(self, directory: str) -> tuple[int, int]:
        """Return the directory's recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._path(directory))
        return summary.getFileCount(), summary.getLength()

    def read_json(self, location: str) -> dict:
        return json.loads(self.read_bytes(location))

    def read_bytes(self, location: str, offset: int = 0) -> bytes:
        stream = self._fs.open(self._path(location))
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, location: str, record: dict) -> None:
        self.create_bytes(location, json.dumps(record).encode())

    def create_bytes(self, location: str, content: bytes) -> None:
        """Create a file atomically; raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{location}.{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(location) or not self._fs.rename(
            temp_path, self._path(location)
        ):
            raise FileExistsError(location)
