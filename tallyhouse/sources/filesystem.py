"""Small-file and directory operations through the same Hadoop FileSystem API that Spark uses."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries."""
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def data_files(self, path: str) -> list[str]:
        """List the paths in a directory, or the path of a single file, excluding hidden entries."""
        paths = (
            entry.getPath().toString()
            for entry in self._fs.listStatus(self._path(path))
        )
        return [
            file
            for file in paths
            if not file.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def empty_files(self, pattern: str) -> Iterator[str]:
        """Yield zero-byte files at or under the matching paths, skipping hidden entries as Spark does."""
        entries = list(self._fs.globStatus(self._path(pattern)) or ())
        while entries:
            entry = entries.pop()
            is_dir = entry.isDirectory()
            if (is_dir or not entry.getLen()) and not (
                path := entry.getPath()
            ).getName().startswith(_HIDDEN_PREFIXES):
                if is_dir:
                    entries += self._fs.listStatus(path)
                else:
                    yield path.toString()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file; fails if it already exists."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Write a new file; fails if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> bool:
        """Move a file or directory; this is atomic on local disks and HDFS."""
        return self._fs.rename(self._path(source), self._path(target))

    def delete(self, directory: str) -> None:
        """Recursively delete a scratch directory created by the caller."""
        self._fs.delete(self._path(directory), True)
