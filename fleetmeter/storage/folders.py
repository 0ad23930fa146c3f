"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession

_RECORD, _COMPLETE = "_record.json", "_COMPLETE"


class Folder:
    """A directory on shared storage. No method deletes, moves or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at `relative_path`."""
        return self._files.exists(self._hadoop_path(self._root, relative_path))

    def mark(self, relative_path: str) -> None:
        """Create an empty marker file at `relative_path` if it does not exist."""
        self._files.createNewFile(self._hadoop_path(self._root, relative_path))

    def names(self) -> list[str]:
        """Return sorted entry names, skipping those starting with "." or "_". Empty if the directory does not exist."""
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith((".", "_"))
        )

    def numbers(self, prefix: str) -> list[int]:
        """Return n for each entry named <prefix>=<n>, in ascending order."""
        name_parts = (name.partition("=") for name in self.names())
        return sorted(int(value) for key, _, value in name_parts if key == prefix)


class Versions(Folder):
    """The version=<n> directories of a stored object. A version becomes visible once its record is committed."""

    def next_number(self) -> int:
        """Return the next unused version number, taking uncommitted versions into account."""
        return max(self.numbers("version"), default=0) + 1

    def commit(self, version: int, record: dict) -> None:
        """Commit a version by writing its metadata record, followed by the completion marker."""
        stream = self._files.create(
            self._hadoop_path(self._root, f"version={version}/{_RECORD}"), False
        )
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.mark(f"version={version}/{_COMPLETE}")

    def latest_record(self) -> dict | None:
        """Return the metadata record of the latest committed version, or None if there is none."""
        for version in reversed(self.numbers("version")):
            if self.has(f"version={version}/{_COMPLETE}"):
                stream = self._files.open(
                    self._hadoop_path(self._root, f"version={version}/{_RECORD}")
                )
                try:
                    return json.loads(stream.readAllBytes())
                finally:
                    stream.close()
        return None
