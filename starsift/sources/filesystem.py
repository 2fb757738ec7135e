"""Directory listings and small metadata files, accessed through the Hadoop FileSystem API that Spark uses."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from starsift.errors import OutputError


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark._jvm
        self._new_path = self._hadoop("fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def matches(self) -> list[str]:
        """Return the path itself if it exists; otherwise expand it as a glob pattern."""
        return (
            [self.path]
            if self.exists()
            else self._paths(self._fs.globStatus(self._root))
        )

    def names(self) -> list[str]:
        """List the sorted names of direct children. A missing path lists nothing, and a file lists its own name."""
        child_paths = (
            self._paths(self._fs.listStatus(self._root)) if self.exists() else []
        )
        return [path.rpartition("/")[2] for path in child_paths]

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._root).isFile()

    def size_of(self, name: str) -> int:
        return self._fs.getFileStatus(self._new_path(self._root, name)).getLen()

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._new_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Write a JSON file atomically by renaming a temporary file. The target must not already exist."""
        temp_path = self._new_path(self._root, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        target_path = self._new_path(self._root, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise OutputError(
                f"{self.path}/{name} was written by another job at the same time"
            )

    def create_for_this_run(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise OutputError(f"{self.path} exists already")
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def end_run(self) -> None:
        """Delete the directory immediately, but only if ``create_for_this_run`` created it."""
        if self._fs.cancelDeleteOnExit(self._root):
            self._fs.delete(self._root, True)

    def _paths(self, statuses: Any) -> list[str]:
        if statuses is None:
            return []
        # Fetch all paths from the JVM as a single string to avoid several Py4J calls per file.
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        return sorted(
            filter(
                None,
                self._jvm.scala.Predef.genericWrapArray(paths)
                .mkString("\0")
                .split("\0"),
            )
        )

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")


class CommitLog:
    """A directory of versioned JSON commits, where the latest commit holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        stems = [name.removesuffix(".json") for name in self._folder.names()]
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def read(self, version: int) -> Any:
        return self._folder.read_json(f"{version:08d}.json")

    def write(self, version: int, content: Any) -> None:
        self._folder.publish_json(f"{version:08d}.json", content)
