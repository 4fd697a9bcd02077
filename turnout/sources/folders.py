"""Publish output directories atomically.

Output is written to a hidden staging directory and then renamed. Like Spark's streaming checkpoints,
this requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_METADATA_FILE = "_note.json"


@dataclass(frozen=True)
class PartitionDirectory:
    """A directory of Hive-style ``key=value`` partitions on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def values(self, key: str) -> list[str]:
        """List the published values of a partition key."""
        filesystem = self._filesystem()
        path = self._hadoop_path(self.path)
        if not filesystem.exists(path):
            return []
        names = (status.getPath().getName() for status in filesystem.listStatus(path))
        return [
            name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
        ]

    def numbers(self, key: str) -> list[int]:
        """List the published values of an integer partition key in ascending order."""
        return sorted(map(int, self.values(key)))

    def child(self, key: str, value: object) -> str:
        """Return the path of a partition."""
        return f"{self.path}/{key}={value}"

    def subfolder(self, key: str, value: object) -> PartitionDirectory:
        """Return a partition as a ``PartitionDirectory``, whether or not it exists."""
        return PartitionDirectory(self.spark, self.child(key, value))

    def has(self, key: str, value: object) -> bool:
        """Return whether a partition has been published."""
        return self._filesystem().exists(self._hadoop_path(self.child(key, value)))

    def publish(
        self, key: str, value: object, write_fn: Callable[[str], bool | None]
    ) -> None:
        """Call ``write_fn`` with a hidden staging path, then commit the output unless it returns False.

        Only this call's staging directory is cleaned up. Any left by a killed run stay hidden from readers.
        """
        filesystem = self._filesystem()
        target_path = self._hadoop_path(self.child(key, value))
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staging_path = self._hadoop_path(f"{self.path}/{staging_name}")
        try:
            if write_fn(f"{self.path}/{staging_name}") is False:
                return
            if filesystem.exists(target_path):
                raise FileExistsError(
                    f"another run has published {self.child(key, value)}"
                )
            if not filesystem.rename(staging_path, target_path):
                raise OSError(f"could not publish {self.child(key, value)}")
            # If a concurrent run published after the check, the rename moved the staging directory inside the target.
            staging_path = self._hadoop_path(f"{self.child(key, value)}/{staging_name}")
            if filesystem.exists(staging_path):
                raise FileExistsError(
                    f"another run has published {self.child(key, value)}"
                )
        finally:
            filesystem.delete(staging_path, True)

    def write_note(self, metadata: object) -> None:
        """Write a small JSON metadata file to the directory, hidden from table readers."""
        stream = self._filesystem().create(
            self._hadoop_path(f"{self.path}/{_METADATA_FILE}"), False
        )
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self) -> Any:
        """Read the directory's JSON metadata file."""
        stream = self._filesystem().open(
            self._hadoop_path(f"{self.path}/{_METADATA_FILE}")
        )
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _filesystem(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
