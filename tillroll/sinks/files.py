"""Helpers for small metadata files stored alongside the data on any Hadoop file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` rather than overwriting an existing file."""
        temp_path = self._draft(text)
        target_path = self._child(name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def update_text(self, name: str, text: str) -> None:
        """Create or overwrite a file atomically, so that readers never see a partial write."""
        file_context_cls = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileContext")
        rename_enum = getattr(self._spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = file_context_cls.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(self._draft(text), self._child(name), options)

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target_path = self._hadoop_path(path)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._location, target_path
        ):
            raise OSError(f"{self.path} could not be moved to {path}")

    def discard(self) -> None:
        """Delete the folder recursively. Use only for intermediate results that this run wrote to a new path."""
        self._files.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Delete the folder when the application exits. Has no effect if the folder does not exist yet."""
        self._files.deleteOnExit(self._files.makeQualified(self._location))

    def _draft(self, text: str) -> Any:
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def _child(self, name: str) -> Any:
        return self._hadoop_path(self._location, name)


class Journal:
    """An append-only log of JSON records in a folder, with consecutive sequence numbers starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty.

        Uses binary search because listing a streaming job's long journal is expensive.
        """

        def is_missing(seq_num: int) -> bool:
            return not self._folder.holds(_record_name(seq_num))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def read(self, seq_num: int) -> Any:
        return json.loads(self._folder.read_text(_record_name(seq_num)))

    def add(self, record: Any, seq_num: int | None = None) -> int:
        """Append a record and return its sequence number. Fails if ``seq_num`` is given and already exists."""
        seq_num = seq_num or self.last_number() + 1
        self._folder.publish_text(_record_name(seq_num), json.dumps(record, indent=1))
        return seq_num


def _record_name(seq_num: int) -> str:
    return f"{seq_num:08d}.json"
