"""Versioned tables with atomic commits.

Every write goes to a new subdirectory, and a small manifest then lists the data directories (parts)
that make up the new version::

    orders/_versions/00000002.json
    orders/write=00000001-5f3a9c1e/month=2024-11/part-...parquet
    orders/write=00000002-b07d2e44/month=2024-12/part-...parquet

If a job fails before writing its manifest, the previous version stays current. A job can also read
the table it is overwriting. Files are never deleted: ``superseded`` lists what a retention job can
remove once no reader needs it. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.joins import salted_join
from tillroll.sinks.files import Folder, Journal
from tillroll.sinks.formats import FORMATS, PARQUET, FileFormat

MAX_PARTS = 32

_WRITE_COLUMN = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class Version:
    """Manifest of one table version: everything needed to read it, plus commit metadata in ``note``."""

    number: int
    file_format: str
    schema: dict[str, Any]
    keys: list[str]
    parts: list[str]
    note: dict[str, Any]


class Table:
    """A versioned table stored in ``folder``. The optional arguments are only needed for writing.

    ``split_by`` is the partition column. With ``keys``, appends are upserts: a row replaces any
    earlier row with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        split_by: str | None = None,
        keys: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.split_by = split_by
        self.keys = list(keys)
        self.file_format = file_format
        self._versions = Journal(spark, f"{self.folder}/_versions")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        number = self._versions.last_number()
        return self.version(number) if number else None

    def version(self, number: int) -> Version:
        """Return a committed version by number, starting at 1."""
        return Version(**self._versions.read(number))

    def read(
        self, version: Version | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of ``version`` (default: current). Later writes do not affect the result.

        For a keyed table, ``matching`` filters to the keys it contains before the deduplication shuffle.
        """
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        schema = StructType.fromJson(version.schema)
        file_format = FORMATS[version.file_format]
        df = self.spark.read.load(
            [f"{self.folder}/{part}" for part in version.parts],
            file_format.name,
            StructType([*schema]).add(_WRITE_COLUMN, "string"),
            basePath=self.folder,
            **file_format.read_options,
        )
        if matching is not None:
            df = salted_join(
                df,
                matching.select(*version.keys),
                version.keys,
                "left_semi",
                null_safe=True,
            )
        if version.keys:
            values = F.struct(
                *(name for name in schema.names if name not in version.keys)
            )
            latest_df = df.groupBy(*version.keys).agg(
                F.max_by(values, _WRITE_COLUMN).alias("newest")
            )
            df = latest_df.select(*version.keys, "newest.*")
        return df.to(schema.toNullable())

    def read_newest_write(self, version: Version) -> DataFrame:
        """Read only the rows added by ``version``."""
        added_parts = [
            part
            for part in version.parts
            if _parse_write_number(part) == version.number
        ]
        return self.read(dataclasses.replace(version, parts=added_parts))

    def read_once(self) -> DataFrame:
        """Read a single-part table as a stream that emits all rows in its first micro-batch."""
        version = self.current()
        [part] = version.parts
        schema = StructType.fromJson(version.schema)
        return self.spark.readStream.load(
            f"{self.folder}/{part}", version.file_format, schema
        )

    def replace(self, rows: DataFrame, **note: Any) -> Version:
        """Overwrite the table with ``rows``."""
        return self.publish(self.stage(rows), **note)

    def append(
        self, rows: DataFrame, max_parts: int = MAX_PARTS, **note: Any
    ) -> Version:
        """Append ``rows``. For a keyed table this is a merge-on-read upsert, and ``rows`` must be unique by key.

        A table that has reached ``max_parts`` is compacted first to bound manifest size and read cost.
        """
        current = self.current()
        if current and not self.split_by and len(current.parts) >= max_parts:
            self._compact(current)
        return self.publish(self.stage(rows, keep=lambda part: True), **note)

    def replace_splits(
        self, rows: DataFrame, partitions: Collection[str | None], **note: Any
    ) -> Version:
        """Overwrite ``partitions`` with ``rows``, keeping the files of all other partitions.

        A listed partition with no new rows is dropped from the table.
        """
        return self.publish(
            self.stage(
                rows, keep=lambda part: _parse_partition_value(part) not in partitions
            ),
            **note,
        )

    def stage(
        self, rows: DataFrame, keep: Callable[[str], bool] = lambda part: False
    ) -> Version:
        """Write ``rows`` and return an uncommitted version that also retains the current parts matching ``keep``."""
        current = self.current()
        retained_parts = list(filter(keep, current.parts)) if current else []
        if (
            retained_parts
            and StructType.fromJson(current.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"{rows.schema.simpleString()} is not the schema of {self.folder}"
            )
        number = current.number + 1 if current else 1
        write_dir = f"{_WRITE_COLUMN}={number:08d}-{uuid.uuid4().hex[:8]}"
        rows = self.file_format.guarded(rows)
        if self.split_by:
            # Rebalance so that a small partition gets one file and a large one is spread across tasks.
            writer = rows.hint("rebalance", self.split_by).write.partitionBy(
                self.split_by
            )
        else:
            writer = rows.write
        writer.save(
            f"{self.folder}/{write_dir}",
            self.file_format.name,
            **self.file_format.write_options,
        )
        new_parts = self._splits_in(write_dir) if self.split_by else [write_dir]
        return Version(
            number,
            self.file_format.name,
            rows.schema.jsonValue(),
            self.keys,
            retained_parts + new_parts,
            note={},
        )

    def publish(self, staged: Version, **note: Any) -> Version:
        """Commit a staged version. Fails if another writer has committed since it was staged."""
        version = dataclasses.replace(staged, note=note)
        self._versions.add(dataclasses.asdict(version), version.number)
        return version

    def superseded(self, oldest_retained: Version | None = None) -> list[str]:
        """List data directories that neither ``oldest_retained`` (default: current) nor a later version can use."""
        version = oldest_retained or self.current()
        if version is None:
            return []
        data_dirs = []
        for write_dir in Folder(self.spark, self.folder).names():
            if (
                write_dir.startswith(f"{_WRITE_COLUMN}=")
                and _parse_write_number(write_dir) <= version.number
            ):
                is_partitioned = any(
                    part.startswith(f"{write_dir}/") for part in version.parts
                )
                data_dirs += (
                    self._splits_in(write_dir) if is_partitioned else [write_dir]
                )
        return [
            f"{self.folder}/{data_dir}"
            for data_dir in data_dirs
            if data_dir not in version.parts
        ]

    def _compact(self, version: Version) -> None:
        """Run size-tiered compaction. An older part is merged only once the newer parts add up to its size, so
        most of the table is untouched and a row is rewritten about once each time the table doubles.
        """
        sizes = [
            Folder(self.spark, f"{self.folder}/{part}").size() for part in version.parts
        ]
        merge_start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        merged_df = self.read(
            dataclasses.replace(version, parts=version.parts[merge_start:])
        )
        staged = self.stage(
            merged_df, keep=lambda part: part in version.parts[:merge_start]
        )
        self.publish(staged, **version.note)

    def _splits_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in Folder(self.spark, f"{self.folder}/{write_dir}").names()
            if "=" in name
        ]


def store(rows: DataFrame, folder: str, split_by: str | None = None) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, folder, split_by)
    return table.read(table.replace(rows))


def _parse_write_number(part: str) -> int:
    return int(part.removeprefix(f"{_WRITE_COLUMN}=").partition("-")[0])


def _parse_partition_value(part: str) -> str | None:
    value = part.rpartition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)
