"""Base classes and helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import changed_settings
from tillroll.sinks.table import Table
from tillroll.workspace import short_lived

# State grows with the number of orders, so keep it on disk and use changelog checkpointing.
# Tracking the state row count would cost an extra read for every write.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes on restart.

    With a trigger ``interval`` such as ``"5 minutes"``, it runs until stopped. Without one, it processes
    the available data and exits, which suits scheduled runs. ``state_partitions`` is fixed on the
    first run and defaults to the session's number of shuffle partitions.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last completed micro-batch."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, Spark replays the last batch with the same ID."""

    def _table(self, name: str, **table_options: Any) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", **table_options)

    def _replay(self, batch_df: DataFrame) -> None:
        """Write an already committed batch to the noop sink, since state only advances when rows are consumed."""
        batch_df.write.format("noop").mode("append").save()

    def _start(
        self, rows: DataFrame, defaults: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived():
                self.apply_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        defaults = {**ROCKSDB_STATE_CONFIG, **(defaults or {})}
        overrides = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config at startup, so the overrides can be reverted right after.
        with changed_settings(self.spark, overrides):
            return writer.start(checkpointLocation=f"{self.folder}/_checkpoint")


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted by ``keys``.

    Rows contain totals rather than increments, so batch writes are idempotent.
    """

    keys: tuple[str, ...]

    @cached_property
    def table(self) -> Table:
        return self._table("table", keys=self.keys)

    def read(self) -> DataFrame:
        return self.table.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id=batch_id)


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's current version already includes ``batch_id``."""
    current = table.current()
    return current is not None and current.note.get("batch_id", -1) >= batch_id
