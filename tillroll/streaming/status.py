"""Streaming order counts per status, updated from each order's latest change."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.maintenance.changes import CHANGE_ORDER_COLUMNS, is_deletion
from tillroll.operators.reshape import union_all
from tillroll.operators.shares import share_of_total
from tillroll.operators.weights import tally
from tillroll.sinks.table import Table
from tillroll.streaming.job import StreamJob, is_batch_committed

# Rewriting the state for this many orders costs about as much as the overhead of the Python call.
ORDERS_PER_STATE_ROW = 1_024
MIN_STATE_ROWS = 1_024

# Each input record may load a state row, so the batch size limits how much state a task holds in memory.
ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2500"}


class StatusCounts(StreamJob):
    """Count orders per status, tracking each order in Spark's keyed state so cost scales with batch size.

    Hundreds of orders share a state row, because each state row that a batch touches requires a Python call.
    """

    @cached_property
    def counts(self) -> Table:
        return self._table("counts")

    @cached_property
    def starting_orders(self) -> Table:
        return self._table("starting_orders")

    def start(
        self, changes: DataFrame, orders: DataFrame, expected_orders: int | None = None
    ) -> StreamingQuery:
        """Start consuming ``changes``. ``orders`` is the initial snapshot and is only read on the first start.

        The first start also sizes the state for ``expected_orders``, by default four times the snapshot's row count.
        """
        if self.starting_orders.current() is None:
            num_state_rows = max(
                (expected_orders or 4 * orders.count()) // ORDERS_PER_STATE_ROW,
                MIN_STATE_ROWS,
            )
            self.starting_orders.replace(
                tally(orders, "order_id", "status", count="copies"),
                state_rows=num_state_rows,
            )
        copies = F.when(is_deletion(), 0).otherwise(1).alias("copies")
        status_changes = changes.select(
            "order_id",
            F.col("changed_at").cast("string"),
            "change_id",
            "status",
            copies,
        )
        events = union_all(
            [self.starting_orders.read_once(), _keep_latest_changes(status_changes)]
        )
        return self._start(
            _compute_status_deltas(
                events, self.starting_orders.current().note["state_rows"]
            ),
            ARROW_BATCH_CONFIG,
        )

    def read(self) -> DataFrame:
        return share_of_total(self.counts.read(), "status_count")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.counts, batch_id):
            return self._replay(batch)
        partial_counts = (
            batch.unionByName(self.counts.read()) if self.counts.current() else batch
        )
        counts = partial_counts.groupBy("status").agg(
            F.sum("status_count").alias("status_count")
        )
        self.counts.replace(counts.filter(F.col("status_count") > 0), batch_id=batch_id)


def _keep_latest_changes(changes: DataFrame) -> DataFrame:
    """Keep the latest change per order in each Arrow batch, reducing skew from hot keys before the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(
                [(name, "descending") for name in CHANGE_ORDER_COLUMNS],
                null_placement="at_start",
            )
            yield batch.take(pc.index_in(batch["order_id"].unique(), batch["order_id"]))

    return changes.mapInArrow(deduplicate_batches, changes.schema)


def _compute_status_deltas(events: DataFrame, num_state_rows: int) -> DataFrame:
    """Compute ``status_count`` deltas as events supersede earlier events for the same order.

    An event with no change log position represents an order's rows in the initial snapshot. Until that order
    changes, only its ID is stored, in a list for its status. Events are serialized into a single JSON column
    because every Python call has per-column overhead.

    The update function is nested so that it is pickled by value and executors do not need this package installed.
    """

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        unchanged_groups, changes = (
            map(json.loads, state.get) if state.exists else ([], [])
        )
        unchanged = defaultdict(
            list,
            {
                (status, copies): order_ids
                for status, copies, order_ids in unchanged_groups
            },
        )
        latest_changes = {change[0]: change for change in changes}
        deltas = Counter()
        for batch in batches:
            for event in json.loads(f"[{','.join(batch['claim'])}]"):
                order_id, status, copies = (
                    event.get("order"),
                    event.get("status"),
                    event["n"],
                )
                position = [event.get("at"), event.get("id")]
                if position == [None, None]:
                    unchanged[status, copies].append(order_id)
                    deltas[status] += copies
                    continue
                if order_id in latest_changes:
                    _, *previous_position, previous_status, previous_copies = (
                        latest_changes[order_id]
                    )
                    if position <= previous_position:
                        continue
                    deltas[previous_status] -= previous_copies
                latest_changes[order_id] = [order_id, *position, status, copies]
                deltas[status] += copies
        unchanged_groups = []
        for (status, copies), order_ids in unchanged.items():
            if unchanged_ids := [
                order_id for order_id in order_ids if order_id not in latest_changes
            ]:
                unchanged_groups.append([status, copies, unchanged_ids])
            deltas[status] -= copies * (len(order_ids) - len(unchanged_ids))
        state.update(
            (json.dumps(unchanged_groups), json.dumps(list(latest_changes.values())))
        )
        yield pd.DataFrame(deltas.items(), columns=["status", "status_count"])

    fields = {
        "order": "order_id",
        "at": "changed_at",
        "id": "change_id",
        "status": "status",
        "n": "copies",
    }
    by_state_row = events.select(
        F.pmod(F.xxhash64("order_id"), F.lit(num_state_rows)).alias("state_row"),
        F.to_json(
            F.struct(*(F.col(column).alias(name) for name, column in fields.items()))
        ).alias("claim"),
    ).groupBy("state_row")
    state_schema = "unchanged string, last_changes string"
    return by_state_row.applyInPandasWithState(
        update_state,
        "status string, status_count long",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
