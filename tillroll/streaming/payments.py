"""Streaming jobs for payment reconciliation and ingestion."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.payments import TOLERANCE, compute_order_balances
from tillroll.sinks.table import Table
from tillroll.sources.csv_lines import (
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from tillroll.sources.schemas import SCHEMAS
from tillroll.streaming.job import StreamJob, UpsertJob, is_batch_committed
from tillroll.workspace import materialize


class OrderBalances(UpsertJob):
    """Compute each order's payments minus item prices and freight. The two input streams need not be in sync."""

    keys = ("order_id",)

    def start(self, items: DataFrame, payments: DataFrame) -> StreamingQuery:
        """Start the query on both streams. State is four numbers per order, regardless of its row count."""
        has_items_and_payments = (F.col("n_items") > 0) & (F.col("n_payments") > 0)
        balances_df = compute_order_balances(items, payments).select(
            "order_id",
            "n_items",
            "n_payments",
            F.col("difference").alias("balance"),
            (has_items_and_payments & (F.abs("difference") <= TOLERANCE)).alias(
                "is_settled"
            ),
        )
        return self._start(balances_df)


class PaymentImport(StreamJob):
    """Ingest payment CSV lines, appending each exactly once to either the payments or the quarantine table."""

    @cached_property
    def payments(self) -> Table:
        return self._table("payments")

    @cached_property
    def quarantine(self) -> Table:
        return self._table("quarantine")

    def start(self, lines: DataFrame, text_ids: bool = False) -> StreamingQuery:
        """Start the query on the ``lines`` stream, ignoring lines for other tables."""
        return self._start(parse_lines(lines, "shop_payments", text_ids))

    def read(self) -> DataFrame:
        return self.payments.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        valid_df = get_accepted_lines(parsed_df).select(
            "line_id", *SCHEMAS["shop_payments"].names
        )
        for table, df in (
            (self.quarantine, get_rejected_lines(parsed_df)),
            (self.payments, valid_df),
        ):
            if not is_batch_committed(table, batch_id):
                table.append(df, batch_id=batch_id)
