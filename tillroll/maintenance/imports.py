"""Idempotent ingestion of CSV lines into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.maintenance.arrivals import get_incremental_rows
from tillroll.operators.joins import salted_join
from tillroll.operators.reshape import union_all
from tillroll.operators.weights import tally
from tillroll.session import run_concurrently
from tillroll.sinks.table import Table
from tillroll.sources.csv_lines import (
    LOADED,
    get_accepted_lines,
    parse_lines,
    drop_headers,
    get_rejected_lines,
)
from tillroll.sources.schemas import ORDER_DETAILS, SCHEMAS, TEXT
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import materialize, new_scratch_path, short_lived

IMPORT_TARGETS = ("shop_orders", "shop_items", "shop_payments", "shop_customers")

UNKNOWN_TABLE = "unknown_table"
NO_ID = "no_id"


@short_lived()
def dataset_import(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Load each pending line into ``output/<table>``, or into ``output/quarantine`` with a rejection reason.

    Returns line counts per file and outcome, computed from the written tables. Every row keeps its
    ``line_id`` and lines already in any output table are skipped, so a repeated or resumed run
    loads nothing twice. IDs must contain only digits unless ``text_ids`` is set.
    """
    output = output or new_scratch_path(spark, "dataset_import")
    targets = {name: Table(spark, f"{output}/{name}") for name in IMPORT_TARGETS}
    quarantine = Table(spark, f"{output}/quarantine")
    lines = _exclude_imported_lines(
        open_shop(spark, source).import_lines, *targets.values(), quarantine
    )

    unmatched = (
        drop_headers(lines)
        .filter(~F.col("table_name").isin(*targets))
        .withColumn("outcome", F.lit(UNKNOWN_TABLE))
    )
    parsed = materialize(
        union_all(
            [*(parse_lines(lines, name, text_ids) for name in targets), unmatched]
        )
    )
    writes = [partial(quarantine.append, get_rejected_lines(parsed))]
    for name, table in targets.items():
        records = get_accepted_lines(parsed).filter(F.col("table_name") == name)
        writes.append(
            partial(
                table.append,
                records.select(*SCHEMAS[name].names, "line_id", "file_name"),
            )
        )
    run_concurrently(spark, writes)

    loaded = [
        table.read().select(
            "file_name", F.lit(name).alias("table_name"), F.lit(LOADED).alias("outcome")
        )
        for name, table in targets.items()
    ]
    rejected = quarantine.read().select(
        "file_name", "table_name", F.col("reason").alias("outcome")
    )
    return tally(
        union_all([*loaded, rejected]),
        "file_name",
        "table_name",
        "outcome",
        count="n_lines",
    )


@short_lived()
def import_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append pending orders that are not yet in ``output/imported_orders`` and return the inserted rows.

    The table is initialized from the shop's orders and is append-only. If an order has several lines,
    the last to arrive is kept. Invalid lines are written to ``output/imported_orders_quarantine``.
    Subsequent runs are incremental and parse only newly arrived lines.
    """
    shop = open_shop(spark, source)
    output = output or new_scratch_path(spark, "import_orders")
    orders = Table(spark, f"{output}/imported_orders")
    quarantine = Table(spark, f"{output}/imported_orders_quarantine")
    if orders.current() is None:
        orders.replace(shop.orders.withColumn("line_id", F.lit(None).cast("long")))

    outcome = F.when(
        (F.col("outcome") == LOADED) & F.col("order_id").isNull(), NO_ID
    ).otherwise(F.col("outcome"))
    text_ids = shop.orders.schema["order_id"].dataType == TEXT
    lines, watermark = get_incremental_rows(
        shop.import_lines, "line_id", orders.current().note.get("bookmark")
    )
    parsed = materialize(
        parse_lines(lines, "shop_orders", text_ids).withColumn("outcome", outcome)
    )
    quarantine.append(_exclude_imported_lines(get_rejected_lines(parsed), quarantine))
    latest_line = F.max_by(F.struct(*ORDER_DETAILS, "line_id"), "line_id").alias("last")
    incoming = materialize(
        get_accepted_lines(parsed)
        .groupBy("order_id")
        .agg(latest_line)
        .select("order_id", "last.*")
    )
    # The materialized lines have a known size: if it is small, existing order IDs are scanned but not shuffled.
    existing_ids = salted_join(
        orders.read().select("order_id"),
        incoming.select("order_id"),
        "order_id",
        "left_semi",
    )
    new_orders = incoming.join(existing_ids.distinct(), "order_id", "left_anti")
    return orders.read_newest_write(orders.append(new_orders, bookmark=watermark))


def _exclude_imported_lines(lines: DataFrame, *tables: Table) -> DataFrame:
    imported_ids = [
        table.read().select("line_id") for table in tables if table.current()
    ]
    return (
        lines.join(union_all(imported_ids), "line_id", "left_anti")
        if imported_ids
        else lines
    )
