"""Run streaming jobs with out-of-order input and mid-batch failures, and compare the results with plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import query_duckdb, assert_same_rows, rows_of
from tests.support.shops import generate_edge_case_tables, write_shop_tables
from tillroll import open_shop
from tillroll.session import changed_settings
from tillroll.sinks.table import Table
from tillroll.sources.feeds import read_feed
from tillroll.streaming.job import ROCKSDB_STATE_CONFIG
from tillroll.streaming.orders import HourlyChanges, OverdueOrders, TransitTimes
from tillroll.streaming.payments import OrderBalances, PaymentImport
from tillroll.streaming.sales import StateSales
from tillroll.streaming.status import StatusCounts

TABLES = generate_edge_case_tables()
CHANGES = sorted(
    {(*change, *[None] * (10 - len(change))) for change in TABLES["order_changes"]},
    key=lambda c: (c[3], c[0]),
)
LATEST_CHANGES = {change[1]: change for change in CHANGES}


@pytest.fixture
def feed(spark, awkward_shop, tmp_path):
    """Yield a function that streams an edge-case table as three micro-batches of randomly ordered rows."""

    def open_feed(table_name):
        arrow_table = pq.read_table(f"{awkward_shop}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        input_dir = tmp_path / "inbox" / table_name
        input_dir.mkdir(parents=True)
        for file_index in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[file_index::3]),
                input_dir / f"{file_index}.parquet",
            )
        return read_feed(spark, input_dir, table_name, files_per_batch=1)

    with changed_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield open_feed


@pytest.fixture
def run_with_failures(monkeypatch):
    """Return a runner that fails a job once after each table commit in its second batch, restarting it each time."""
    original_publish = Table.publish
    failed_tables = set()

    def publish_then_fail(table, staged, **metadata):
        version = original_publish(table, staged, **metadata)
        if metadata.get("batch_id") == 1 and table.folder not in failed_tables:
            failed_tables.add(table.folder)
            raise OSError("made to fail")
        return version

    def run_with_restarts(job, *inputs):
        while True:
            try:
                job.start(*inputs).awaitTermination()
            except StreamingQueryException as error:
                assert "made to fail" in str(error)
            else:
                assert failed_tables
                return job.read()

    monkeypatch.setattr(Table, "publish", publish_then_fail)
    return run_with_restarts


def test_status_counts(spark, awkward_shop, tmp_path, feed, run_with_failures):
    counts = Counter(
        order[2] for order in TABLES["orders"] if order[0] not in LATEST_CHANGES
    )
    counts.update(
        change[6] for change in LATEST_CHANGES.values() if change[2] != "delete"
    )
    result_df = run_with_failures(
        StatusCounts(spark, tmp_path),
        feed("shop_order_changes"),
        open_shop(spark, awkward_shop).orders,
    )
    assert_same_rows(
        result_df,
        [(status, n, n / counts.total() * 100) for status, n in counts.items()],
    )


@pytest.mark.parametrize("id_type", ["int64", "string"])
def test_status_counts_with_duplicate_and_null_ids_and_statuses(
    spark, tmp_path, id_type
):
    job = StatusCounts(spark, tmp_path / "job", state_partitions=2)
    input_dir = tmp_path / "inbox"
    large_id = 2**62
    input_dir.mkdir()
    special_chars = '"],\\\n\U0001f600'
    initial_orders = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 1, None),
        (None, 1, "a"),
        (None, 1, "a"),
        (large_id, 1, ""),
        (large_id + 1, 1, special_chars),
    ]
    orders_df = open_shop(
        spark, write_shop_tables(tmp_path / "start", orders=initial_orders)
    ).orders
    orders_df = orders_df.withColumn(
        "order_id", orders_df.order_id.cast("string" if id_type == "string" else "long")
    )

    def process_changes(*changes):
        changelog = [
            (change_id, order_id, op, f"2025-01-{day}", None, 1, status)
            for change_id, order_id, op, day, status in changes
        ]
        arrow_table = pq.read_table(
            f"{write_shop_tables(tmp_path / 'in', order_changes=changelog)}/shop_order_changes.parquet"
        )
        arrow_table = arrow_table.set_column(
            1, "order_id", arrow_table["order_id"].cast(pa.type_for_alias(id_type))
        )
        pq.write_table(
            arrow_table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )
        stream_df = read_feed(
            spark, input_dir, "shop_order_changes", text_ids=id_type == "string"
        )
        job.start(stream_df, orders_df).awaitTermination()
        return {status: n for status, n, _ in rows_of(job.read())}

    assert process_changes() == {"a": 4, None: 1, "": 1, special_chars: 1}
    first_changes = [
        (5, 1, "update", 12, special_chars),
        (4, 1, "update", 12, "b"),
        (6, large_id, "delete", 12, ""),
    ]
    assert process_changes(*first_changes, *first_changes) == {"a": 2, special_chars: 2}
    late_changes = [(7, large_id, "update", 11, "b"), (3, 1, "delete", 12, None)]
    assert process_changes(
        *first_changes,
        *late_changes,
        (8, None, "update", 13, ""),
        (9, 2, "Delete", 13, None),
    ) == {special_chars: 2, "": 1, None: 1}


def test_state_sized_for_a_million_orders_updates_at_most_1024_groups(spark, tmp_path):
    ids = range(6_000)
    hot_key_changes = [
        (n, 1, "update", "2025-01-10", None, 1, f"step {n}") for n in ids
    ]
    shop = write_shop_tables(
        tmp_path / "in",
        orders=[(n, 1, "created") for n in ids],
        order_changes=hot_key_changes,
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{shop}/shop_order_changes.parquet"), input_dir / "0.parquet"
    )
    job = StatusCounts(spark, tmp_path / "job", state_partitions=2)
    query = job.start(
        read_feed(spark, input_dir, "shop_order_changes"),
        open_shop(spark, shop).orders,
        1_000_000,
    )
    query.awaitTermination()
    assert_same_rows(job.read().drop("percent"), [("created", 5_999), ("step 5999", 1)])
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated <= 1_024


def test_hourly_changes(spark, tmp_path, feed, run_with_failures):
    counts = defaultdict(lambda: [0, 0])
    for _, _, op, changed_at, received_at, _, status, *_ in CHANGES:
        counts[changed_at.replace(minute=0), op, status][
            received_at - changed_at > timedelta(hours=72)
        ] += 1
    result_df = run_with_failures(
        HourlyChanges(spark, tmp_path), feed("shop_order_changes")
    )
    assert_same_rows(
        result_df, [(*key, *group_counts) for key, group_counts in counts.items()]
    )


def test_transit_times(spark, tmp_path, feed, run_with_failures):
    first_status_times = {
        (change[1], change[6]): change[3]
        for change in reversed(CHANGES)
        if change[2] != "delete"
    }
    shipments = [
        (
            order_id,
            first_status_times.get((order_id, "shipped")),
            first_status_times.get((order_id, "delivered")),
        )
        for order_id in LATEST_CHANGES
    ]
    expected = [
        (
            order_id,
            shipped_at,
            delivered_at,
            (delivered_at - shipped_at) / timedelta(hours=1),
        )
        for order_id, shipped_at, delivered_at in shipments
        if shipped_at and delivered_at
    ]
    assert_same_rows(
        run_with_failures(TransitTimes(spark, tmp_path), feed("shop_order_changes")),
        expected,
    )


def test_overdue_orders(spark, tmp_path, feed, run_with_failures):
    max_event_time = CHANGES[-1][3]
    expected = [
        (
            order_id,
            status,
            promised_at,
            (max_event_time - promised_at) / timedelta(days=1),
        )
        for _, order_id, op, _, _, _, status, _, delivered_at, promised_at in LATEST_CHANGES.values()
        if op != "delete"
        and not delivered_at
        and promised_at
        and promised_at < max_event_time
        if status not in ("delivered", "canceled", "unavailable")
    ]
    assert expected
    assert_same_rows(
        run_with_failures(OverdueOrders(spark, tmp_path), feed("shop_order_changes")),
        expected,
    )


def test_order_becomes_overdue_without_update_and_late_event_does_not_reopen_it(
    spark, tmp_path
):
    job = OverdueOrders(spark, tmp_path / "job")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def process_change(change_id, order_id, day, status, promised_at=None):
        change = (
            change_id,
            order_id,
            "update",
            f"2025-01-{day}",
            "2025-02-01",
            1,
            status,
            None,
            None,
            promised_at,
        )
        arrow_table = pq.read_table(
            f"{write_shop_tables(tmp_path / 'in', order_changes=[change])}/shop_order_changes.parquet"
        )
        pq.write_table(arrow_table, input_dir / f"{change_id}.parquet")
        job.start(read_feed(spark, input_dir, "shop_order_changes")).awaitTermination()
        return rows_of(job.read())

    assert process_change(1, 1, 10, "shipped", "2025-01-10") == []
    assert process_change(2, 2, 12, "created") == [
        (1, "shipped", datetime(2025, 1, 10), 2.0)
    ]
    assert process_change(3, 1, 14, "delivered") == []
    assert process_change(4, 1, 13, "shipped", "2025-01-10") == []


def test_state_sales(spark, awkward_shop, tmp_path, feed, run_with_failures):
    statement = """SELECT strftime(purchased_at, '%Y-%m'), state, count(*), sum(price)
        FROM shop_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
        WHERE purchased_at IS NOT NULL GROUP BY ALL"""
    result_df = run_with_failures(
        StateSales(spark, tmp_path), feed("shop_items"), open_shop(spark, awkward_shop)
    )
    assert_same_rows(result_df, query_duckdb(awkward_shop, statement))


@pytest.mark.parametrize(
    ("kind", "table"),
    [(StatusCounts, "shop_order_changes"), (StateSales, "shop_items")],
)
def test_orders_snapshot_is_read_only_in_first_batch(
    spark, awkward_shop, tmp_path, feed, kind, table
):
    shop = open_shop(spark, awkward_shop)
    job = kind(spark, tmp_path)
    query = job.start(feed(table), shop.orders if kind is StatusCounts else shop)
    query.awaitTermination()
    orders_read = [
        sum(
            source.numInputRows
            for source in progress.sources
            if "inbox" not in source.description
        )
        for progress in query.recentProgress
    ]
    assert orders_read[0] > 0 and orders_read[1:] == [0, 0]


def test_order_balances(spark, tmp_path, feed, run_with_failures):
    n_items, n_payments = (
        Counter(row[0] for row in TABLES[table]) for table in ("items", "payments")
    )
    balances = defaultdict(Decimal)
    for order_id, *_, price, freight in TABLES["items"]:
        balances[order_id] -= (price or 0) + (freight or 0)
    for order_id, _, amount in TABLES["payments"]:
        balances[order_id] += amount or 0
    expected = [
        (
            order_id,
            n_items[order_id],
            n_payments[order_id],
            balance,
            order_id in n_items & n_payments and abs(balance) <= Decimal("0.01"),
        )
        for order_id, balance in balances.items()
        if order_id is not None
    ]
    assert_same_rows(
        run_with_failures(
            OrderBalances(spark, tmp_path), feed("shop_items"), feed("shop_payments")
        ),
        expected,
    )


def test_every_payment_line_is_stored_exactly_once(
    spark, tmp_path, feed, run_with_failures
):
    job = PaymentImport(spark, tmp_path)
    imported_rows = rows_of(run_with_failures(job, feed("shop_import_lines")))
    valid_rows = (
        [(1, "card", 10)] * 2
        + [(2, "two\nlines", Decimal("-0.5"))]
        + [(None, None, None)] * 2
    )
    assert_same_rows(
        [row[1:] for row in imported_rows],
        [*valid_rows, (3, '"', Decimal("9999999999.99")), (4, "card", 0)],
    )
    line_ids = [
        line[0]
        for line in TABLES["import_lines"]
        if line[2] == "shop_payments" and line[3] > 1
    ]
    assert (
        sorted(row[0] for row in imported_rows + rows_of(job.quarantine.read()))
        == line_ids
    )


def test_processing_time_trigger_keeps_query_active_with_rocksdb_state(
    spark, tmp_path, feed
):
    query = TransitTimes(spark, tmp_path, "100 milliseconds", state_partitions=3).start(
        feed("shop_order_changes")
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        [state] = query.recentProgress[0].stateOperators
        assert state.numShufflePartitions == 3 and any(
            "rocksdb" in name for name in state.customMetrics
        )
    finally:
        query.stop()
    assert all(spark.conf.get(name, None) is None for name in ROCKSDB_STATE_CONFIG)
