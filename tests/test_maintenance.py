"""Check that maintenance jobs produce the same tables when rerun, resumed or given out-of-order input."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.shops import generate_edge_case_tables, write_shop_tables
from tillroll import Shop
from tillroll.maintenance.arrivals import get_incremental_rows
from tillroll.maintenance.facts import order_facts
from tillroll.maintenance.imports import dataset_import, import_orders
from tillroll.maintenance.sales_refresh import state_sales_refresh
from tillroll.maintenance.upsert import orders_upsert
from tillroll.maintenance.validation import order_validation
from tillroll.sinks.table import Table
from tillroll.workspace import observed_steps


def get_partition_versions(table):
    """Map each partition in the current table version to the version number that wrote it."""
    return {
        part.rpartition("=")[2]: int(part.removeprefix("write=")[:8])
        for part in table.current().parts
    }


def test_import_writes_typed_records_and_quarantine_reasons(spark, tmp_path):
    # The malformed lines are synthetic test data.
    csv_lines = [
        "order_id,method,amount",
        '007,"a ""b"", c",-1.5',
        ',"",',
        "",
        '1,a"b,2',
        "1,card",
        "1,card,2.005",
    ]
    lines = [
        (n, "p.csv", "shop_payments", n, text)
        for n, text in enumerate(csv_lines, start=1)
    ]
    lines.append((9, "s.csv", "stock", 2, None))
    dataset_import(
        spark, write_shop_tables(tmp_path / "in", import_lines=lines), str(tmp_path)
    )
    assert_same_rows(
        Shop.from_tables(spark, str(tmp_path)).payments,
        [(7, 'a "b", c', Decimal("-1.50")), (None, None, None)],
    )
    reasons = ["blank", "bad_shape", "bad_shape", "bad_value", "unknown_table"]
    assert_same_rows(
        Table(spark, tmp_path / "quarantine").read(),
        [(*line, reason) for line, reason in zip(lines[3:], reasons)],
    )


def test_import_orders_is_idempotent_and_preserves_existing_rows(
    spark, awkward_shop, tmp_path
):
    inserted_rows = rows_of(import_orders(spark, awkward_shop, str(tmp_path)))
    assert sorted(row[:3] for row in inserted_rows) == [
        (901, 2, 'ship,ped "x"'),
        (902, None, None),
        (903, 3, " spaced "),
        (917, 1, 'long " text ' * 20_000),
    ]
    quarantine = Table(spark, tmp_path / "imported_orders_quarantine")
    quarantined_rows = rows_of(quarantine.read())
    assert import_orders(spark, awkward_shop, str(tmp_path)).isEmpty()
    assert_same_rows(quarantine.read(), quarantined_rows)
    assert_same_rows(
        Table(spark, tmp_path / "imported_orders").read(),
        [(*row, None) for row in generate_edge_case_tables()["orders"]] + inserted_rows,
    )


def test_validation_produces_unique_orders_without_data_loss(
    spark, awkward_shop, tmp_path
):
    order_validation(spark, awkward_shop, str(tmp_path))
    clean_rows, quarantined_rows = (
        rows_of(Table(spark, tmp_path / name).read())
        for name in ("clean_orders", "order_quarantine")
    )
    assert len({row[0] for row in clean_rows}) == len(clean_rows) > 0
    assert_same_rows(
        clean_rows + [row[:-1] for row in quarantined_rows],
        generate_edge_case_tables()["orders"],
    )


def test_order_facts_are_partitioned_by_month_and_overwrite_previous_run(
    spark, awkward_shop, tmp_path
):
    order_facts(spark, awkward_shop, str(tmp_path))
    shop = write_shop_tables(tmp_path / "in", orders=[(1, 1, "x", "2024-05-01"), (2,)])
    assert order_facts(spark, shop, str(tmp_path)).count() == 2
    assert get_partition_versions(Table(spark, tmp_path / "order_facts")) == {
        "2024-05": 2,
        "__HIVE_DEFAULT_PARTITION__": 2,
    }


@pytest.fixture
def changing_shop(tmp_path):
    """Write a shop dataset with order change events.

    Order 1 stays in January, order 2 moves from February to April and to another state, and order 3 is deleted.
    """
    return write_shop_tables(
        tmp_path / "in",
        orders=[
            (order_id, 1, "shipped", f"2024-0{order_id}-10") for order_id in (1, 2, 3)
        ],
        items=[(order_id, 1, 1, f"{order_id}0") for order_id in (1, 2, 3)],
        customers=[(1, "x", "AA"), (2, "y", "BB")],
        order_changes=[
            (1, 2, "update", "2025-01-02", "2025-01-02", 2, "shipped", "2024-04-10"),
            (3, 3, "delete", "2025-01-05", "2025-01-05"),
            (2, 3, "update", "2025-01-04", "2025-02-01", 1, "delivered", "2024-03-10"),
        ],
    )


def test_upsert_ignores_late_update_to_deleted_order_and_skips_unaffected_partitions(
    spark, changing_shop, tmp_path
):
    current_df = orders_upsert(spark, changing_shop, str(tmp_path)).select(
        "order_id", "customer_id", "purchased_at"
    )
    assert_same_rows(
        current_df, [(1, 1, datetime(2024, 1, 10)), (2, 2, datetime(2024, 4, 10))]
    )
    assert get_partition_versions(Table(spark, tmp_path / "current_orders")) == {
        "2024-01": 1,
        "2024-04": 2,
        "2025-01": 2,
    }


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, changing_shop, tmp_path
):
    for _ in range(2):
        refreshed_df = state_sales_refresh(spark, changing_shop, str(tmp_path))
        assert_same_rows(
            refreshed_df, [("2024-01", "AA", 10, 10), ("2024-04", "BB", 20, None)]
        )
        assert get_partition_versions(Table(spark, tmp_path / "state_sales")) == {
            "2024-01": 1,
            "2024-04": 2,
        }


def test_refresh_restores_original_sales_when_order_month_is_reverted(spark, tmp_path):
    move_event = (
        1,
        2,
        "update",
        "2025-01-02",
        "2025-01-02",
        1,
        "shipped",
        "2024-01-10",
    )
    revert_event = (
        2,
        2,
        "update",
        "2025-01-03",
        "2025-01-03",
        1,
        "shipped",
        "2024-02-10",
    )

    def run_refresh(output, *changes):
        orders = [
            (order_id, 1, "shipped", f"2024-0{order_id}-10") for order_id in (1, 2)
        ]
        tables = dict(
            orders=orders,
            items=[(1, 1, 1, "10"), (2, 1, 1, "20")],
            customers=[(1, "x", "AA")],
        )
        shop = write_shop_tables(tmp_path / "in", order_changes=changes, **tables)
        return state_sales_refresh(spark, shop, str(tmp_path / output))

    original_sales = [("2024-01", "AA", 10, 10), ("2024-02", "AA", 20, 20)]
    assert_same_rows(run_refresh("stepwise", move_event), [("2024-01", "AA", 30, 10)])
    assert_same_rows(run_refresh("stepwise", move_event, revert_event), original_sales)
    assert_same_rows(run_refresh("at_once", move_event, revert_event), original_sales)
    assert get_partition_versions(
        Table(spark, tmp_path / "at_once" / "state_sales")
    ) == {"2024-01": 1, "2024-02": 2}


def test_incremental_read_includes_late_rows_below_bookmark(spark):
    df = spark.range(10)
    _, bookmark = get_incremental_rows(df.filter("id IN (1, 5)"), "id", None)
    assert rows_of(
        get_incremental_rows(df.filter("id IN (1, 5, 8)"), "id", bookmark)[0]
    ) == [(8,)]
    assert (3,) in rows_of(
        get_incremental_rows(df.filter("id IN (1, 3, 5)"), "id", bookmark)[0]
    )


def test_incremental_import_parses_only_new_lines(spark, tmp_path):
    lines = [(n, "f.csv", "shop_orders", n, f"{n % 5},1,new,,,") for n in range(2, 8)]
    import_orders(
        spark, write_shop_tables(tmp_path / "in", import_lines=lines[:4]), str(tmp_path)
    )
    step_row_counts = []
    with observed_steps(lambda df: step_row_counts.append(df.count())):
        inserted_df = import_orders(
            spark, write_shop_tables(tmp_path / "in", import_lines=lines), str(tmp_path)
        )
    assert [row.line_id for row in inserted_df.collect()] == [6] and max(
        step_row_counts
    ) == 2
