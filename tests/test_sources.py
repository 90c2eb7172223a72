from __future__ import annotations

import gzip
import uuid
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import query_duckdb, assert_same_rows, rows_of
from tests.support.databases import create_embedded_database
from tests.support.plans import get_max_task_share
from tillroll import Shop, open_shop
from tillroll.plans.quality import table_check
from tillroll.session import changed_settings
from tillroll.sources.csv_files import stage_csv_files
from tillroll.sources.database import Database
from tillroll.sources.schemas import SCHEMAS, SchemaError, conform_to_schema

ORDER_ROWS = [
    (
        -(2**63),
        1,
        "",
        datetime(2023, 10, 1, 0, 30),
        datetime(2023, 3, 25, 23, 30, 0, 1),
        datetime(1, 1, 1),
    ),
    (
        2**63 - 1,
        None,
        " Olá\U0001f600 ",
        None,
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
        None,
    ),
    *[(None, None, None, None, None, None)] * 2,
    *[(7, 7, "repeated", None, None, None)] * 20,
    *[
        (number, number, "delivered", datetime(2024, 1, 1), None, None)
        for number in range(100, 200)
    ],
]


@pytest.fixture(scope="module")
def database(spark):
    orders_ddl = """shop_orders (order_id BIGINT, customer_id BIGINT, status VARCHAR(99),
        purchased_at TIMESTAMP, delivered_at TIMESTAMP, promised_at TIMESTAMP)"""
    receipts_ddl = (
        "receipts (ref VARCHAR(9), kind VARCHAR(9), amount DECIMAL(8,2), extra INT)"
    )
    return create_embedded_database(
        spark,
        {
            orders_ddl: ORDER_ROWS,
            receipts_ddl: [(f"o'{n}", "card", n, 0) for n in range(9)],
        },
    )


def test_conform_to_schema_resolves_columns_by_name_and_casts_types(spark):
    row = (
        date(2024, 1, 2),
        "ab12",
        5,
        "x",
        datetime(2023, 10, 1, 0, 30, 0, 7, timezone.utc),
        None,
        1.5,
    )
    schema = "promised_at date, ORDER_ID string, buyer int, status string, purchased_at timestamp, delivered_at void"
    source_df = spark.createDataFrame([row], f"{schema}, unused double")
    orders_df = conform_to_schema(
        source_df, "shop_orders", {"shop_orders.customer_id": "buyer"}
    )
    assert orders_df.columns == SCHEMAS["shop_orders"].names
    assert rows_of(orders_df) == [
        ("ab12", 5, "x", datetime(2023, 10, 1, 0, 30, 0, 7), None, datetime(2024, 1, 2))
    ]


def test_table_check_reports_all_schema_errors_in_table(spark, awkward_shop):
    shop = open_shop(spark, awkward_shop)
    invalid_shop = shop.replacing(
        shop_items=shop.items.drop("freight").withColumn("price", F.lit("cheap"))
    )
    with pytest.raises(
        SchemaError,
        match=r"shop_items\.price is string.*shop_items\.freight is missing",
    ):
        table_check(spark, invalid_shop)


@pytest.mark.parametrize("opener", [Shop.from_folder, Shop.from_tables])
def test_missing_table_error_includes_table_name(spark, tmp_path, opener):
    with pytest.raises(SchemaError, match="shop_orders is missing"):
        table_check(spark, opener(spark, str(tmp_path)))


def test_catalog_source_supports_name_mapping(spark, awkward_shop):
    table_name = f"vendors_{uuid.uuid4().hex}"
    open_shop(spark, awkward_shop).sellers.toDF("vendor").write.saveAsTable(table_name)
    shop = Shop.from_catalog(
        spark,
        "default",
        {"shop_sellers": table_name, "shop_sellers.seller_id": "vendor"},
    )
    assert_same_rows(shop.sellers, query_duckdb(awkward_shop, "FROM shop_sellers"))


def test_database_from_settings_builds_jdbc_url_and_hides_password():
    # These are dummy credentials for this test.
    database = Database.from_settings(
        {"DB_HOST": "db.example", "DB_NAME": "shop", "DB_PASSWORD": "made-up-word"}
    )
    assert (database.url, database.user) == (
        "jdbc:postgresql://db.example:5432/shop",
        "postgres",
    )
    assert database.properties()[
        "password"
    ] == "made-up-word" and "made-up-word" not in repr(database)
    assert "password" not in Database.from_settings({}).properties()


def test_jdbc_partitions_are_balanced_with_clustered_ids(spark, database):
    partition_sizes_df = (
        database.read_table(spark, "shop_orders", slices=4)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        max(row["count"] for row in partition_sizes_df.collect()) <= len(ORDER_ROWS) / 3
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_split_across_jdbc_partitions(spark, hot_key):
    rows = [(hot_key, f"method {n}", 5) for n in range(100)] + [
        (hot_key, "card", n) for n in range(100)
    ]
    payments_ddl = (
        "shop_payments (order_id BIGINT, method VARCHAR(20), amount DECIMAL(8,2))"
    )
    database = create_embedded_database(spark, {payments_ddl: rows})
    assert (
        get_max_task_share(database.read_table(spark, "shop_payments", slices=4)) < 0.4
    )


def test_query_rejects_result_exceeding_max_rows(spark, database):
    with pytest.raises(ValueError, match="124 rows are too many"):
        database.query(spark, "SELECT order_id FROM shop_orders", max_rows=100)


def test_database_source_supports_string_keys_and_name_mapping(spark, database):
    name_mapping = {
        "shop_payments": "receipts",
        "shop_payments.order_id": "ref",
        "shop_payments.method": "kind",
    }
    assert_same_rows(
        Shop.from_database(spark, database, name_mapping).payments,
        [(f"o'{n}", "card", Decimal(n)) for n in range(9)],
    )
    with pytest.raises(SchemaError, match=r"shop_payments\.order_id is missing"):
        database.read_table(spark, "shop_payments", names={"shop_payments": "receipts"})
    with pytest.raises(ValueError, match="plain table name"):
        database.read_table(
            spark, "shop_payments", names={"shop_payments": "receipts; --"}
        )


def test_csv_lines_are_numbered_across_splits_and_staged_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    assert stage_csv_files(spark, input_dir, output_dir).isEmpty()
    lines = [
        "order_id,method,amount",
        "",
        *(f"{order_id},card,1.00" for order_id in range(500)),
    ]
    (input_dir / "shop_payments_2025-01-31.csv").write_bytes(
        "\r\n".join(lines).encode()
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        staged_df = stage_csv_files(spark, input_dir, output_dir)
    expected = [
        (n, "shop_payments_2025-01-31.csv", "shop_payments", n, line)
        for n, line in enumerate(lines, start=1)
    ]
    assert_same_rows(staged_df, expected)

    # The second line is deliberately invalid UTF-8.
    (input_dir / "shop_items.[1].csv.gz").write_bytes(
        gzip.compress(b"header\n\xff\xfe\n")
    )
    new_rows = [
        (502 + n, "shop_items.[1].csv.gz", "shop_items", n, line)
        for n, line in [(1, "header"), (2, None)]
    ]
    assert_same_rows(stage_csv_files(spark, input_dir, output_dir), new_rows)
    assert stage_csv_files(spark, input_dir, output_dir).isEmpty()
    assert_same_rows(
        Shop.from_tables(spark, output_dir).import_lines, expected + new_rows
    )
