from __future__ import annotations

import csv
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import ParseException

from tests.support.compare import query_duckdb, assert_same_rows, rows_of
from tests.support.databases import create_embedded_database
from tests.support.plans import count_rows_read
from tests.support.shops import generate_edge_case_tables, write_shop_tables
from tillroll import Shop, open_shop
from tillroll.plans.delivery import delivery_delay_by_state
from tillroll.plans.sales import monthly_sales, state_sales_frames
from tillroll.plans.scales import numeric_profile
from tillroll.reports import workbook
from tillroll.reports.analyst_sql import ShopSql, read_statements, sql_query, sql_report
from tillroll.reports.charts import chart_data_export, chart_report
from tillroll.reports.dialect import DialectError
from tillroll.session import changed_settings
from tillroll.sinks.files import Folder
from tillroll.sinks.formats import FORMATS
from tillroll.sinks.report import Report, sheet_names
from tillroll.workspace import get_shared_folder


def format_month(month):
    return month and f"{month:%Y-%m}"


def get_current_report_dir(report_root):
    return report_root / (report_root / "CURRENT.txt").read_text().strip()


def read_report_csvs(report_root):
    """Return the data lines of each CSV dataset in the current report, ordered by file name."""
    datasets = (
        path
        for path in get_current_report_dir(report_root).glob("[!_]*")
        if path.is_dir()
    )
    return {
        dataset.name: [
            row
            for path in sorted(dataset.rglob("*.csv"))
            for row in path.read_text().splitlines()[1:]
        ]
        for dataset in datasets
    }


def test_chart_report_rerun_replaces_previous_report(
    spark, awkward_shop, empty_shop, tmp_path
):
    initial_rows = rows_of(chart_report(spark, awkward_shop, str(tmp_path)))
    assert all(
        (get_current_report_dir(tmp_path / "charts") / chart).is_dir()
        for chart in {row[0] for row in initial_rows}
    )
    assert_same_rows(chart_report(spark, awkward_shop, str(tmp_path)), initial_rows)
    assert chart_report(spark, empty_shop, str(tmp_path)).isEmpty()


def test_color_scale_anchors_cover_numeric_columns_except_ids(spark):
    rows = [(1, "a", n, None) for n in (1, 2, 3, 10, None)]
    sheet_df = spark.createDataFrame(rows, "order_id int, t string, x int, `y/z` int")
    colors = ("AA0000", "FFFF00", "00AA00")
    anchors_df = workbook.sheet_anchors(
        spark, {"s": sheet_df, "texts": sheet_df.select("t")}
    )
    assert_same_rows(
        anchors_df,
        [
            ("s", "x", 4, 1, 2.5, 10, *colors),
            ("s", "y/z", 0, None, None, None, *colors),
        ],
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_multi_file_sheet_preserves_sort_order(spark, tmp_path, file_format):
    report = Report(spark, tmp_path, FORMATS[file_format])
    report.export(
        {
            "sorted": lambda: spark.range(3_000, numPartitions=12).selectExpr(
                "id", "repeat(id, id div 100) t"
            )
        }
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert [row.id for row in report.read()["sorted"].collect()] == list(
            range(3_000)
        )


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_counts_rows_without_rereading_output(spark, tmp_path, file_format):
    n_rows = 50_000
    report = Report(spark, tmp_path, FORMATS[file_format])
    export = partial(
        report.export,
        {"long": lambda: spark.range(n_rows, numPartitions=2)},
        drop_if_empty=["long"],
    )
    assert count_rows_read(spark, export) < 1.5 * count_rows_read(
        spark, spark.range(n_rows).count
    )
    assert [sheet.n_rows for sheet in report.manifest()] == [n_rows]


@pytest.mark.parametrize("file_format", FORMATS)
def test_manifest_row_counts_match_exported_data(spark, tmp_path, file_format):
    edge_case_rows = [
        (None, None),
        ("", ""),
        (" ", None),
        ("a", "b"),
        ("two\n\nlines", '"'),
        ("#", "\r"),
    ] * 2
    df = spark.createDataFrame(edge_case_rows, "a string, b string")
    sheets = {
        "sorted": df.orderBy("a"),
        "top": df.orderBy("a").limit(3),
        "none": df.filter("false"),
    }
    report = Report(spark, tmp_path, FORMATS[file_format])
    report.export({name: partial(sheets.get, name) for name in sheets})
    manifest_counts = {sheet.name: sheet.n_rows for sheet in report.manifest()}
    actual_counts = {
        name: len(sheet_df.collect())
        for name, sheet_df in report.read(in_order=False).items()
    }
    assert manifest_counts == actual_counts == {"sorted": 12, "top": 3, "none": 0}


def test_reexport_leaves_no_stale_data_in_report(spark, tmp_path):
    report = Report(spark, tmp_path, FORMATS["csv"])
    report.export(
        {
            "a": lambda: spark.range(5),
            "b": lambda: spark.range(5),
            "gone": lambda: spark.range(5),
        }
    )
    report.export(
        {"a": lambda: spark.range(2), "b": lambda: spark.range(0)}, drop_if_empty=["b"]
    )
    assert read_report_csvs(tmp_path) == {"a": ["0", "1"]}


def test_workbook_is_rewritten_only_when_its_input_changes(spark, tmp_path):
    shop = write_shop_tables(tmp_path / "in", **generate_edge_case_tables())
    output_dir = str(tmp_path / "out")
    report = workbook.get_workbook(spark, output_dir)
    initial_rows = rows_of(workbook.workbook_export(spark, shop, output_dir))
    assert rows_of(workbook.workbook_export(spark, shop, output_dir)) == initial_rows
    assert {sheet.written_in_run for sheet in report.manifest()} == {1}
    write_shop_tables(tmp_path / "in")
    assert rows_of(workbook.workbook_export(spark, shop, output_dir)) == [
        ("orders_sample", 1, 0, "amount", 0)
    ]
    assert list(report.read()) == ["orders_sample"]


def test_sheets_share_intermediates_and_completed_export_skips_recomputation(
    spark, tmp_path
):
    n_orders = 5_000
    shop = write_shop_tables(
        tmp_path / "in",
        orders=[(order_id, 1) for order_id in range(n_orders)],
        customers=[(1, "x", "AA")],
    )
    scratch_dir = Folder(spark, f"{get_shared_folder(spark)}/tillroll")
    initial_entries = scratch_dir.names()
    standalone_sheets = {
        name: partial(analysis, spark, shop)
        for name, analysis in workbook.SHEETS.items()
    }
    export = partial(
        workbook.workbook_export, spark, shop, str(tmp_path / "out"), snapshot="same"
    )
    with changed_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        baseline_rows_read = count_rows_read(
            spark,
            lambda: workbook.export_sheets(
                Report(spark, tmp_path / "alone"), standalone_sheets
            ),
        )
        assert count_rows_read(spark, export) <= baseline_rows_read - 2 * n_orders
    assert count_rows_read(spark, export) == 0
    assert scratch_dir.names() == initial_entries


@pytest.mark.parametrize("step", ["move_to", "publish_text"])
def test_interrupted_export_stays_unpublished_and_resumes(
    spark, tmp_path, monkeypatch, step
):
    report = Report(spark, tmp_path, FORMATS["csv"])
    original_method = getattr(Folder, step)

    def make_datasets(n_rows):
        return dict.fromkeys("abc", lambda: spark.range(n_rows))

    def interrupt_at_sheet_b(folder, target, *args):
        if target.endswith(("/b", "b.json")):
            raise KeyboardInterrupt
        original_method(folder, target, *args)

    report.export(make_datasets(1), snapshot="old")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, step, interrupt_at_sheet_b)
        report.export(make_datasets(2), snapshot="new", workers=1)
    assert read_report_csvs(tmp_path) == dict.fromkeys("abc", ["0"])
    assert str(get_current_report_dir(tmp_path)) not in report.superseded()

    resumed_sheets = report.export(make_datasets(2), snapshot="new")
    assert [(sheet.n_rows, sheet.written_in_run) for sheet in resumed_sheets] == [
        (2, 2),
        (2, 3),
        (2, 3),
    ]
    assert read_report_csvs(tmp_path) == dict.fromkeys("abc", ["0", "1"])
    superseded_dirs = ["run-00000001", "_drafts/run-00000001", "_drafts/run-00000002"]
    assert report.superseded() == [str(tmp_path / name) for name in superseded_dirs]
    assert report.export(make_datasets(2), snapshot="new") == resumed_sheets


def test_nothing_is_published_until_first_export_completes(spark, tmp_path):
    report = Report(spark, tmp_path)
    with pytest.raises(ZeroDivisionError):
        report.export(
            {"fine": lambda: spark.range(1), "broken": lambda: spark.range(1 // 0)}
        )
    with pytest.raises(FileNotFoundError):
        report.read()


@pytest.mark.parametrize(
    "names",
    [["x" * 31 + "a", "x" * 31 + "b"], ["Sales", "sales"], ["../up"], ["_runs"], [""]],
)
def test_rejects_colliding_and_unsafe_sheet_names(names):
    with pytest.raises(ValueError):
        sheet_names(names)


@pytest.fixture(scope="module")
def shop_sql(spark, awkward_shop):
    return ShopSql(spark, open_shop(spark, awkward_shop))


def test_translation_preserves_quoted_text_and_decimals_in_casts(shop_sql):
    statement = r"""select 'desc; it''s a\n' as "order desc", 1.25::numeric,
        7::text, cast(2 as double precision) /* ; */"""
    assert rows_of(shop_sql.query(statement)) == [
        (r"desc; it's a\n", Decimal("1.25"), "7", 2.0)
    ]


def test_nulls_sort_as_the_largest_value(shop_sql):
    order_by_sql = "select x from (values (1), (null)) t(x) order by x "
    assert rows_of(shop_sql.query(order_by_sql + "desc")) == [(None,), (1,)]
    assert rows_of(shop_sql.query(order_by_sql + "asc")) == [(1,), (None,)]
    assert rows_of(shop_sql.query(order_by_sql + "desc nulls last")) == [(1,), (None,)]
    assert rows_of(shop_sql.query(order_by_sql + "-- a remark\n limit 1")) == [(1,)]
    window_sql = """select x, count(*) over (order by 0 + x rows unbounded preceding)
        from (values (1), (null)) t(x) order by 1, 2"""
    assert rows_of(shop_sql.query(window_sql)) == [(1, 1), (None, 2)]


def test_expressions_match_documented_postgresql_results(shop_sql):
    expected = {
        "extract(dow from date '2024-03-03')": 0,
        "date_part('isodow', date '2024-03-03')": 7,
        "extract(epoch from timestamp '1969-12-31 23:59:58.5')": Decimal("-1.5"),
        "extract(epoch from date '1970-01-02')": 86_400,
        "date_part('epoch', timestamp '2024-01-01' - timestamp '2024-01-02 01:00:01')": -90_001,
        "log(100)": 2,
        "log(2, (8))": 3,
        "concat('a', null, 1)": "a1",
        "ltrim('xxa', 'x')": "a",
        "regexp_replace('aaa', 'a', 'b', 'g')": "bbb",
        "16777217::float": 16_777_217,
        "to_char(timestamp '2024-03-09 15:04:05', 'YYYY-MM-DD HH24:MI:SS Mon')": "2024-03-09 15:04:05 Mar",
        "7::varchar": "7",
        "'abc' ~ '^a' and 'abc' !~* 'D' and 'abc' ~* 'B'": True,
        "round(2.7)::int": 3,
        "7::float / 2": 3.5,
        "7 / 2.0": Decimal("3.5"),
        "div(7, 2)": 3,
    }
    assert (
        dict(zip(expected, shop_sql.query(f"select {', '.join(expected)}").first()))
        == expected
    )


def test_avg_avoids_double_rounding(shop_sql):
    subquery = "(select (case when id = 0 then 100 else 0 end)::numeric(12, 2) x from range(20001)) t"
    assert rows_of(
        shop_sql.query(f"select round(avg(x), 2), avg(distinct x) from {subquery}")
    ) == [(0, 50)]


@pytest.mark.parametrize(
    ("statement", "named"),
    [
        ("select 7 / 2", "between integers"),
        (
            "with t as (select (select count(*) / 2 from shop_items) n) select n from t",
            "between integers",
        ),
        ("select 2.7::int", "fraction"),
        ("select 2 ^ 3", "power"),
        ("select date '2024-01-02' - date '2024-01-01'", "subtracting dates"),
        ("select regexp_replace('aaa', 'a', 'b')", "regexp_replace"),
        ("select 'a' ~ '[[:alpha:]]'", "named classes"),
        ("select distinct on (status) * from shop_orders", "DISTINCT ON"),
    ],
)
def test_incompatible_sql_raises_error_naming_the_construct(shop_sql, statement, named):
    with pytest.raises(DialectError, match=named):
        shop_sql.query(statement)


def test_rejects_unsupported_datetime_format(shop_sql):
    with pytest.raises(Exception, match="does not support the format Month"):
        shop_sql.query("select to_char(date '2024-01-01', 'Month')").collect()


def test_export_renames_duplicate_columns(spark, awkward_shop, tmp_path):
    statement = (
        "select * from shop_sellers a join shop_sellers b on a.seller_id = b.seller_id"
    )
    sql_report(spark, awkward_shop, str(tmp_path), {"both": statement})
    assert Report(spark, tmp_path / "exports" / "statements").read()[
        "both"
    ].columns == ["seller_id", "seller_id_2"]


def test_statements_use_source_table_and_column_names(spark, awkward_shop):
    base_shop = open_shop(spark, awkward_shop)
    receipts_df = base_shop.payments.withColumnRenamed("method", "kind")
    name_mapping = {"shop_payments": "books.receipts", "shop_payments.method": "kind"}
    shop = Shop(
        lambda table: (
            receipts_df if table == "shop_payments" else base_shop.table(table)
        ),
        name_mapping,
    )
    count_df = sql_query(
        spark,
        shop,
        "select count(kind) from receipts join shop_orders using (order_id)",
    )
    assert rows_of(count_df) == query_duckdb(
        awkward_shop, "SELECT count(method) FROM shop_payments NATURAL JOIN shop_orders"
    )


def test_statements_are_read_only_and_do_not_leak_views(spark, shop_sql):
    with pytest.raises(ParseException):
        shop_sql.query("DROP VIEW shop_orders")
    assert not spark.catalog.tableExists(
        "shop_orders"
    ) and not spark.catalog.listTables("global_temp")


def test_packaged_statements_match_duckdb(spark, awkward_shop, tmp_path):
    manifest_df = sql_report(spark, awkward_shop, str(tmp_path))
    statements = read_statements()
    assert [row.sheet_name for row in manifest_df.collect()] == list(statements)

    def decimals_to_floats(rows):
        return [
            tuple(
                float(value) if isinstance(value, Decimal) else value for value in row
            )
            for row in rows
        ]

    for name, sheet_df in (
        Report(spark, tmp_path / "exports" / "statements").read().items()
    ):
        assert_same_rows(
            decimals_to_floats(rows_of(sheet_df)),
            decimals_to_floats(query_duckdb(awkward_shop, statements[name])),
        )


def test_sql_report_omits_empty_results(spark, empty_shop):
    assert sql_report(spark, empty_shop).isEmpty()


def test_sql_report_pushes_statements_down_to_database(spark):
    database = create_embedded_database(spark, {"t (n INT)": [(1,), (2,), (3,)]})
    manifest_df = sql_report(
        spark,
        database,
        statements={"x" * 40: "SELECT n FROM t FETCH FIRST 2 ROWS ONLY;"},
    )
    assert rows_of(manifest_df) == [("x" * 31, 1, 2, "N", 2)]
