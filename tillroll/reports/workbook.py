"""Export the workbook's seven sheets, their colour-scale anchors and the accompanying time slider data."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tillroll
from tillroll.functions.numbers import MONEY_TOTAL_TYPE, total
from tillroll.operators.color_scale import (
    ANCHOR_COLORS,
    compute_cell_anchors,
    unpivot_columns,
    get_numeric_columns,
)
from tillroll.operators.reshape import union_all
from tillroll.plans.categories import top_revenue_categories
from tillroll.plans.delivery import delivery_time_by_state
from tillroll.plans.payments import (
    customer_payments,
    payment_method_counts,
    payment_values,
)
from tillroll.plans.sales import monthly_sales, state_sales_frames
from tillroll.plans.samples import orders_sample
from tillroll.plans.shipping import crowded_orders, freight_vs_payment
from tillroll.sinks.formats import FORMATS, FileFormat
from tillroll.sinks.report import Datasets, Report, count_rows
from tillroll.sources.schemas import OPAQUE_KEYS
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize, new_scratch_path, memoize_step, short_lived

WORKBOOK_TABLES = (
    "shop_orders",
    "shop_items",
    "shop_payments",
    "shop_customers",
    "shop_products",
    "shop_category_labels",
)

SHEETS = {
    "payment_analysis": payment_method_counts,
    "top_categories": top_revenue_categories,
    "delivery_analysis": delivery_time_by_state,
    "monthly_sales": monthly_sales,
    "order_values": payment_values,
    "freight_vs_payment": freight_vs_payment,
    "orders_sample": orders_sample,
}
# Preview sheets hold arbitrary rows. They are written even when empty and left out of returned totals and anchors.
PREVIEW_SHEETS = ("orders_sample",)
# The queries behind these sheets do not guarantee row order.
DETAIL_SHEETS = ("order_values", "freight_vs_payment")
ANCHORS_DATASET = "color_scale_anchors"

_MANIFEST_ROW_SCHEMA = "struct<sheet_name: string, position: int, n_rows: bigint, scaled_columns: string, total_rows: bigint>"


@short_lived()
def workbook_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    snapshot: str | None = None,
    file_format: str = "parquet",
    sort_details: bool = False,
) -> DataFrame:
    """Publish the workbook as ``parquet`` or ``csv`` under ``output/exports/workbook`` and return its manifest.

    Sheets already written from the same input are reused, so a rerun resumes an interrupted export.
    A Parquet source is fingerprinted by its files; for any other source, pass ``snapshot`` to identify the
    input version. A new ``snapshot`` value forces a rewrite. With ``sort_details``, the ``DETAIL_SHEETS``
    are sorted by all their columns to make row order deterministic.
    """
    shop = open_shop(spark, source).checked(WORKBOOK_TABLES)
    report = get_workbook(
        spark, output or new_scratch_path(spark, "workbook_export"), file_format
    )
    sheets, snapshot = workbook_sheets(spark, shop), snapshot or workbook_snapshot(shop)
    if sort_details:
        sheets = {
            **sheets,
            **{
                name: partial(_sort_with_tiebreaker, sheets[name])
                for name in DETAIL_SHEETS
            },
        }
        snapshot = snapshot and f"{snapshot}, sorted"
    export_sheets(report, sheets, snapshot)
    return read_manifest(report)


def export_with_frames(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    snapshot: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the workbook, then the time slider frames under ``output/exports/time_slider``.

    Returns a summary with one row per sheet and per frame: ``kind``, ``position``, ``name``, ``n_rows``, the
    ``total`` of a sheet's last column or a frame's sales, and a frame's ``top_state``. If the frame export
    fails, the workbook stays published.
    """
    shop = open_shop(spark, source)
    output = output or new_scratch_path(spark, "export")
    workbook_export(spark, shop, output, snapshot, file_format)
    slider_report = Report(
        spark, f"{output}/exports/time_slider", _get_file_format(file_format)
    )
    slider_report.export(
        {"state_sales_frames": partial(state_sales_frames, spark, shop)}
    )

    sheet_summary_dfs = [
        df.agg(
            F.lit("sheet").alias("kind"),
            F.lit(position).alias("position"),
            F.lit(name).alias("name"),
            F.count("*").alias("n_rows"),
            (F.lit(None) if name in PREVIEW_SHEETS else F.sum(df.columns[-1]))
            .cast(MONEY_TOTAL_TYPE)
            .alias("total"),
        )
        for position, (name, df) in enumerate(
            get_workbook(spark, output).read(in_order=False).items(), start=1
        )
    ]
    frame_summary_df = (
        slider_report.read(in_order=False)["state_sales_frames"]
        .groupBy(
            F.lit("frame").alias("kind"),
            F.col("frame").alias("position"),
            F.col("month").alias("name"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            total("total_sales").alias("total"),
            F.min_by("state", "state_rank").alias("top_state"),
        )
    )
    return union_all([*sheet_summary_dfs, frame_summary_df])


def workbook_anchors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    snapshot: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the workbook and return its stored colour-scale anchors, excluding those of preview sheets."""
    output = output or new_scratch_path(spark, "workbook_anchors")
    workbook_export(spark, source, output, snapshot, file_format)
    return (
        get_workbook(spark, output)
        .appendix(ANCHORS_DATASET)
        .filter(~F.col("sheet_name").isin(*PREVIEW_SHEETS))
    )


def report_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sheet's row count without publishing the workbook (a dry run)."""
    return count_rows(
        {
            name: build()
            for name, build in workbook_sheets(spark, open_shop(spark, source)).items()
        }
    )


def get_workbook(
    spark: SparkSession, output: str, file_format: str = "parquet"
) -> Report:
    """Return the workbook ``Report`` under ``output``. ``file_format`` is only used for writing."""
    return Report(spark, f"{output}/exports/workbook", _get_file_format(file_format))


def workbook_sheets(spark: SparkSession, shop: Shop) -> Datasets:
    """Return lazy builders for the standard sheets, in order. Shared intermediate results are computed once."""
    sheets = {name: partial(analysis, spark, shop) for name, analysis in SHEETS.items()}
    get_payments = memoize_step(lambda: materialize(customer_payments(shop)))
    get_crowded_orders = memoize_step(partial(crowded_orders, shop))
    return {
        **sheets,
        "payment_analysis": lambda: sheets["payment_analysis"](paid=get_payments()),
        "order_values": lambda: sheets["order_values"](crowded=get_crowded_orders()),
        "freight_vs_payment": lambda: sheets["freight_vs_payment"](
            crowded=get_crowded_orders()
        ),
        "orders_sample": lambda: sheets["orders_sample"](paid=get_payments()),
    }


def workbook_snapshot(shop: Shop) -> str | None:
    """Return a snapshot ID from the input files and package version, or None if the source has no fingerprint."""
    input_fingerprint = shop.snapshot(WORKBOOK_TABLES)
    return (
        input_fingerprint and f"tillroll {tillroll.__version__} on {input_fingerprint}"
    )


def export_sheets(
    report: Report,
    sheets: Datasets,
    snapshot: str | None = None,
    kept_when_empty: Collection[str] = PREVIEW_SHEETS,
    workers: int = 8,
) -> None:
    """Publish ``sheets`` as a workbook, with colour-scale anchors for their numeric columns.

    Empty sheets are omitted unless listed in ``kept_when_empty``.
    """
    drop_if_empty = [name for name in sheets if name not in kept_when_empty]
    appendices = {ANCHORS_DATASET: partial(sheet_anchors, report.spark)}
    report.export(
        sheets,
        drop_if_empty=drop_if_empty,
        appendices=appendices,
        snapshot=snapshot,
        workers=workers,
    )


def sheet_anchors(spark: SparkSession, sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact minimum, median and maximum of every numeric non-ID column, with their colours.

    All sheets are processed in one pass. Columns are keyed as ``sheet/column``, which is unambiguous
    because sheet names cannot contain a slash.
    """
    numeric_cols = {
        name: get_numeric_columns(df.schema, skip=OPAQUE_KEYS)
        for name, df in sheets.items()
    }
    unpivoted_dfs = [
        unpivot_columns(sheets[name], columns, f"{name}/")
        for name, columns in numeric_cols.items()
        if columns
    ]
    qualified_names = [
        f"{name}/{column}"
        for name, columns in numeric_cols.items()
        for column in columns
    ]
    anchors_df = compute_cell_anchors(
        union_all(unpivoted_dfs or [unpivot_columns(spark.range(0), ["id"])]),
        qualified_names,
    )
    parts = F.split("column_name", "/", 2)
    colors = (F.lit(color).alias(name) for name, color in ANCHOR_COLORS.items())
    return anchors_df.select(
        parts[0].alias("sheet_name"),
        parts[1].alias("column_name"),
        *anchors_df.columns[1:],
        *colors,
    )


def read_manifest(report: Report) -> DataFrame:
    """Return one row per published sheet, each including the total row count across all sheets."""
    sheets = report.manifest()
    total_rows = sum(sheet.n_rows for sheet in sheets)
    scaled_cols = {
        sheet.name: ",".join(get_numeric_columns(sheet.columns(), skip=OPAQUE_KEYS))
        for sheet in sheets
    }
    entries = [
        F.struct(
            *map(
                F.lit,
                (
                    sheet.name,
                    position,
                    sheet.n_rows,
                    scaled_cols[sheet.name],
                    total_rows,
                ),
            )
        )
        for position, sheet in enumerate(sheets, start=1)
    ]
    return report.spark.range(1, numPartitions=1).select(
        F.inline(F.array(*entries).cast(f"array<{_MANIFEST_ROW_SCHEMA}>"))
    )


def _sort_with_tiebreaker(build: Callable[[], DataFrame]) -> DataFrame:
    """Sort by all columns, breaking ties by partition ID so that duplicate rows do not skew range partitioning."""
    df = build().withColumn("_task", F.spark_partition_id())
    return df.orderBy(*df.columns).drop("_task")


def _get_file_format(name: str) -> FileFormat:
    if name not in FORMATS:
        raise ValueError(f"file_format must be one of {', '.join(FORMATS)}")
    return FORMATS[name]
