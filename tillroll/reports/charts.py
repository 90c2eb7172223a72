"""Datasets for the six standard charts, exported for plotting tools and spreadsheets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label
from tillroll.functions.text import money_text, percent_text, plain_text
from tillroll.operators.reshape import union_all
from tillroll.plans.baskets import basket_points
from tillroll.plans.categories import top_canceled_categories
from tillroll.plans.delivery import delivery_delay_by_state
from tillroll.plans.lookups import delivered_orders, get_order_items
from tillroll.plans.prices import (
    count_known_product_prices,
    expand_price_counts,
    build_price_histogram,
)
from tillroll.plans.shipping import mean_freight_by_month
from tillroll.plans.status import status_labels, status_share
from tillroll.sinks.formats import CSV
from tillroll.sinks.report import Report
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.workspace import materialize, new_scratch_path, short_lived

CHART_TABLES = (
    "shop_orders",
    "shop_items",
    "shop_customers",
    "shop_products",
    "shop_sellers",
    "shop_category_labels",
)


@short_lived()
def chart_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each chart's dataset under ``output/charts`` and return the data points to plot.

    Returns one row per bar, slice or point (``chart``, ``label``, ``x``, ``y``), read back from the published files.
    """
    shop = open_shop(spark, source).checked(CHART_TABLES)
    report = Report(
        spark, f"{output or new_scratch_path(spark, 'chart_report')}/charts"
    )
    items_df = _delivered_items(shop)
    report.export(
        {
            "horizontal_bar": lambda: delivery_delay_by_state(spark, shop),
            "vertical_bar": lambda: top_canceled_categories(spark, shop),
            "pie": lambda: status_labels(spark, shop),
            "line": lambda: mean_freight_by_month(shop, items_df),
            "histogram": lambda: build_price_histogram(
                count_known_product_prices(shop, items_df)
            ),
            "scatter": lambda: basket_points(shop, items_df),
        }
    )
    published_dfs = report.read(in_order=False)
    published_dfs["histogram"] = published_dfs["histogram"].filter("in_range")

    def select_data_points(
        chart: str, y: str, x: str | None = None, label: Column | None = None
    ) -> DataFrame:
        return published_dfs[chart].select(
            F.lit(chart).alias("chart"),
            F.lit(label).cast("string").alias("label"),
            (F.col(x) if x else F.lit(None)).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
        )

    return union_all(
        [
            select_data_points(
                "horizontal_bar", "avg_delay_days", label=F.col("state")
            ),
            select_data_points(
                "vertical_bar", "canceled_orders", label=F.col("category_name")
            ),
            select_data_points(
                "pie", "status_count", x="position", label=F.col("label")
            ),
            select_data_points("line", "avg_shipping_cost", label=month_label("month")),
            select_data_points("histogram", "n_items", x="lower_edge"),
            select_data_points("scatter", "total_order_value", x="product_count"),
        ]
    )


@dataclass(frozen=True)
class DisplayFormat:
    """Display formatting for the label and value columns of a chart dataset."""

    label: str | None
    value: str
    show_value: Callable[[str], Column] = plain_text
    show_label: Callable[[str], Column] = plain_text

    def formatted(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Select the formatted label, the numeric value (for sorting and filtering) and the formatted value."""
        label_cols = (
            [self.show_label(self.label).alias(self.label)] if self.label else []
        )
        value_text_col = self.show_value(self.value).alias(f"{self.value}_text")
        return build_df().select(*label_cols, self.value, value_text_col)


DISPLAY_FORMATS = {
    "delivery_delay_by_state": DisplayFormat("state", "avg_delay_days"),
    "top_canceled_categories": DisplayFormat("category_name", "canceled_orders"),
    "status_share": DisplayFormat("status", "percent", percent_text),
    "monthly_shipping_cost": DisplayFormat(
        "month", "avg_shipping_cost", money_text, month_label
    ),
    "delivered_item_prices": DisplayFormat(None, "price", money_text),
    "basket_size_vs_value": DisplayFormat(
        "product_count", "total_order_value", money_text
    ),
}


@short_lived()
def chart_data_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the data behind each chart as formatted CSV under ``output/exports/chart_data``.

    Returns the ``dataset``, ``label`` and ``value`` of every row as strings, read back from the published files.
    """
    shop = open_shop(spark, source).checked(CHART_TABLES)
    report = Report(
        spark,
        f"{output or new_scratch_path(spark, 'chart_data_export')}/exports/chart_data",
        CSV,
    )
    items_df = _delivered_items(shop)
    builders = {
        "delivery_delay_by_state": lambda: delivery_delay_by_state(spark, shop),
        "top_canceled_categories": lambda: top_canceled_categories(spark, shop),
        "status_share": lambda: status_share(spark, shop),
        "monthly_shipping_cost": lambda: mean_freight_by_month(shop, items_df),
        "delivered_item_prices": lambda: expand_price_counts(
            count_known_product_prices(shop, items_df)
        ),
        "basket_size_vs_value": lambda: basket_points(shop, items_df),
    }
    report.export(
        {
            name: partial(fmt.formatted, builders[name])
            for name, fmt in DISPLAY_FORMATS.items()
        }
    )
    published_dfs = report.read(in_order=False)
    return union_all(
        published_dfs[name].select(
            F.lit(name).alias("dataset"),
            (F.col(fmt.label) if fmt.label else F.lit(None)).alias("label"),
            F.col(f"{fmt.value}_text").alias("value"),
        )
        for name, fmt in DISPLAY_FORMATS.items()
    )


def _delivered_items(shop: Shop) -> DataFrame:
    """Materialize the items of delivered orders. This is the largest join, and three charts reuse it."""
    return materialize(get_order_items(delivered_orders(shop), shop))
