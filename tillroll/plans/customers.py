"""Customer geography, counts and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label, calendar_months_between
from tillroll.functions.numbers import percent_of, total
from tillroll.functions.text import lower_case, normalize_text, upper_case
from tillroll.operators.joins import attach, salted_join
from tillroll.operators.weights import tally
from tillroll.plans.lookups import orders_with_month, is_late, with_item_totals
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import materialize


def city_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales and buyer counts per city, normalizing case, accents and whitespace in location names."""
    shop = open_shop(spark, source)
    customer_sales = (
        with_item_totals(shop.orders, shop)
        .groupBy("customer_id")
        .agg(total("sales").alias("sales"))
    )
    # Text normalization is expensive and locations repeat, so normalize each distinct location once.
    locations = shop.customers.select("state", "city").distinct()
    normalized_cols = {
        "clean_state": upper_case(normalize_text(F.col("state"))),
        "clean_city": lower_case(normalize_text(F.col("city"))),
    }
    return (
        salted_join(shop.customers, customer_sales, "customer_id")
        .transform(
            attach,
            materialize(locations.withColumns(normalized_cols)),
            locations.columns,
        )
        .withColumnRenamed("city", "spelling")
        .groupBy(F.col("clean_state").alias("state"), F.col("clean_city").alias("city"))
        .agg(
            F.count_distinct("customer_id").alias("n_customers"),
            F.count_distinct("spelling").alias("n_spellings"),
            total("sales").alias("total_sales"),
        )
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    # The collected set is bounded by the number of calendar months, however many orders a customer places.
    active_months = (
        orders_with_month(open_shop(spark, source))
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
        .select("cohort", F.explode("months").alias("month"))
    )
    cohort_size = F.max("n_customers").over(Window.partitionBy("cohort"))
    return tally(active_months, "cohort", "month", count="n_customers").select(
        month_label("cohort").alias("cohort"),
        calendar_months_between("cohort", "month").alias("months_since"),
        "n_customers",
        cohort_size.alias("cohort_size"),
        percent_of(F.col("n_customers"), cohort_size).alias("retained_percent"),
    )


def first_delivery_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compare repeat purchase rates after late and on-time first deliveries within each cohort.

    Customers are included if their first order has both actual and promised delivery timestamps, and count as
    returned if they purchased after that delivery. Comparing within a cohort gives both groups equal time to return.
    Duplicate order rows are merged using the maximum of each timestamp, so a stale row cannot mask a delivery.
    """
    latest_timestamps = (
        F.max(name).alias(name)
        for name in ("purchased_at", "delivered_at", "promised_at")
    )
    first_order = F.min(
        F.struct("purchased_at", "order_id", "delivered_at", "promised_at")
    )
    customers = (
        open_shop(spark, source)
        .orders.groupBy("customer_id", "order_id")
        .agg(*latest_timestamps)
        .dropna(subset=["customer_id", "order_id", "purchased_at"])
        .groupBy("customer_id")
        .agg(first_order.alias("first"), F.max("purchased_at").alias("last_purchase"))
        .select("first.*", "last_purchase")
    )
    n_customers = F.count("*")
    n_returned = F.count_if(F.col("last_purchase") > F.col("delivered_at"))
    return (
        customers.filter(is_late().isNotNull())
        .groupBy(
            month_label("purchased_at").alias("cohort"), is_late().alias("was_late")
        )
        .agg(
            n_customers.alias("n_customers"),
            n_returned.alias("n_returned"),
            percent_of(n_returned, n_customers).alias("returned_percent"),
        )
    )
