"""Monthly sales forecasts per state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    month_label,
    month_start,
    calendar_months_between,
)
from tillroll.operators.joins import attach, salted_join
from tillroll.plans.sales import sales_by_month_and_state
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import materialize

# Half-life, in months, of the exponential decay used to compute each state's share of sales.
SHARE_HALF_LIFE = 12

# Trend and seasonality are fitted alternately, each adjusted for the other.
FITTING_PASSES = 2


def state_sales_forecast(
    spark: SparkSession, source: Source, first_month: str = "2024-10", months: int = 3
) -> DataFrame:
    """Return forecast and actual sales for ``months`` months from ``first_month``, fitting on earlier sales only.

    Most states have too few sales to estimate their own seasonality. Total sales are therefore forecast as a
    linear trend times a monthly seasonal factor, then allocated to states by their recent share of sales.
    """
    start = month_start(first_month)
    sales = sales_by_month_and_state(open_shop(spark, source))
    sales = materialize(
        sales.withColumn("step", calendar_months_between(start, "month"))
    )
    clamped_sales = F.greatest(F.col("total_sales").cast("double"), F.lit(0.0))
    history = sales.filter(F.col("step") < 0).withColumn("sold", clamped_sales)

    decayed_sales = F.sum(F.col("sold") * F.pow(2.0, F.col("step") / SHARE_HALF_LIFE))
    states = attach(
        history.groupBy("state").agg(decayed_sales.alias("recent")),
        history.agg(decayed_sales.alias("recent_overall")),
    )
    future = attach(states, _fit_trend_and_seasonality(history)).withColumn(
        "step", F.explode(F.lit(list(range(months))))
    )
    total_forecast = _trend() * F.coalesce(
        F.try_element_at("seasons", _season_index()), F.lit(1.0)
    )
    state_forecast = F.zeroifnull(
        total_forecast * F.try_divide("recent", "recent_overall")
    )
    return salted_join(future, sales, ["state", "step"], "left", null_safe=True).select(
        "state",
        month_label(F.add_months(start, F.col("step"))).alias("month"),
        F.zeroifnull("total_sales").alias("actual_sales"),
        state_forecast.alias("forecast_sales"),
    )


def _fit_trend_and_seasonality(history: DataFrame) -> DataFrame:
    """Return one row with the overall trend's ``level`` and ``slope``, and a ``seasons`` map of monthly factors.

    The window functions run over only one row per month.
    """
    series = (
        history.groupBy("step")
        .agg(F.sum("sold").alias("sold"))
        .withColumn("factor", F.lit(1.0))
    )
    global_window = Window.partitionBy()
    season_window = Window.partitionBy(_season_index())
    adjusted = F.try_divide("sold", "factor")
    trend_params = {
        "slope": F.zeroifnull(F.regr_slope(adjusted, "step").over(global_window)),
        "level": F.coalesce(
            F.regr_intercept(adjusted, "step").over(global_window),
            F.avg(adjusted).over(global_window),
        ),
    }
    seasonal_factor = F.try_divide(
        F.sum("sold").over(season_window), F.sum(_trend()).over(season_window)
    )
    for _ in range(FITTING_PASSES):
        series = series.withColumns(trend_params).withColumn("factor", seasonal_factor)
    seasons = series.groupBy(_season_index().alias("season")).agg(
        *(F.max(name).alias(name) for name in ("factor", *trend_params))
    )
    factor_map = F.map_from_entries(F.collect_list(F.struct("season", "factor")))
    return seasons.agg(
        *(F.max(name).alias(name) for name in trend_params), factor_map.alias("seasons")
    )


def _trend() -> Column:
    return F.greatest(F.col("level") + F.col("slope") * F.col("step"), F.lit(0.0))


def _season_index() -> Column:
    return F.pmod("step", F.lit(12))
