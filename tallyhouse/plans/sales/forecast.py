"""Daily revenue forecasting per category.

The model is multiplicative: category level * weekday factor * seasonal factor. The level is an
exponentially weighted mean of past daily revenue, and the seasonal factor is the relative change
over the same weeks in prior years. Both factors are pooled across categories because a single
category's daily revenue is too noisy to estimate them. The model only aggregates daily totals.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    dayofweek,
    explode,
    expr,
    floor,
    greatest,
    lit,
    try_divide,
    try_element_at,
    when,
)

from tallyhouse.functions.dates import date_range
from tallyhouse.plans.sales.shop import Shop
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize

FORECAST_START = datetime.date(2025, 10, 1)
FORECAST_END = datetime.date(2025, 10, 31)

HALF_LIFE_DAYS = 21
YEAR_DAYS = 364  # Exactly 52 weeks, so weekdays align across years.

_DECAY_FACTOR = 0.5 ** (1 / HALF_LIFE_DAYS)


def compute_daily_revenue(shop: Shop) -> DataFrame:
    """Aggregate revenue by category and day, omitting days with no order lines."""
    lines = shop.lines().filter("category IS NOT NULL AND order_date IS NOT NULL")
    return lines.groupBy("category", col("order_date").alias("day")).agg(
        coalesce(F.sum("revenue"), lit(0)).alias("revenue")
    )


def forecast_revenue(
    daily_revenue: DataFrame,
    start_date: datetime.date = FORECAST_START,
    end_date: datetime.date = FORECAST_END,
) -> DataFrame:
    """Return forecast and actual revenue for an inclusive date range, fit on earlier days only."""
    history = daily_revenue.filter(col("day") < start_date).select(
        "category",
        "day",
        col("revenue").cast("double"),
        datediff(lit(start_date), "day").alias("age"),
    )
    total_weight = history.agg(_total_decay_weight(F.max("age"))).scalar()
    levels = (
        history.groupBy("category")
        .agg(_decay_weighted_sum("age").alias("faded"))
        .withColumns(
            {
                "level": col("faded")
                / total_weight
                * _seasonal_factor(history, (end_date - start_date).days + 1),
                "weekdays": _weekday_factors(history),
            }
        )
    )
    forecast_days = levels.withColumn("day", explode(date_range(start_date, end_date)))
    prediction = col("level") * try_element_at("weekdays", dayofweek("day"))
    return forecast_days.join(daily_revenue, ["category", "day"], "left").select(
        "category",
        "day",
        coalesce("revenue", lit(0)).alias("actual_revenue"),
        greatest(prediction, lit(0.0)).alias("forecast_revenue"),
    )


def _decay_weighted_sum(age_col: str) -> Column:
    """Return the exponentially weighted sum of revenue over rows with ``age_col`` >= 1."""
    return F.sum(
        when(col(age_col) >= 1, col("revenue") * F.pow(_DECAY_FACTOR, col(age_col) - 1))
    )


def _total_decay_weight(num_days: Column) -> Column:
    """Return the sum of the decay weights for the most recent ``num_days`` days."""
    return (1 - F.pow(_DECAY_FACTOR, num_days)) / (1 - _DECAY_FACTOR)


def _weekday_factors(history: DataFrame) -> Column:
    """Return an array of seven day-of-week factors with a mean of 1, starting with Sunday."""
    sales = history.filter("revenue > 0")
    weekday_totals = [
        F.sum(when(dayofweek("day") == n, col("revenue"))) for n in range(1, 8)
    ]
    return sales.agg(
        array(*[7 * total / F.sum("revenue") for total in weekday_totals])
    ).scalar()


def _seasonal_factor(history: DataFrame, horizon: int) -> Column:
    """Return prior years' ratio of mean horizon revenue to the preceding level (default 1)."""
    years_back = floor((col("age") + horizon - 1) / YEAR_DAYS)
    aligned = history.withColumns(
        {"years_back": years_back, "age_then": col("age") - years_back * YEAR_DAYS}
    )
    prior_years = (
        aligned.filter("years_back > 0")
        .groupBy("years_back")
        .agg(
            try_divide(
                _decay_weighted_sum("age_then"), _total_decay_weight(F.max("age_then"))
            ).alias("before"),
            expr(f"sum(if(age_then < 1, revenue, 0)) / {horizon}").alias("after"),
            F.max("age_then").alias("reach"),
        )
    )
    valid_years = prior_years.filter(f"reach >= {HALF_LIFE_DAYS} AND before > 0")
    return valid_years.agg(
        coalesce(F.sum("after") / F.sum("before"), lit(1.0))
    ).scalar()


def compute_forecast_error(
    forecasts: DataFrame,
    daily_revenue: DataFrame,
    start_date: datetime.date = FORECAST_START,
) -> DataFrame:
    """Sum absolute errors for the model and a baseline repeating the week before ``start_date``."""
    baseline_day = date_add(lit(start_date), datediff("day", lit(start_date)) % 7 - 7)
    with_baseline = forecasts.withColumn("day", baseline_day).join(
        daily_revenue, ["category", "day"], "left"
    )
    return with_baseline.selectExpr(
        "count(*) AS forecasts",
        "sum(abs(forecast_revenue - actual_revenue)) AS model_error",
        "double(sum(abs(coalesce(revenue, 0) - actual_revenue))) AS last_week_error",
    )


def forecast_and_evaluate(
    shop: Shop,
    output: str | None = None,
    start_date: datetime.date = FORECAST_START,
    end_date: datetime.date = FORECAST_END,
) -> DataFrame:
    """Publish the revenue forecast and its holdout error, and return the forecast."""
    daily_revenue = materialize(compute_daily_revenue(shop))
    with publishing(daily_revenue.sparkSession, output) as run:
        forecasts = run.write_table(
            "forecast", forecast_revenue(daily_revenue, start_date, end_date)
        )
        run.write_table(
            "held_out_error",
            compute_forecast_error(forecasts, daily_revenue, start_date),
        )
    return forecasts
