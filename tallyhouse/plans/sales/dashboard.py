"""Extracts for dashboards: revenue and buyers by month, category and country."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    sequence,
)

from tallyhouse.functions.dates import month_label, month_index, month_index_to_label
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.profiling import SKETCH_PRECISION
from tallyhouse.operators.timeline import fill_calendar
from tallyhouse.plans.sales.shop import Shop
from tallyhouse.sources.scratch import materialize


def build_revenue_cube(shop: Shop) -> DataFrame:
    """Build a cube of revenue, order count and customer count by month, category and country.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: month (4), category (2), country (1).

    Each order has one month and one customer, and each customer has one country. Rolling up one
    dimension at a time therefore reduces both exact distinct counts to sums, whereas a single
    ``cube`` would shuffle 24 copies of every order line.
    """
    by_order = _group_with_subtotal(shop.priced_items(), ["order_id"], "category").agg(
        grouping("category").alias("all_categories"), F.sum("revenue").alias("revenue")
    )
    orders = by_order.join(shop.orders, "order_id")
    orders = orders.withColumn("order_month", month_label("order_date"))

    category_keys = ["all_categories", "category"]
    by_customer = _group_with_subtotal(
        orders, ["customer_id", *category_keys], "order_month"
    ).agg(
        grouping("order_month").alias("all_months"),
        F.sum("revenue").alias("revenue"),
        count("*").alias("orders"),
    )
    with_country = by_customer.join(shop.customers, "customer_id", "left")

    cube = _group_with_subtotal(
        with_country, [*category_keys, "all_months", "order_month"], "country"
    ).agg(
        grouping("country").alias("all_countries"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        count("customer_id").alias("customers"),
    )
    rolled_up = expr("4 * all_months + 2 * all_categories + all_countries").alias(
        "rolled_up"
    )
    return cube.select(
        rolled_up,
        "order_month",
        "category",
        "country",
        "revenue",
        "orders",
        "customers",
    )


def _group_with_subtotal(df: DataFrame, keys: list[str], dimension: str) -> GroupedData:
    """Group by ``keys`` both with and without ``dimension``."""
    return df.groupingSets([[*keys, dimension], keys], *keys, dimension)


def compute_category_growth(shop: Shop) -> DataFrame:
    """Compute gap-filled monthly revenue per category, with YTD and MoM/YoY percentage growth."""
    lines = shop.with_orders(col("order_date").isNotNull()).lines()
    monthly = lines.groupBy("category", month_index("order_date").alias("month"))
    monthly = materialize(monthly.agg(F.sum("revenue").alias("revenue")))
    all_months = monthly.agg(sequence(F.min("month"), F.max("month"))).scalar()
    gap_filled = fill_calendar(monthly, ["category"], "month", all_months)

    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", floor(col("month") / 12)).orderBy(
        "month"
    )
    with_metrics = gap_filled.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window),
            "month_before": lag("revenue", 1).over(category_window),
            "year_before": lag("revenue", 12).over(category_window),
        }
    )

    def percent_change(baseline_col: str) -> Column:
        return percent(col("revenue") - col(baseline_col), col(baseline_col))

    return with_metrics.select(
        "category",
        month_index_to_label(col("month")).alias("order_month"),
        "revenue",
        "year_to_date",
        percent_change("month_before").alias("month_growth"),
        percent_change("year_before").alias("year_growth"),
    )


def build_buyer_sketches(shop: Shop) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month (at most 16 KB each)."""
    lines = shop.lines().filter(
        "category IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL"
    )
    return lines.groupBy(
        "category", month_label("order_date").alias("order_month")
    ).agg(hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers from :func:`build_buyer_sketches`; null dimensions mark totals."""
    buyer_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("category", "order_month").agg(buyer_estimate.alias("buyers"))
