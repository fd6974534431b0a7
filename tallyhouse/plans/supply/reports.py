"""Delivery and revenue reports over the normalized tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import percent, rounded_ratio
from tallyhouse.functions.text import collate_ignore_case_and_accents
from tallyhouse.operators.joins import join_null_safe, join_on_id
from tallyhouse.operators.keys import deduplicate_by_priority
from tallyhouse.operators.ranking import with_rank
from tallyhouse.operators.timeline import value_periods
from tallyhouse.plans.supply.extract import export_time
from tallyhouse.plans.supply.warehouse import Warehouse
from tallyhouse.sources.scratch import materialize


def days_to_ship() -> Column:
    """Return the calendar days from order to shipment, ignoring the time of day."""
    return datediff(to_date("ship_datetime"), to_date("order_datetime"))


def is_on_time() -> Column:
    """Return whether an order shipped within its scheduled days; false if either value is null."""
    return expr("coalesce(days_ship_real <= days_ship_scheduled, false)")


def compute_avg_days_to_ship(orders: DataFrame) -> DataFrame:
    """Compute the mean days to ship over the orders that have both dates."""
    durations = orders.select(days_to_ship().alias("days"))
    mean_days = rounded_ratio(F.sum("days"), count("days"))
    return durations.agg(mean_days.cast("decimal(18,2)").alias("avg_days_to_ship"))


def compute_on_time_split(orders: DataFrame) -> DataFrame:
    """Count on-time and delayed orders."""
    status = when(is_on_time(), "On-Time").otherwise("Delayed")
    return orders.groupBy(status.alias("status")).agg(count("*").alias("cnt"))


def compute_revenue_by_region(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute revenue per region, highest first, ignoring case and accents in region names."""
    orders_with_totals = orders.join(_compute_order_totals(items), "order_id")
    # Pre-aggregate by exact spelling so that the slow collation runs on only a few rows.
    subtotals = orders_with_totals.groupBy("order_region").agg(
        F.sum("order_total").alias("revenue")
    )
    regions = subtotals.groupBy(
        collate_ignore_case_and_accents("order_region").alias("region")
    ).agg(
        F.min("order_region").alias("order_region"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    return regions.drop("region").orderBy(desc("revenue"), "order_region")


def summarize_cities(orders: DataFrame) -> DataFrame:
    """Count orders, customers and spelling variants per city."""
    orders_with_city = orders.filter(col("order_city").isNotNull())
    cities = orders_with_city.groupBy(
        collate_ignore_case_and_accents("order_city").alias("city")
    ).agg(
        F.min("order_city").alias("order_city"),
        count_distinct("order_city").alias("spellings"),
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
    )
    return cities.drop("city")


def build_delivery_scorecard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Report on-time rate, shipping time and delayed revenue per market, shipping mode and month.

    The 90th percentile is exact, computed from a histogram with one row per number of days.
    """
    group_cols = ["market", "shipping_mode", "order_month"]
    enriched_orders = orders.join(
        _compute_order_totals(items), "order_id", "left"
    ).withColumns(
        {
            "order_month": month_label("order_datetime"),
            "on_time": is_on_time(),
            "days": days_to_ship(),
        }
    )
    histogram = enriched_orders.groupBy(*group_cols, "days_ship_real").agg(
        count("*").alias("orders"),
        count("days_ship_real").alias("measured"),
        count_if("on_time").alias("on_time"),
        F.sum("days").alias("days"),
        count("days").alias("dated"),
        expr("sum(order_total) FILTER (WHERE NOT on_time)").alias("delayed_revenue"),
    )
    window = Window.partitionBy(group_cols)
    running_count = F.sum("measured").over(window.orderBy("days_ship_real"))
    histogram = histogram.withColumn(
        "covers", running_count * 10 >= F.sum("measured").over(window) * 9
    )
    mean_days = rounded_ratio(F.sum("days"), F.sum("dated"))
    return histogram.groupBy(group_cols).agg(
        F.sum("orders").alias("orders"),
        percent(F.sum("on_time"), F.sum("orders"))
        .cast("decimal(5,2)")
        .alias("on_time_percent"),
        mean_days.cast("decimal(18,2)").alias("avg_days_to_ship"),
        expr("min(days_ship_real) FILTER (WHERE covers)").alias("p90_days_real"),
        coalesce(F.sum("delayed_revenue"), lit(0)).alias("delayed_revenue"),
    )


def compute_segment_category_revenue(warehouse: Warehouse) -> DataFrame:
    """Compute each product category's revenue, share and rank within each customer segment."""
    items_with_product = join_on_id(
        warehouse.order_items, warehouse.products, "product_card_id"
    )
    by_order = items_with_product.groupBy("order_id", "category_name").agg(
        F.sum("order_item_total").alias("revenue")
    )
    # Each order has one customer and each customer one segment, so no distinct counts are needed.
    with_customer = by_order.join(warehouse.orders, "order_id")
    by_customer = with_customer.groupBy("customer_id", "category_name").agg(
        count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    with_segment = by_customer.join(warehouse.customers, "customer_id")
    summary = with_segment.groupBy("segment", "category_name").agg(
        F.sum("orders").alias("orders"),
        count("*").alias("customers"),
        coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
    )
    summary = materialize(summary)
    segment_totals = summary.groupBy("segment").agg(F.sum("revenue").alias("total"))
    ranked = with_rank(summary, ["segment"], "revenue", "category_rank")
    share = percent(col("revenue"), col("total")).alias("segment_share")
    return join_null_safe(ranked, segment_totals, ["segment"]).select(
        *summary.columns, share, "category_rank"
    )


def compute_discount_margins(
    items: DataFrame, products: DataFrame, band_width: int = 5
) -> DataFrame:
    """Compute total discounts and profit margin per category and discount percentage band.

    A line's profit is its total times its profit ratio. The margin excludes lines with null profit.
    """
    band_start = floor(col("order_item_discount_rate") * 100 / band_width) * band_width
    lines = join_on_id(items, products, "product_card_id").withColumns(
        {
            "discount_from": band_start.cast("bigint"),
            "profit": col("order_item_total") * col("order_item_profit_ratio"),
        }
    )
    totals = lines.groupBy("category_name", "discount_from").agg(
        count("*").alias("lines"),
        F.sum("order_item_discount").cast("decimal(38,4)").alias("discounts"),
        F.sum("order_item_total").cast("decimal(38,4)").alias("revenue"),
        F.sum("profit").cast("decimal(38,4)").alias("profit"),
        expr("sum(order_item_total) FILTER (WHERE profit IS NOT NULL)").alias("base"),
    )
    return totals.withColumn(
        "margin_percent", percent(col("profit"), col("base"))
    ).drop("base")


def build_price_history(staged: DataFrame) -> DataFrame:
    """Build list price validity periods per product; the product table keeps only the latest."""
    observed_prices = staged.select(
        "product_card_id",
        export_time("order_date").alias("time"),
        "order_item_id",
        "product_price",
    ).filter(
        "product_card_id IS NOT NULL AND product_price IS NOT NULL AND time IS NOT NULL"
    )
    prices = deduplicate_by_priority(observed_prices, ["product_card_id", "time"]).drop(
        "order_item_id"
    )
    return value_periods(prices, "product_card_id", "time", "product_price")


def order_summary(warehouse: Warehouse) -> DataFrame:
    """Return each order with its customer's city, line count, total and value at list prices."""
    items_with_product = warehouse.order_items.join(
        warehouse.products, "product_card_id", "left"
    )
    totals = items_with_product.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum("order_item_total").cast("decimal(38,4)").alias("order_total"),
        expr(
            "CAST(sum(order_item_quantity * product_price) AS decimal(38,4)) AS list_value"
        ),
    )
    orders = warehouse.orders.join(warehouse.customers, "customer_id", "left")
    return orders.join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_datetime",
        col("city").alias("customer_city"),
        coalesce("line_count", lit(0)).alias("line_count"),
        "order_total",
        "list_value",
    )


def _compute_order_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.sum("order_item_total").alias("order_total"))
