"""Parsing and arithmetic for numbers and dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, month, year

from tallyhouse.functions.dates import ISO, month_label, to_date, to_timestamp
from tallyhouse.functions.numbers import parse_leading_number, percent, to_number
from tallyhouse.functions.text import null_if_missing, to_boolean
from tallyhouse.plans.charts.entries import CHART_ENTRIES
from tallyhouse.plans.logistics.network import (
    ROUTES,
    SHIPMENTS,
    clean_shipments,
    distance_km,
)
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.plans.sales.shop import ORDER_ITEMS, ORDERS, PRODUCTS, line_revenue
from tallyhouse.plans.supply.extract import export_time, read_staged

READABLE_AMOUNTS_SQL = """
-- uses: order_values
SELECT order_id, amount FROM order_values
"""


def readable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers, returning null for unparseable strings such as ``1,350.00``."""
    return MESSY_ORDERS.read(spark, data_dir).select(
        null_if_missing("order_id").alias("order_id"),
        to_number("amount", "decimal(18,2)").alias("amount"),
    )


PRICES_AS_FLOATS_SQL = (
    "SELECT product_id, unit_price::DOUBLE AS unit_price FROM shop_products"
)


def prices_as_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert between numeric types with a plain cast, which fails on overflow."""
    return PRODUCTS.read(spark, data_dir).select(
        "product_id", col("unit_price").cast("double")
    )


EXPLICIT_ENTRY_COUNTS_SQL = """
-- uses: typed_entries
SELECT is_explicit, count(*) AS entries FROM typed_entries GROUP BY ALL
"""


def explicit_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a boolean flag and count rows per value, treating missing values as null."""
    flag = to_boolean("is_explicit").alias("is_explicit")
    return (
        CHART_ENTRIES.read(spark, data_dir)
        .groupBy(flag)
        .agg(count("*").alias("entries"))
    )


QUOTED_COSTS_SQL = """
-- uses: cleaned_shipments
SELECT DISTINCT shipment_id, shipping_cost FROM cleaned_shipments
"""


def quoted_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the leading number from a string with a unit suffix."""
    cost = parse_leading_number("shipping_cost").alias("shipping_cost")
    return SHIPMENTS.read(spark, data_dir).select("shipment_id", cost).distinct()


READABLE_ORDER_TIMES_SQL = """
-- uses: order_values
SELECT order_id, order_date FROM order_values
"""


def readable_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps from a column with mixed date formats."""
    return MESSY_ORDERS.read(spark, data_dir).select(
        null_if_missing("order_id").alias("order_id"),
        to_timestamp("order_date").alias("order_date"),
    )


LINE_SHIPPING_TIMES_SQL = """
-- uses: timed_rows
SELECT order_item_id, shipping_date_read AS shipped FROM timed_rows
"""


def line_shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps in a fixed format without leading zeros."""
    shipped_at = export_time("shipping_date").alias("shipped")
    return read_staged(spark, data_dir).select("order_item_id", shipped_at)


DISPATCH_DAYS_SQL = """
-- uses: cleaned_shipments
SELECT DISTINCT warehouse_id, ship_date FROM cleaned_shipments
"""


def dispatch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a date, dropping any time component."""
    ship_date = to_date("ship_date", [ISO]).alias("ship_date")
    return SHIPMENTS.read(spark, data_dir).select("warehouse_id", ship_date).distinct()


ORDER_YEARS_AND_MONTHS_SQL = """
SELECT order_id, year(order_date)::INT AS year, month(order_date)::INT AS month FROM shop_orders
"""


def order_years_and_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from a date."""
    date_parts = year("order_date").alias("year"), month("order_date").alias("month")
    return ORDERS.read(spark, data_dir).select("order_id", *date_parts)


BOOKING_PERIODS_SQL = (
    "SELECT order_id, strftime(order_date, '%Y-%m') AS period FROM shop_orders"
)


def booking_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a date as ``yyyy-MM``."""
    period = month_label("order_date").alias("period")
    return ORDERS.read(spark, data_dir).select("order_id", period)


DAYS_IN_TRANSIT_SQL = """
-- uses: cleaned_shipments
SELECT shipment_id, (actual_delivery - ship_date)::INT AS days FROM cleaned_shipments
"""


def days_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calendar days between two dates."""
    days = datediff("actual_delivery", "ship_date").alias("days")
    return clean_shipments(SHIPMENTS.read(spark, data_dir)).select("shipment_id", days)


LINE_REVENUES_SQL = """
-- uses: priced_items
SELECT order_item_id, revenue::DECIMAL(38,6) AS revenue FROM priced_items
"""


def line_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a percentage discount using only decimal arithmetic."""
    joined = ORDER_ITEMS.read(spark, data_dir).join(
        PRODUCTS.read(spark, data_dir), "product_id"
    )
    return joined.select(
        "order_item_id", line_revenue().cast("decimal(38,6)").alias("revenue")
    )


WHOLE_PRICES_SQL = """
SELECT product_id, round(unit_price)::DECIMAL(9,0) AS price FROM shop_products
"""


def whole_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round half away from zero; ``F.bround`` would round half to even."""
    return PRODUCTS.read(spark, data_dir).select(
        "product_id", F.round("unit_price").alias("price")
    )


PERCENT_OF_PLAN_SQL = """
SELECT route_id,
    round(100000 * actual_duration::HUGEINT // nullif(expected_duration, 0) * 0.001, 2) AS of_plan
FROM routes
"""


def percent_of_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a percentage, returning null instead of failing on division by zero."""
    pct_of_plan = percent(col("actual_duration"), col("expected_duration")).alias(
        "of_plan"
    )
    return ROUTES.read(spark, data_dir).select("route_id", pct_of_plan)


KILOMETRES_PER_SHIPMENT_SQL = """
-- uses: cleaned_routes
SELECT shipment_id, sum(distance_km)::DECIMAL(24,5) AS km FROM cleaned_routes GROUP BY ALL
"""


def kilometres_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert mixed-unit distances to kilometres and sum them per shipment."""
    by_shipment = ROUTES.read(spark, data_dir).groupBy("shipment_id")
    return by_shipment.agg(F.sum(distance_km(col("distance"))).alias("km"))


PICKING_QUANTITIES_SQL = """
SELECT order_item_id, coalesce(quantity, 0) AS quantity FROM shop_order_items
"""


def picking_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls with a default value."""
    quantity = coalesce("quantity", lit(0)).alias("quantity")
    return ORDER_ITEMS.read(spark, data_dir).select("order_item_id", quantity)
