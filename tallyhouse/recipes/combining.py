"""Joins, unions and chained transformations. Spark picks join strategies from size statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, sequence

from tallyhouse.functions.dates import in_year
from tallyhouse.operators.timeline import fill_calendar
from tallyhouse.plans.logistics.network import (
    DRIVERS,
    ROUTES,
    SHIPMENTS,
    VEHICLES,
    WAREHOUSES,
)
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS, clean_dedup
from tallyhouse.plans.orders.reports import monthly_sales
from tallyhouse.plans.sales.shop import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REPORT_YEAR,
)

ORDERS_WITH_BUYERS_SQL = """
SELECT order_id, order_date, customer_name, country
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""


def orders_with_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join on a condition, dropping orders with no matching customer."""
    orders = ORDERS.read(spark, data_dir)
    customers = CUSTOMERS.read(spark, data_dir)
    joined = orders.join(customers, orders.customer_id == customers.customer_id)
    return joined.select("order_id", "order_date", "customer_name", "country")


DISPATCH_SHEET_SQL = """
SELECT shipment_id, warehouse_name, license_plate, last_name
FROM shipments
JOIN warehouses USING (warehouse_id) JOIN vehicles USING (vehicle_id) JOIN drivers USING (driver_id)
"""


def dispatch_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shipments to several dimension tables. Duplicate dimension keys fan out rows."""
    joined = SHIPMENTS.read(spark, data_dir)
    for table in (WAREHOUSES, VEHICLES, DRIVERS):
        joined = joined.join(table.read(spark, data_dir), table.key)
    return joined.select("shipment_id", "warehouse_name", "license_plate", "last_name")


WEIGHED_ROUTES_SQL = """
SELECT shipment_id, route_id, distance, weight FROM routes JOIN shipments USING (shipment_id)
"""


def weighed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on a shared column name, so the join key appears only once in the result."""
    routes = ROUTES.read(spark, data_dir).select("shipment_id", "route_id", "distance")
    weights = SHIPMENTS.read(spark, data_dir).select("shipment_id", "weight")
    return routes.join(weights, "shipment_id")


UNITS_SOLD_SQL = """
SELECT product_id, product_name, sum(quantity)::BIGINT AS units
FROM shop_products LEFT JOIN shop_order_items USING (product_id)
GROUP BY ALL
"""


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join to keep unsold products, aggregating the large side before the join."""
    by_product = ORDER_ITEMS.read(spark, data_dir).groupBy("product_id")
    products = PRODUCTS.read(spark, data_dir).select("product_id", "product_name")
    return products.join(
        by_product.agg(F.sum("quantity").alias("units")), "product_id", "left"
    )


ORDERS_PER_CALENDAR_MONTH_SQL = """
SELECT range::INT AS month, count(order_id) AS orders
FROM range(1, 13) LEFT JOIN shop_orders ON month(order_date) = range AND year(order_date) = 2025
GROUP BY ALL
"""


def orders_per_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month of the report year, including months with no orders."""
    orders = ORDERS.read(spark, data_dir).filter(
        in_year(col("order_date"), REPORT_YEAR)
    )
    counts = orders.groupBy(month("order_date").alias("month")).agg(
        count("*").alias("orders")
    )
    return fill_calendar(counts, [], "month", sequence(lit(1), lit(12)))


NAMES_FROM_BOTH_CHANNELS_SQL = """
SELECT 'shop' AS channel, customer_name FROM shop_customers
UNION ALL
SELECT 'typed', customer_name FROM messy_orders
"""


def names_from_both_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two tables by column position, keeping duplicates."""
    shop = CUSTOMERS.read(spark, data_dir).selectExpr(
        "'shop' AS channel", "customer_name"
    )
    return shop.union(
        MESSY_ORDERS.read(spark, data_dir).selectExpr("'typed'", "customer_name")
    )


MONTHLY_SALES_WITHOUT_DUPLICATES_SQL = """
-- uses: distinct_orders
SELECT strftime(order_date, '%Y-%m') AS order_month, sum(amount) AS amount
FROM distinct_orders
GROUP BY ALL
"""


def monthly_sales_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain transformations like SQL CTEs; Spark optimizes them as one plan."""
    return (
        MESSY_ORDERS.read(spark, data_dir)
        .transform(clean_dedup)
        .transform(monthly_sales)
    )
