"""Sorting, ranking, percent of total and top-N queries. Tie-breakers keep results deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.ranking import top_per_group, with_rank
from tallyhouse.plans.sales.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

PRICE_RANKS_SQL = """
SELECT *, rank() OVER (PARTITION BY category ORDER BY unit_price DESC NULLS LAST) AS price_rank
FROM shop_products
"""


def price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rows within their group."""
    return with_rank(
        PRODUCTS.read(spark, data_dir), ["category"], "unit_price", "price_rank"
    )


CUSTOMER_SHARE_PER_COUNTRY_SQL = """
SELECT country, count(*) AS customers,
    round(100000 * customers // sum(customers) OVER () * 0.001, 2) AS share
FROM shop_customers
GROUP BY country
"""


def customer_share_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's percentage of the total."""
    by_country = CUSTOMERS.read(spark, data_dir).groupBy("country")
    counts = by_country.agg(count("*").alias("customers"))
    with_total = with_group_totals(counts, [], {"total": F.sum("customers")})
    return with_total.withColumn("share", percent(col("customers"), col("total"))).drop(
        "total"
    )


LINES_WITH_PRODUCT_TOTALS_SQL = """
SELECT *, (sum(quantity) OVER (PARTITION BY product_id))::BIGINT AS product_units
FROM shop_order_items
"""


def lines_with_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the group total to each row."""
    items = ORDER_ITEMS.read(spark, data_dir)
    return with_group_totals(
        items, ["product_id"], {"product_units": F.sum("quantity")}
    )


ORDERS_NEWEST_FIRST_SQL = (
    "SELECT * FROM shop_orders ORDER BY order_date DESC NULLS LAST, order_id"
)


def orders_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort a table globally. The unique tie-breaker also spreads skewed dates across tasks."""
    return ORDERS.read(spark, data_dir).orderBy(desc("order_date"), "order_id")


FIRST_CUSTOMERS_SQL = "SELECT * FROM shop_customers ORDER BY customer_id LIMIT 10"


def first_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview the first ``n`` rows, sorting because row order is otherwise undefined."""
    return CUSTOMERS.read(spark, data_dir).orderBy("customer_id").limit(n)


BUSIEST_DAYS_SQL = """
SELECT order_date, count(order_date) AS orders
FROM shop_orders
GROUP BY ALL
ORDER BY orders DESC, order_date
LIMIT 10
"""


def busiest_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` groups by an aggregate."""
    by_date = ORDERS.read(spark, data_dir).groupBy("order_date")
    counts = by_date.agg(count("order_date").alias("orders"))
    return counts.orderBy(desc("orders"), "order_date").limit(k)


LARGEST_LINES_SQL = """
SELECT * FROM shop_order_items ORDER BY quantity DESC NULLS LAST, order_item_id LIMIT 10
"""


def largest_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps only ``k`` rows, avoiding a global sort."""
    return (
        ORDER_ITEMS.read(spark, data_dir)
        .orderBy(desc("quantity"), "order_item_id")
        .limit(k)
    )


DEAREST_PER_CATEGORY_SQL = """
SELECT *, (row_number() OVER dearest_first)::INT AS position
FROM shop_products
WINDOW dearest_first AS (PARTITION BY category ORDER BY unit_price DESC NULLS LAST, product_id)
QUALIFY position <= 3
"""


def dearest_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` rows per group in a single pass."""
    products = PRODUCTS.read(spark, data_dir)
    return top_per_group(products, ["category"], [desc("unit_price"), "product_id"], k)
