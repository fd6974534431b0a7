"""Selecting and renaming columns, and filtering rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyhouse.functions.dates import in_year, to_date
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import (
    collate_ignore_case_and_accents,
    is_blank,
    null_if_missing,
    strip,
)
from tallyhouse.operators.cleaning import apply_rules, normalize_headers
from tallyhouse.plans.charts.entries import CHART_ENTRIES, NOT_AVAILABLE, RENAMES
from tallyhouse.plans.charts.leaderboards import FEATURED_ARTIST
from tallyhouse.plans.logistics.network import ROUTES
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.plans.sales.shop import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REPORT_YEAR,
)
from tallyhouse.plans.supply.extract import EXTRACT

HOURS_OVER_PLAN_SQL = """
SELECT route_id, shipment_id AS shipment, actual_duration::BIGINT - expected_duration AS hours_over
FROM routes
"""


def hours_over_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, alias and derive columns to report each route's duration overrun."""
    overrun = col("actual_duration").cast("bigint") - col("expected_duration")
    shipment = col("shipment_id").alias("shipment")
    return ROUTES.read(spark, data_dir).select(
        "route_id", shipment, overrun.alias("hours_over")
    )


ORDERS_WITH_TITLED_HEADERS_SQL = """
SELECT * FROM messy_orders AS t(Order_Id, Customer_Name, Order_Date, Product_Category, Amount, Note)
"""


def orders_with_titled_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize column names to title case with underscores."""
    raw = MESSY_ORDERS.read(spark, data_dir)
    return normalize_headers(raw, title=True, strip=True, underscore=True)


RENAMED_CHART_PLACES_SQL = """
SELECT name AS song_name, country, daily_rank AS daily_rank_top50list FROM chart_entries
"""


def renamed_chart_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns using a mapping, ignoring entries for missing columns."""
    entries = CHART_ENTRIES.read(spark, data_dir).select(
        "name", "country", "daily_rank"
    )
    return normalize_headers(entries, renames=RENAMES)


TYPED_PAYMENTS_SQL = """
-- uses: order_values
SELECT order_date::DATE AS order_date, amount FROM order_values
"""


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-column cleaning rules, skipping rules for missing columns."""
    to_decimal = partial(to_number, data_type="decimal(18,2)")
    payments = MESSY_ORDERS.read(spark, data_dir).select("order_date", "amount")
    return apply_rules(
        payments, {"order_date": to_date, "amount": to_decimal, "tax": to_decimal}
    )


PENDING_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'Pending'"


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by an exact value."""
    return ORDERS.read(spark, data_dir).filter(col("status") == "Pending")


MID_PRICED_PRODUCTS_SQL = (
    "SELECT * FROM shop_products WHERE unit_price > 50 AND unit_price <= 200"
)


def mid_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by a half-open range, ``(lower, upper]``, so adjacent ranges never overlap."""
    price = col("unit_price")
    return PRODUCTS.read(spark, data_dir).filter((price > 50) & (price <= 200))


ORDERS_IN_UNKNOWN_STATUS_SQL = """
SELECT * FROM shop_orders WHERE status NOT IN ('Completed', 'Pending', 'Cancelled', 'Refunded')
"""


def orders_in_unknown_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter for values not in a list. Nulls match neither ``IN`` nor ``NOT IN``."""
    is_known_status = col("status").isin(
        "Completed", "Pending", "Cancelled", "Refunded"
    )
    return ORDERS.read(spark, data_dir).filter(~is_known_status)


ROUTES_IN_MILES_SQL = "SELECT * FROM routes WHERE distance ILIKE '%miles%'"


def routes_in_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by a case-insensitive pattern."""
    return ROUTES.read(spark, data_dir).filter(col("distance").ilike("%miles%"))


UNNAMED_CUSTOMERS_SQL = """
SELECT * FROM shop_customers WHERE trim(coalesce(customer_name, ''), ' ') = ''
"""


def unnamed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter for null or blank strings."""
    return CUSTOMERS.read(spark, data_dir).filter(is_blank(col("customer_name")))


ORDERS_OF_THE_YEAR_SQL = "SELECT * FROM shop_orders WHERE year(order_date) = 2025"


def orders_of_the_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Filter by calendar year with a condition that supports predicate pushdown."""
    return ORDERS.read(spark, data_dir).filter(in_year(col("order_date"), year))


SOLO_ENTRIES_SQL = r"""
SELECT name, snapshot_date, daily_rank
FROM chart_entries
WHERE country = 'US' AND regexp_full_match(artists, '[\s\v\x85\pZ]*Zorvane Quillith[\s\v\x85\pZ]*')
"""


def solo_entries(
    spark: SparkSession,
    data_dir: str,
    artist: str = FEATURED_ARTIST,
    country: str = "US",
) -> DataFrame:
    """Match strings exactly, ignoring leading and trailing whitespace."""
    condition = (strip("artists") == strip(lit(artist))) & (col("country") == country)
    entries = CHART_ENTRIES.read(spark, data_dir).filter(condition)
    return entries.select("name", "snapshot_date", "daily_rank")


LINE_KINDS_SQL = """
SELECT order_item_id,
    CASE WHEN quantity < 0 THEN 'return' WHEN discount = 100 THEN 'gift' ELSE 'sale' END AS kind
FROM shop_order_items
"""


def line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows by the first matching condition; a null condition is treated as false."""
    kind = when(col("quantity") < 0, "return").when(col("discount") == 100, "gift")
    items = ORDER_ITEMS.read(spark, data_dir)
    return items.select("order_item_id", kind.otherwise("sale").alias("kind"))


FINISHED_ROUTES_SQL = """
SELECT * FROM routes WHERE expected_duration IS NOT NULL AND actual_duration IS NOT NULL
"""


def finished_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null in any required column."""
    has_durations = isnotnull("expected_duration") & isnotnull("actual_duration")
    return ROUTES.read(spark, data_dir).filter(has_durations)


FULLY_KNOWN_CUSTOMERS_SQL = "SELECT * FROM shop_customers WHERE COLUMNS(*) IS NOT NULL"


def fully_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null in any column."""
    return CUSTOMERS.read(spark, data_dir).na.drop()


ORDER_NOTES_SQL = """
-- uses: order_values
SELECT order_id, note FROM order_values
"""


def order_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholders such as ``N/A`` with nulls."""
    columns = [null_if_missing(name).alias(name) for name in ("order_id", "note")]
    return MESSY_ORDERS.read(spark, data_dir).select(columns)


PRINTABLE_ORDERS_SQL = """
SELECT order_id, coalesce(order_date::TEXT, 'N/A') AS order_date, coalesce(status, 'N/A') AS status
FROM shop_orders
"""


def printable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with a placeholder. Dates must be cast to strings first."""
    orders = ORDERS.read(spark, data_dir).drop("customer_id")
    return orders.withColumn("order_date", col("order_date").cast("string")).fillna(
        NOT_AVAILABLE
    )


LINES_OF_A_REGION_SQL = """
SELECT order_item_id, order_region
FROM supply_extract
WHERE lower(strip_accents(order_region)) = 'northern veldria'
"""


def lines_of_a_region(
    spark: SparkSession, data_dir: str, region: str = "northern veldria"
) -> DataFrame:
    """Match strings using a case- and accent-insensitive collation."""
    items = EXTRACT.read(spark, data_dir).select("order_item_id", "order_region")
    return items.filter(collate_ignore_case_and_accents("order_region") == region)
