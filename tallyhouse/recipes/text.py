"""Cleaning, concatenating and splitting strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    explode_outer,
    lit,
    lower,
    trim,
)

from tallyhouse.functions.text import (
    canonicalize,
    full_name,
    split_list,
    strip,
    title_case,
    spaces_to_underscores,
)
from tallyhouse.plans.charts.entries import CHART_ENTRIES
from tallyhouse.plans.logistics.network import DRIVERS
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.plans.sales.shop import CUSTOMERS, ORDERS, PRODUCTS

UNPADDED_NAMES_SQL = r"""
SELECT order_id, trim(customer_name, ' ') AS trimmed,
    regexp_replace(customer_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
FROM messy_orders
"""


def unpadded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim names. ``F.trim`` removes spaces; ``strip`` also removes tabs and no-break spaces."""
    trimmed = trim("customer_name")
    stripped = strip("customer_name")
    orders = MESSY_ORDERS.read(spark, data_dir)
    return orders.select(
        "order_id", trimmed.alias("trimmed"), stripped.alias("stripped")
    )


MAILING_ADDRESSES_SQL = "SELECT customer_id, lower(email) AS email FROM shop_customers"


def mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert strings to lowercase."""
    return CUSTOMERS.read(spark, data_dir).select(
        "customer_id", lower("email").alias("email")
    )


SALUTATION_NAMES_SQL = r"""
SELECT customer_id,
    array_to_string(list_transform(
        regexp_extract_all(customer_name, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS name
FROM shop_customers
"""


def salutation_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert names to title case, also capitalizing after an apostrophe or hyphen."""
    name = title_case(col("customer_name")).alias("name")
    return CUSTOMERS.read(spark, data_dir).select("customer_id", name)


PRODUCT_SLUGS_SQL = (
    "SELECT product_id, replace(product_name, ' ', '_') AS slug FROM shop_products"
)


def product_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace spaces with underscores."""
    slug = spaces_to_underscores("product_name").alias("slug")
    return PRODUCTS.read(spark, data_dir).select("product_id", slug)


SHELF_LABELS_SQL = """
SELECT product_id, product_name || ' - ' || category AS label FROM shop_products
"""


def shelf_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate two strings, returning null if either is null."""
    label = concat("product_name", lit(" - "), "category").alias("label")
    return PRODUCTS.read(spark, data_dir).select("product_id", label)


STAFF_NAMES_SQL = (
    "SELECT driver_id, concat(first_name, ' ', last_name) AS name FROM drivers"
)


def staff_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate two strings, treating null as an empty string."""
    name = full_name("first_name", "last_name").alias("name")
    return DRIVERS.read(spark, data_dir).select("driver_id", name)


ORDER_STAGES_SQL = """
SELECT order_id,
    CASE lower(trim(status, ' '))
        WHEN 'pending' THEN 'Open' WHEN 'completed' THEN 'Won'
        WHEN 'cancelled' THEN 'Lost' WHEN 'refunded' THEN 'Lost' ELSE 'Unknown'
    END AS stage
FROM shop_orders
"""


def order_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map inconsistently formatted values to canonical labels."""
    labels = {
        "Pending": "Open",
        "Completed": "Won",
        "Cancelled": "Lost",
        "Refunded": "Lost",
    }
    stage = canonicalize(col("status"), labels, default="Unknown").alias("stage")
    return ORDERS.read(spark, data_dir).select("order_id", stage)


ORDERS_AS_TEXT_SQL = "SELECT COLUMNS(*)::TEXT FROM shop_orders"


def orders_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every column to string. Nulls stay null rather than becoming the string ``nan``."""
    orders = ORDERS.read(spark, data_dir)
    return orders.select([col(name).cast("string") for name in orders.columns])


LEAD_ARTISTS_SQL = """
SELECT track_id, string_split(artists, ',')[1] AS lead,
    len(string_split(artists, ','))::INT AS credits
FROM chart_entries
"""


def lead_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a string into an array and return its first element and size."""
    names = split_list("artists")
    entries = CHART_ENTRIES.read(spark, data_dir)
    return entries.select(
        "track_id", names[0].alias("lead"), array_size(names).alias("credits")
    )


CREDITS_AS_TYPED_SQL = """
SELECT track_id, unnest(coalesce(string_split(artists, ','), [NULL])) AS artist FROM chart_entries
"""


def credits_as_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode an array into one row per element, keeping rows with a null or empty array."""
    artist = explode_outer(split_list("artists")).alias("artist")
    return CHART_ENTRIES.read(spark, data_dir).select("track_id", artist)
