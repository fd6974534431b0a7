"""Lookup tables, exports, catalog tables, upserts and surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.operators.keys import (
    upsert,
    deduplicate_by_priority,
    with_consecutive_ids,
)
from tallyhouse.plans.charts import queries as charts
from tallyhouse.plans.logistics.network import DELIVERED, SHIPMENTS, parse_shipments
from tallyhouse.plans.sales.shop import ORDERS, PRODUCTS
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize

ORDERS_BY_PAYMENT_STATE_SQL = """
SELECT is_paid, count(*) AS orders
FROM shop_orders
JOIN (VALUES ('Completed', true), ('Cancelled', false), ('Refunded', false), ('Pending', NULL))
    AS states(status, is_paid) USING (status)
GROUP BY ALL
"""


def orders_by_payment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by payment state using an inline lookup table."""
    status_lookup = spark.sql(
        "VALUES ('Completed', true), ('Cancelled', false), ('Refunded', false), ('Pending', NULL)"
    ).toDF("status", "is_paid")
    orders = ORDERS.read(spark, data_dir).join(status_lookup, "status")
    return orders.groupBy("is_paid").agg(count("*").alias("orders"))


EXPORTED_PRICE_LIST_SQL = "SELECT * FROM shop_products"


def exported_price_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the products as CSV and return the data read back from the files."""
    with publishing(spark, output) as run:
        return run.write_csv("price_list", PRODUCTS.read(spark, data_dir))


CATALOGUED_PRODUCTS_SQL = "SELECT * FROM shop_products"


def catalogued_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the products and (re)create the catalog table ``recipes.shop_products``."""
    with publishing(spark, output) as run:
        run.write_table(PRODUCTS.name, PRODUCTS.read(spark, data_dir))
    database = Database.create(spark, "recipes", run.folder)
    database.recreate_table(PRODUCTS, run.path(PRODUCTS.name))
    return database.read(PRODUCTS)


ANONYMOUS_ORDERS_SQL = "SELECT * REPLACE (NULL::BIGINT AS customer_id) FROM shop_orders"


def anonymous_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert into an empty catalog table by column name, leaving ``customer_id`` null."""
    with publishing(spark, output) as run:
        database = Database.create(spark, "recipes", run.folder)
        database.recreate_table(ORDERS, run.path(ORDERS.name))
        database.insert(ORDERS, ORDERS.read(spark, data_dir).drop("customer_id"))
    return database.read(ORDERS)


CONFIRMED_DELIVERIES_SQL = """
-- uses: cleaned_shipments
SELECT shipment_id, if(bool_or(status = 'Delivered'), 'Delivered', max(status)) AS status,
    CASE
        WHEN bool_and(status = 'Delivered') THEN 'inserted'
        WHEN bool_or(status = 'Delivered') THEN 'updated'
        ELSE 'kept'
    END AS action
FROM cleaned_shipments
WHERE shipment_id IS NOT NULL
GROUP BY 1
"""


def confirmed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivery confirmations into the undelivered shipments."""
    statuses = parse_shipments(SHIPMENTS.read(spark, data_dir)).select(
        "shipment_id", "status"
    )
    statuses = statuses.filter("shipment_id IS NOT NULL")
    target = deduplicate_by_priority(
        statuses.filter(col("status") != DELIVERED), ["shipment_id"]
    )
    return upsert(
        target, statuses.filter(col("status") == DELIVERED).distinct(), "shipment_id"
    )


NUMBERED_ARTISTS_SQL = """
-- uses: unique_artists
SELECT artist, row_number() OVER (ORDER BY artist) AS artist_id FROM unique_artists
"""


def numbered_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to artists, ordered by name."""
    artists = materialize(charts.unique_artists(spark, data_dir))
    return with_consecutive_ids(artists, "artist_id", "artist")
