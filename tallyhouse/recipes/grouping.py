"""Aggregations: sums, averages and counts. Null keys form their own group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, dayname

from tallyhouse.operators.profiling import value_counts
from tallyhouse.plans.logistics.network import DRIVERS, ROUTES, SHIPMENTS, VEHICLES
from tallyhouse.plans.sales.shop import ORDER_ITEMS, ORDERS

UNITS_PER_DISCOUNT_SQL = """
SELECT discount, sum(quantity)::BIGINT AS units FROM shop_order_items GROUP BY ALL
"""


def units_per_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum a column per group."""
    by_discount = ORDER_ITEMS.read(spark, data_dir).groupBy("discount")
    return by_discount.agg(F.sum("quantity").alias("units"))


MEAN_QUANTITY_PER_PRODUCT_SQL = """
SELECT product_id, avg(quantity::DOUBLE) AS mean_quantity FROM shop_order_items GROUP BY ALL
"""


def mean_quantity_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average a column per group, ignoring nulls."""
    by_product = ORDER_ITEMS.read(spark, data_dir).groupBy("product_id")
    return by_product.agg(avg("quantity").alias("mean_quantity"))


WEIGHED_SHIPMENT_COUNTS_SQL = """
SELECT warehouse_id, count(*) AS shipments, count(weight) AS weighed FROM shipments GROUP BY ALL
"""


def weighed_shipment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows and a column's non-null values per group."""
    by_warehouse = SHIPMENTS.read(spark, data_dir).groupBy("warehouse_id")
    return by_warehouse.agg(
        count("*").alias("shipments"), count("weight").alias("weighed")
    )


BUYERS_PER_STATUS_SQL = """
SELECT status, count(DISTINCT customer_id) AS buyers FROM shop_orders GROUP BY ALL
"""


def buyers_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact distinct count. Spark shuffles by group and value, which limits skew."""
    by_status = ORDERS.read(spark, data_dir).groupBy("status")
    return by_status.agg(count_distinct("customer_id").alias("buyers"))


RETURNS_PER_PRODUCT_SQL = """
SELECT product_id, count(*) FILTER (quantity < 0) AS returns FROM shop_order_items GROUP BY ALL
"""


def returns_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that match a condition, keeping groups with no matches."""
    by_product = ORDER_ITEMS.read(spark, data_dir).groupBy("product_id")
    return by_product.agg(count_if(col("quantity") < 0).alias("returns"))


MULTI_LEG_SHIPMENTS_SQL = """
SELECT shipment_id, count(shipment_id) AS legs FROM routes GROUP BY ALL HAVING legs > 1
"""


def multi_leg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter on an aggregate, like SQL ``HAVING``."""
    by_shipment = ROUTES.read(spark, data_dir).groupBy("shipment_id")
    return by_shipment.agg(count("shipment_id").alias("legs")).filter(col("legs") > 1)


OVERALL_TRIP_TIME_SQL = """
SELECT count(*) AS legs, avg(actual_duration::DOUBLE) AS mean_hours FROM routes
"""


def overall_trip_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global aggregates, returning one row even for an empty table."""
    routes = ROUTES.read(spark, data_dir)
    return routes.agg(
        count("*").alias("legs"), avg("actual_duration").alias("mean_hours")
    )


ORDERS_PER_WEEKDAY_SQL = """
SELECT strftime(order_date, '%a') AS weekday, count(*) AS orders FROM shop_orders GROUP BY ALL
"""


def orders_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group by a derived column."""
    by_weekday = ORDERS.read(spark, data_dir).groupBy(
        dayname("order_date").alias("weekday")
    )
    return by_weekday.agg(count("*").alias("orders"))


STAFF_LIST_SQL = "SELECT DISTINCT * FROM drivers"


def staff_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows, treating nulls as equal."""
    return DRIVERS.read(spark, data_dir).distinct()


VEHICLE_TYPES_IN_USE_SQL = "SELECT DISTINCT vehicle_type FROM vehicles"


def vehicle_types_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of a column."""
    return VEHICLES.read(spark, data_dir).select("vehicle_type").distinct()


STATUS_SPELLINGS_SQL = """
SELECT status, count(*) AS row_count FROM shipments WHERE status IS NOT NULL GROUP BY ALL
"""


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each non-null value in a column."""
    return value_counts(SHIPMENTS.read(spark, data_dir), "status")
