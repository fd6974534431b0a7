"""Data quality checks for nulls, duplicates, keys and data types."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.keys import find_key_violations, find_orphan_rows
from tallyhouse.operators.profiling import duplicate_counts, null_profile, row_counts
from tallyhouse.operators.staging import Field, count_type_errors
from tallyhouse.plans.logistics.network import SHIPMENTS, VEHICLES
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.plans.sales.shop import CUSTOMERS, TABLES

CUSTOMER_GAPS_SQL = """
SELECT *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM shop_customers)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
"""


def customer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column."""
    return null_profile(CUSTOMERS.read(spark, data_dir))


REPEATED_SHIPMENT_ROWS_SQL = """
SELECT coalesce(sum(copies), 0)::BIGINT AS row_count, row_count - count(*) AS duplicate_rows,
    count(*) FILTER (copies > 1) AS repeated_rows
FROM (SELECT count(*) AS copies FROM shipments t GROUP BY t)
"""


def repeated_shipment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows."""
    return duplicate_counts(SHIPMENTS.read(spark, data_dir))


SHOP_TABLE_SIZES_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count FROM shop_products
UNION ALL SELECT 'customers', count(*) FROM shop_customers
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM shop_order_items
"""


def shop_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each shop table."""
    return row_counts(
        {name: table.read(spark, data_dir) for name, table in TABLES.items()}
    )


REUSED_ORDER_IDS_SQL = """
SELECT order_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS version_count
FROM messy_orders t
GROUP BY 1
HAVING count(*) > 1 OR order_id IS NULL
"""


def reused_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null values in a candidate primary key."""
    return find_key_violations(MESSY_ORDERS.read(spark, data_dir), "order_id")


SHIPMENTS_ON_UNKNOWN_VEHICLES_SQL = """
SELECT * FROM shipments ANTI JOIN vehicles USING (vehicle_id) WHERE vehicle_id IS NOT NULL
"""


def shipments_on_unknown_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that an inner join would silently drop."""
    shipments = SHIPMENTS.read(spark, data_dir)
    vehicles = VEHICLES.read(spark, data_dir)
    return find_orphan_rows(shipments, vehicles, "vehicle_id")


ORDER_CELL_FAULTS_SQL = """
-- uses: order_values
SELECT 'amount' AS column_name, count(*) - count(nullif(amount, '')) AS empty_count,
    count(nullif(amount, '')) - (SELECT count(amount) FROM order_values) AS bad_count
FROM messy_orders
UNION ALL
SELECT 'note', count(*) - count(nullif(note, '')), count(*) FILTER (length(note) > 255)
FROM messy_orders
"""


def order_cell_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and invalid values against a proposed schema."""
    fields = [Field("amount", "decimal(18,2)"), Field("note", max_length=255)]
    return count_type_errors(MESSY_ORDERS.read(spark, data_dir), fields)
