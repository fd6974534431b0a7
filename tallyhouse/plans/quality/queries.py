"""Entry points for the data quality checks, run on a directory containing the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.joins import union_with_source_label
from tallyhouse.operators.keys import (
    find_key_violations,
    find_orphan_rows,
    find_rows_with_invalid_key,
)
from tallyhouse.operators.profiling import duplicate_counts, text_profile
from tallyhouse.operators.spelling import spelling_counts, suggest_spelling_fixes
from tallyhouse.operators.staging import count_type_errors
from tallyhouse.plans.charts.entries import CHART_ENTRIES
from tallyhouse.plans.logistics.network import (
    DRIVERS,
    ROUTES,
    SHIPMENTS,
    VEHICLES,
    WAREHOUSES,
)
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.plans.sales.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.plans.supply.extract import (
    DATE_COLUMNS,
    EXTRACT,
    FIELDS,
    export_time,
    stage_extract,
)
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize

RAW_FEEDS = (CHART_ENTRIES, MESSY_ORDERS, EXTRACT, SHIPMENTS, ROUTES)

# Columns that should be unique. A shipment may have several routes, but then counts several times.
UNIQUE_COLUMNS = (
    (SHIPMENTS, "shipment_id"),
    (ROUTES, "route_id"),
    (ROUTES, "shipment_id"),
    (VEHICLES, "vehicle_id"),
    (DRIVERS, "driver_id"),
    (WAREHOUSES, "warehouse_id"),
)

# (child, parent) table pairs. The foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (ROUTES, SHIPMENTS),
    (SHIPMENTS, VEHICLES),
    (SHIPMENTS, DRIVERS),
    (SHIPMENTS, WAREHOUSES),
)

# Low-cardinality categorical columns whose values are entered manually.
LABEL_COLUMNS = (
    (SHIPMENTS, "status"),
    (VEHICLES, "vehicle_type"),
    (MESSY_ORDERS, "product_category"),
)


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each raw feed."""
    counts = {
        feed.name: duplicate_counts(feed.read(spark, data_dir)) for feed in RAW_FEEDS
    }
    return union_with_source_label("table_name", counts)


def primary_key_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate values in the columns that should be unique."""
    violations = {
        f"{table.name}.{column}": find_key_violations(
            table.read(spark, data_dir), column
        )
        for table, column in UNIQUE_COLUMNS
    }
    # Staging is expensive and can only remove rows, so skip it for rows with a unique, non-null id.
    order_item_id = to_number("order_item_id", "bigint")
    staged_candidates = stage_extract(
        find_rows_with_invalid_key(EXTRACT.read(spark, data_dir), order_item_id)
    )
    violations["staging.order_item_id"] = find_key_violations(
        staged_candidates, "order_item_id"
    )
    return union_with_source_label("key_name", violations)


def foreign_key_faults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count orphan rows per unmatched foreign key value, and publish those rows to ``output``."""
    foreign_keys = {
        f"{child.name}.{parent.key}": (child, parent) for child, parent in FOREIGN_KEYS
    }
    orphans = {
        name: find_orphan_rows(
            child.read(spark, data_dir), parent.read(spark, data_dir), parent.key
        )
        for name, (child, parent) in foreign_keys.items()
    }
    with publishing(spark, output) as run:
        orphan_tables = run.write_tables(orphans)
    orphan_keys = {
        name: orphan_tables[name].select(col(parent.key).alias("key_value"))
        for name, (_, parent) in foreign_keys.items()
    }
    grouped = union_with_source_label("reference_name", orphan_keys).groupBy(
        "reference_name", "key_value"
    )
    return grouped.agg(count("*").alias("orphan_rows"))


def extract_type_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that a load would reject or fail to parse as dates, per supply export column."""
    date_parsers = dict.fromkeys(DATE_COLUMNS, export_time)
    return count_type_errors(EXTRACT.read(spark, data_dir), FIELDS, date_parsers)


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and cardinality of each supply export column, to choose keys and limits."""
    return text_profile(EXTRACT.read(spark, data_dir))


def label_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for manually entered labels, to extend the lists of known misspellings."""
    counts = {
        f"{table.name}.{column}": spelling_counts(table.read(spark, data_dir), column)
        for table, column in LABEL_COLUMNS
    }
    return suggest_spelling_fixes(
        materialize(union_with_source_label("source_column", counts)), "source_column"
    )
