"""Schema and staging for the denormalized export, which has one row per order line."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import MONTH_FIRST_WITH_TIME, to_timestamp
from tallyhouse.operators.staging import (
    REJECTION_COLUMNS,
    Field,
    filter_valid_rows,
    validate_rows,
)
from tallyhouse.sources.csv_files import LATIN_1, read_by_position
from tallyhouse.sources.outputs import Run
from tallyhouse.sources.tables import Table, write_table

MONEY_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(18,6)"
COORDINATE_TYPE = "decimal(10,6)"

# The export's columns in file order, with their staging types and maximum string lengths.
FIELDS = (
    Field("type", max_length=50),
    Field("days_for_shipping_real", "int"),
    Field("days_for_shipment_scheduled", "int"),
    Field("benefit_per_order", MONEY_TYPE),
    Field("sales_per_customer", MONEY_TYPE),
    Field("delivery_status", max_length=50),
    Field("late_delivery_risk", "int"),
    Field("category_id", "int"),
    Field("category_name"),
    Field("customer_city"),
    Field("customer_country"),
    Field("customer_email"),
    Field("customer_fname"),
    Field("customer_id", "bigint"),
    Field("customer_lname"),
    Field("customer_password"),
    Field("customer_segment", max_length=100),
    Field("customer_state"),
    Field("customer_street"),
    Field("customer_zipcode", max_length=50),
    Field("department_id", "int"),
    Field("department_name"),
    Field("latitude", COORDINATE_TYPE),
    Field("longitude", COORDINATE_TYPE),
    Field("market", max_length=100),
    Field("order_city"),
    Field("order_country"),
    Field("order_customer_id", "bigint"),
    Field("order_date", max_length=50),
    Field("order_id", "bigint"),
    Field("order_item_cardprod_id", "bigint"),
    Field("order_item_discount", MONEY_TYPE),
    Field("order_item_discount_rate", RATE_TYPE),
    Field("order_item_id", "bigint"),
    Field("order_item_product_price", MONEY_TYPE),
    Field("order_item_profit_ratio", RATE_TYPE),
    Field("order_item_quantity", "int"),
    Field("sales", MONEY_TYPE),
    Field("order_item_total", MONEY_TYPE),
    Field("order_profit_per_order", MONEY_TYPE),
    Field("order_region"),
    Field("order_state"),
    Field("order_status", max_length=100),
    Field("product_card_id", "bigint"),
    Field("product_category_id", "int"),
    Field("product_description", max_length=65_535),
    Field("product_image", max_length=65_535),
    Field("product_name"),
    Field("product_price", MONEY_TYPE),
    Field("product_status", "int"),
    Field("shipping_date", max_length=50),
    Field("shipping_mode", max_length=100),
)
DATE_COLUMNS = ("order_date", "shipping_date")

EXTRACT = Table("supply_extract", {field.name: "string" for field in FIELDS})
STAGING = Table("staging", {field.name: field.data_type for field in FIELDS})
QUARANTINE = Table("quarantine", dict.fromkeys(REJECTION_COLUMNS, "string"))

STAGING_FOLDER = "load/outcome=staged"
QUARANTINE_FOLDER = "load/outcome=refused"


class LoadResult(NamedTuple):
    """The staged and rejected rows written by a load. Each input row is in exactly one of them."""

    staged: DataFrame
    refused: DataFrame


def export_time(text: Column | str) -> Column:
    """Parse an export timestamp such as ``3/7/2024 9:05``, returning null if it is invalid."""
    return to_timestamp(text, [MONTH_FIRST_WITH_TIME])


def stage_extract(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows of an all-string export, cast to the staging schema."""
    return filter_valid_rows(raw_df, FIELDS)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export table from ``data_dir`` and return its valid, typed rows."""
    return stage_extract(EXTRACT.read(spark, data_dir))


def load_csv(run: Run, csv_path: str, multiline: bool = True) -> LoadResult:
    """Load a Latin-1 CSV by column position into the run's staging and quarantine in one pass."""
    raw_df = read_by_position(
        run.spark.read, csv_path, EXTRACT.columns, LATIN_1, multiline
    )
    outcome = expr("if(reason IS NULL, 'staged', 'refused')")
    validated_df = validate_rows(raw_df, FIELDS).withColumn("outcome", outcome)
    stored_df = write_table(validated_df, run.path("load"), partition_by="outcome")
    return LoadResult(
        staged=stored_df.filter("outcome = 'staged'").drop(
            "outcome", *REJECTION_COLUMNS
        ),
        refused=stored_df.filter("outcome = 'refused'").select(*REJECTION_COLUMNS),
    )
