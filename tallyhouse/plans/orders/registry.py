"""Customer registry table, with a sequential surrogate key for each new name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.keys import find_new_rows, with_consecutive_ids
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table

CUSTOMERS = Table(
    "customers",
    {"customer_id": "bigint", "customer_name": "string", "load_number": "int"},
)
