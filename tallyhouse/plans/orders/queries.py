"""Entry points for the order reports, run on a directory containing the all-string orders table.

Reports that write tables publish them to ``output``, or to scratch space if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.orders import audit, cleaning
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize, materialize_in_order


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized orders that have a value in every column."""
    return cleaning.clean_strict(MESSY_ORDERS.read(spark, data_dir))


def clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders that have a customer, a date and an amount."""
    return cleaning.clean_dedup(MESSY_ORDERS.read(spark, data_dir))


def cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize outcomes per cleaning policy and write dropped rows to a quarantine table."""
    outcomes = materialize(
        audit.compute_cleaning_outcomes(MESSY_ORDERS.read(spark, data_dir))
    )
    with publishing(spark, output) as run:
        run.write_table("quarantine", audit.get_dropped_rows(outcomes))
    return audit.summary(outcomes)
