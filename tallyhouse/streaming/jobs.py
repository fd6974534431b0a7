"""Registry of file-based streaming jobs and an entry point to run them by name."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.charts.entries import CHART_ENTRIES
from tallyhouse.plans.logistics.network import ROUTES, SHIPMENTS
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.plans.sales.shop import ORDER_ITEMS, Shop
from tallyhouse.plans.supply.extract import EXTRACT
from tallyhouse.streaming.base import FILES_PER_BATCH, read_file_stream
from tallyhouse.streaming.late_legs import LateLegAlerts
from tallyhouse.streaming.order_values import HighValueOrders
from tallyhouse.streaming.orders import DistinctOrders, MonthlySales
from tallyhouse.streaming.products import CurrentProducts
from tallyhouse.streaming.weekly_charts import WeeklyLeaderboards

# Maps each job name to its class and streaming source tables.
STREAMS = {
    "distinct-orders": (DistinctOrders, [MESSY_ORDERS]),
    "monthly-sales": (MonthlySales, [MESSY_ORDERS]),
    "products": (CurrentProducts, [EXTRACT]),
    "late-legs": (LateLegAlerts, [SHIPMENTS, ROUTES]),
    "weekly-charts": (WeeklyLeaderboards, [CHART_ENTRIES]),
    "high-value-orders": (HighValueOrders, [ORDER_ITEMS]),
}


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    csv_encoding: str | None = None,
) -> DataFrame:
    """Run the named job on the files that have arrived since its last run and return the result.

    Reads from the directories ``<data_dir>/<table>.parquet``, or ``<data_dir>/<table>.csv`` if
    ``csv_encoding`` is set. With a trigger interval ``every``, the job runs until it is stopped.
    """
    job_class, tables = STREAMS[name]
    static_inputs = [Shop.read(spark, data_dir)] if job_class is HighValueOrders else []
    job = job_class(spark, output, *static_inputs)
    suffix = "csv" if csv_encoding else "parquet"
    streams = [
        read_file_stream(
            spark, t, f"{data_dir}/{t.name}.{suffix}", files_per_batch, csv_encoding
        )
        for t in tables
    ]
    job.start(*streams, every=every).awaitTermination()
    return job.read()
