"""Maintain the product table from export lines that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.staging import REJECTION_COLUMNS, validate_rows
from tallyhouse.plans.supply.deliveries import IncrementalTable
from tallyhouse.plans.supply.extract import FIELDS
from tallyhouse.plans.supply.warehouse import PRODUCTS
from tallyhouse.sources.bucketed import Batch
from tallyhouse.streaming.base import StreamingJob


class CurrentProducts(StreamingJob):
    """Keep the record with the highest line ID per product. Invalid lines are quarantined."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._products = IncrementalTable(spark, folder, PRODUCTS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = validate_rows(stream_df, FIELDS)
        return validated_df.select(*sorted(PRODUCTS.staged_columns), *REJECTION_COLUMNS)

    def apply(self, batch: Batch, rows: DataFrame) -> None:
        self._products.merge(batch, rows)

    def read(self) -> DataFrame:
        return self._products.read()

    def compact(self) -> None:
        """Drop superseded versions. Call only while the stream is stopped."""
        self._products.compact()
