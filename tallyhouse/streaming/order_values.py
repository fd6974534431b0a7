"""Track high-value orders from a stream of line items."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tallyhouse.operators.keys import deduplicate_by_priority
from tallyhouse.plans.sales.shop import HIGH_VALUE_THRESHOLD, Shop
from tallyhouse.sources.bucketed import CHANGE, Batch
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.base import StreamingJob

# Change log of high-value orders. A null total is a tombstone that removes the order.
HIGH_VALUE_ORDERS = Table(
    "high_value_orders",
    {"order_id": "bigint", "line_count": "bigint", "order_total": "decimal(38,2)"},
)


class HighValueOrders(StreamingJob):
    """Track the orders in ``shop`` whose streamed line items total more than ``threshold``.

    Totals are kept for all orders, because a later item can move one above or below the threshold.
    The join with the orders table happens at read time, so that no batch has to scan that table.
    """

    OUTPUT_MODE = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shop: Shop,
        threshold: Decimal = HIGH_VALUE_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self._shop = shop
        self._threshold = threshold
        self._entries = self._log(HIGH_VALUE_ORDERS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        streaming_shop = replace(
            self._shop, order_items=stream_df.filter("order_id IS NOT NULL")
        )
        totals_df = (
            streaming_shop.priced_items()
            .groupBy("order_id")
            .agg(
                count("*").alias("line_count"),
                F.sum("revenue").alias("revenue"),
                F.sum(greatest("revenue", lit(0))).alias("before_returns"),
            )
        )
        # An order at or below the threshold before returns never qualified, so needs no tombstone.
        changed_df = totals_df.filter(col("before_returns") > self._threshold)
        revenue = col("revenue")
        return changed_df.withColumn(
            "order_total", when(revenue > self._threshold, revenue)
        )

    def apply(self, batch: Batch, rows: DataFrame) -> None:
        self._entries.append(batch, rows)

    def read(self) -> DataFrame:
        orders_df = _get_current_entries(self._entries.read()).join(
            self._shop.orders, "order_id"
        )
        return orders_df.select("order_id", "customer_id", "line_count", "order_total")

    def compact(self) -> None:
        """Drop superseded entries. Call only while the stream is stopped."""
        self._entries.compact(_get_current_entries)


def _get_current_entries(entries: DataFrame) -> DataFrame:
    return deduplicate_by_priority(entries, ["order_id"], col(CHANGE)).filter(
        "order_total IS NOT NULL"
    )
