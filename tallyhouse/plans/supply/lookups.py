"""Orders, order lines and customers, partitioned and sorted for fast lookups."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.plans.supply.warehouse import CUSTOMERS, ORDER_ITEMS, ORDERS
from tallyhouse.sources.clustered import (
    PARTITION_COLUMN,
    partition_filter,
    partition_by_key_range,
    write_clustered,
)
from tallyhouse.sources.outputs import get_latest_published_run, publishing

_ORDERS_TABLE = "orders_by_region"
_CUSTOMERS_TABLE = "customers_by_country"
_LINE_TABLE_KEYS = {"lines_by_order": "order_id", "lines_by_product": "product_card_id"}


@dataclass(frozen=True)
class OrderLookup:
    """Orders partitioned by region, with each file sorted by order time.

    Region lookups use partition pruning, date lookups skip files by their time range, and other
    lookups rely on predicate pushdown to Parquet statistics and dictionaries.
    """

    stored: DataFrame

    @classmethod
    def write(cls, orders: DataFrame, output: str | None = None) -> "OrderLookup":
        """Publish a new partitioned, sorted copy of ``orders`` to ``output``."""
        with publishing(orders.sparkSession, output) as run:
            sort_cols = ["order_datetime", "order_id"]
            return cls(
                write_clustered(
                    orders, run.path(_ORDERS_TABLE), "order_region", sort_cols
                )
            )

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> "OrderLookup":
        """Open the table most recently published to ``output``."""
        reader = spark.read.schema(f"{ORDERS.table.schema}, {PARTITION_COLUMN} string")
        return cls(
            reader.parquet(get_latest_published_run(spark, output).path(_ORDERS_TABLE))
        )

    def all(self) -> DataFrame:
        """Return all orders."""
        return self.stored.drop(PARTITION_COLUMN)

    def in_region(self, region: str | None) -> DataFrame:
        """Return orders that match ``region`` exactly; ``None`` matches a missing region."""
        return self.stored.filter(partition_filter(region)).drop(PARTITION_COLUMN)

    def placed_between(
        self, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Return orders placed from ``start_date`` to ``end_date``, inclusive."""
        start, end = (
            lit(day).cast("timestamp_ntz")
            for day in (start_date, end_date + datetime.timedelta(days=1))
        )
        order_time = col("order_datetime")
        return self.all().filter((order_time >= start) & (order_time < end))

    def of_customer(self, customer_id: int) -> DataFrame:
        """Return the given customer's orders."""
        return self.all().filter(col("customer_id") == customer_id)

    def in_state(self, country: str, state: str) -> DataFrame:
        """Return orders with the given destination country and state."""
        country_orders = self.all().filter(col("order_country") == country)
        return country_orders.filter(col("order_state") == state)

    def places(self) -> DataFrame:
        """Return order and customer counts and order time range per region, country and state."""
        return self.stored.groupBy("order_region", "order_country", "order_state").agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            F.min("order_datetime").alias("first_order"),
            F.max("order_datetime").alias("last_order"),
        )


@dataclass(frozen=True)
class LineLookup:
    """Two copies of the order lines, each sorted by one lookup key to enable file skipping."""

    by_order: DataFrame
    by_product: DataFrame

    @classmethod
    def write(cls, lines: DataFrame, output: str | None = None) -> "LineLookup":
        """Publish both copies to ``output``. Materialize ``lines`` first: it is read four times."""
        copies = {
            n: partition_by_key_range(lines, key, "order_item_id")
            for n, key in _LINE_TABLE_KEYS.items()
        }
        with publishing(lines.sparkSession, output) as run:
            return cls(*run.write_tables(copies).values())

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> "LineLookup":
        """Open the tables most recently published to ``output``."""
        run = get_latest_published_run(spark, output)
        reader = spark.read.schema(ORDER_ITEMS.table.schema)
        return cls(*[reader.parquet(run.path(name)) for name in _LINE_TABLE_KEYS])

    def of_order(self, order_id: int) -> DataFrame:
        """Return the lines of the given order."""
        return self.by_order.filter(col("order_id") == order_id)

    def of_product(self, product_card_id: int) -> DataFrame:
        """Return the order lines for the given product."""
        return self.by_product.filter(col("product_card_id") == product_card_id)

    def products(self) -> DataFrame:
        """Return the line count, order count and units sold per product."""
        return self.by_product.groupBy("product_card_id").agg(
            count("*").alias("lines"),
            count_distinct("order_id").alias("orders"),
            F.sum("order_item_quantity").alias("units"),
        )


@dataclass(frozen=True)
class CustomerLookup:
    """Customers partitioned by country, with each file sorted by state."""

    stored: DataFrame

    @classmethod
    def write(cls, customers: DataFrame, output: str | None = None) -> "CustomerLookup":
        """Publish a new partitioned, sorted copy of ``customers`` to ``output``."""
        with publishing(customers.sparkSession, output) as run:
            sort_cols = ["state", "customer_id"]
            return cls(
                write_clustered(
                    customers, run.path(_CUSTOMERS_TABLE), "country", sort_cols
                )
            )

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> "CustomerLookup":
        """Open the table most recently published to ``output``."""
        reader = spark.read.schema(
            f"{CUSTOMERS.table.schema}, {PARTITION_COLUMN} string"
        )
        return cls(
            reader.parquet(
                get_latest_published_run(spark, output).path(_CUSTOMERS_TABLE)
            )
        )

    def in_country(self, country: str | None) -> DataFrame:
        """Return customers that match ``country`` exactly; ``None`` matches a missing country."""
        return self.stored.filter(partition_filter(country)).drop(PARTITION_COLUMN)

    def in_state(self, country: str, state: str) -> DataFrame:
        """Return customers in the given country and state."""
        return self.in_country(country).filter(col("state") == state)

    def places(self) -> DataFrame:
        """Count customers and distinct cities per country and state."""
        return self.stored.groupBy("country", "state").agg(
            count("*").alias("customers"), count_distinct("city").alias("cities")
        )
