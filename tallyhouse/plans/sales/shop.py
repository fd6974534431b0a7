"""Schemas and revenue calculations for the four shop tables.

Each table has a primary key, but foreign keys may be null or orphaned. An order line is included
only if its product exists. Calculations that use order data also require its order to exist.
"""

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import join_on_id
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table

PRODUCTS = Table(
    "shop_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": "decimal(10,2)",
    },
)
CUSTOMERS = Table(
    "shop_customers",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "country": "string",
    },
)
ORDERS = Table(
    "shop_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
    },
)
ORDER_ITEMS = Table(
    "shop_order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "discount": "decimal(5,2)",
    },
)
TABLES = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

# Maximum length, in characters, of each table's text columns.
MAX_TEXT_LENGTHS = {
    "products": {"product_name": 100, "category": 50},
    "customers": {"customer_name": 100, "email": 120, "country": 60},
    "orders": {"status": 20},
}

REPORT_YEAR = 2025
COMPLETED = "Completed"
HIGH_VALUE_THRESHOLD = Decimal(1000)


def discount_rate() -> Column:
    """Convert an order line's discount from a percentage to an exact decimal fraction."""
    return col("discount") * Decimal("0.01")


def paid_units() -> Column:
    """Return the discount-adjusted quantity, which gives revenue when multiplied by unit price."""
    return col("quantity") * (1 - discount_rate())


def line_revenue() -> Column:
    """Return exact revenue for an order line joined to its product; null if any input is null."""
    return paid_units() * col("unit_price")


@dataclass(frozen=True)
class Shop:
    """The shop tables and the base joins shared by most reports."""

    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Read the four tables from ``data_dir``."""
        return cls(
            **{name: table.read(spark, data_dir) for name, table in TABLES.items()}
        )

    def with_orders(self, condition: Column) -> "Shop":
        """Return a copy with orders filtered by ``condition``."""
        return replace(self, orders=self.orders.filter(condition))

    def with_status(self, status: str) -> "Shop":
        """Return a copy with orders filtered by ``status`` (case-insensitive)."""
        return self.with_orders(lower("status") == status.lower())

    def lines(self) -> DataFrame:
        """Return order lines joined to orders and products, with ``revenue``."""
        return self._priced(join_on_id(self.order_items, self.orders, "order_id"))

    def priced_items(self) -> DataFrame:
        """Return order lines joined to products, with ``revenue``, even if the order is missing."""
        return self._priced(self.order_items)

    def order_revenue(self) -> DataFrame:
        """Return orders that have lines, joined to pre-aggregated ``revenue`` and ``line_count``."""
        by_order = self.priced_items().groupBy("order_id")
        totals = by_order.agg(
            F.sum("revenue").alias("revenue"), count("*").alias("line_count")
        )
        return totals.join(self.orders, "order_id")

    def product_sales(self) -> DataFrame:
        """Sum ``paid_units``, ``units`` and discount ``rates`` per product.

        Lines with a null quantity or discount are excluded from the sums.
        """
        is_complete = col("quantity").isNotNull() & col("discount").isNotNull()
        return self.order_items.groupBy("product_id").agg(
            F.sum(paid_units()).alias("paid_units"),
            F.sum(when(is_complete, col("quantity"))).alias("units"),
            F.sum(when(is_complete, discount_rate())).alias("rates"),
        )

    def product_revenue(self) -> DataFrame:
        """Return products that have order lines, with their ``revenue``.

        The price is factored out of the sum, so only one row per product has to be joined.
        """
        with_price = self.product_sales().join(self.products, "product_id")
        return with_price.withColumn("revenue", col("paid_units") * col("unit_price"))

    def prepared(self) -> "PreparedShop":
        """Return a copy with joined lines and product revenue materialized for reuse by reports."""
        lines = self.lines().select(
            *ORDERS.columns, "product_name", "category", "revenue"
        )
        materialized = run_concurrently(
            lines.sparkSession, materialize, [lines, self.product_revenue()]
        )
        return PreparedShop(
            self.products, self.customers, self.orders, self.order_items, *materialized
        )

    def _priced(self, items: DataFrame) -> DataFrame:
        return join_on_id(items, self.products, "product_id").withColumn(
            "revenue", line_revenue()
        )


@dataclass(frozen=True)
class PreparedShop(Shop):
    """A shop with materialized joins, so standard reports do not rescan or rejoin order items.

    Its lines contain only the order columns, ``product_name``, ``category`` and ``revenue``.
    """

    stored_lines: DataFrame
    stored_product_revenue: DataFrame

    def with_orders(self, condition: Column) -> "PreparedShop":
        filtered_shop = super().with_orders(condition)
        return replace(filtered_shop, stored_lines=self.stored_lines.filter(condition))

    def lines(self) -> DataFrame:
        return self.stored_lines

    def order_revenue(self) -> DataFrame:
        by_order = self.stored_lines.groupBy(*ORDERS.columns)
        return by_order.agg(
            F.sum("revenue").alias("revenue"), count("*").alias("line_count")
        )

    def product_revenue(self) -> DataFrame:
        return self.stored_product_revenue
