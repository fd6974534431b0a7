"""Normalize the staged export into customer, product, order and order item tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.keys import (
    find_orphan_rows,
    require_primary_key,
    deduplicate_by_priority,
)
from tallyhouse.plans.supply.extract import (
    DATE_COLUMNS,
    MONEY_TYPE,
    RATE_TYPE,
    export_time,
)
from tallyhouse.sources.tables import Table

SOURCE_LINE = "source_item_id"

# Priority expressions for deduplication. In both, a line with a null ID ranks last.
_LATEST_LINE = SOURCE_LINE
_EARLIEST_LINE = f"~{SOURCE_LINE}"


@dataclass(frozen=True)
class Entity:
    """A table definition with its source column mapping and deduplication priority."""

    table: Table
    sources: Mapping[str, str] = field(default_factory=dict)
    priority: str = _LATEST_LINE

    @property
    def tracked(self) -> Table:
        """The table definition plus the source line ID, used to rank later versions of a key."""
        return Table(self.table.name, {**self.table.columns, SOURCE_LINE: "bigint"})

    @property
    def staged_columns(self) -> set[str]:
        """The staging columns required to build the table."""
        return {
            "order_item_id",
            *[self.sources.get(name, name) for name in self.table.columns],
        }

    def up_to(self, last_column: str) -> "Entity":
        """Return a copy without the columns after ``last_column``, to avoid shuffling them.

        Ties are broken in column order, so pruning later columns does not affect the earlier ones.
        """
        columns = list(self.table.columns.items())
        selected_columns = dict(
            columns[: list(self.table.columns).index(last_column) + 1]
        )
        return Entity(
            Table(self.table.name, selected_columns), self.sources, self.priority
        )

    def versions(self, staged: DataFrame) -> DataFrame:
        """Map staged rows with a non-null key to the table's schema plus the source line ID."""
        date_cols = self.staged_columns.intersection(DATE_COLUMNS)
        parsed_df = staged.withColumns({name: export_time(name) for name in date_cols})
        select_exprs = [
            f"{self.sources.get(name, name)} AS {name}" for name in self.table.columns
        ]
        projected_df = parsed_df.selectExpr(
            *select_exprs, f"order_item_id AS {SOURCE_LINE}"
        )
        return projected_df.filter(f"{self.table.key} IS NOT NULL")

    def winners(self, versions: DataFrame) -> DataFrame:
        """Deduplicate ``versions``, keeping the highest-priority row per key."""
        return deduplicate_by_priority(versions, [self.table.key], expr(self.priority))

    def derive(self, staged: DataFrame) -> DataFrame:
        """Build the table from ``staged``, with one row per key."""
        return self.winners(self.versions(staged)).drop(SOURCE_LINE)


_CUSTOMER_DETAILS = (
    "email",
    "segment",
    "city",
    "state",
    "country",
    "street",
    "zipcode",
)

CUSTOMERS = Entity(
    Table(
        "customers",
        {
            "customer_id": "bigint",
            "first_name": "string",
            "last_name": "string",
            **dict.fromkeys(_CUSTOMER_DETAILS, "string"),
        },
    ),
    {
        "first_name": "customer_fname",
        "last_name": "customer_lname",
        **{name: f"customer_{name}" for name in _CUSTOMER_DETAILS},
    },
)
PRODUCTS = Entity(
    Table(
        "products",
        {
            "product_card_id": "bigint",
            "product_name": "string",
            "product_category_id": "int",
            "category_id": "int",
            "category_name": "string",
            "product_price": MONEY_TYPE,
            "product_status": "int",
        },
    )
)
ORDERS = Entity(
    Table(
        "orders",
        {
            "order_id": "bigint",
            "customer_id": "bigint",
            "order_status": "string",
            "order_region": "string",
            "order_state": "string",
            "order_country": "string",
            "order_city": "string",
            "market": "string",
            "order_datetime": "timestamp_ntz",
            "ship_datetime": "timestamp_ntz",
            "days_ship_scheduled": "int",
            "days_ship_real": "int",
            "late_delivery_risk": "int",
            "delivery_status": "string",
            "shipping_mode": "string",
            "order_profit": MONEY_TYPE,
            "sales_per_customer": MONEY_TYPE,
            "benefit_per_order": MONEY_TYPE,
        },
    ),
    {
        "customer_id": "order_customer_id",
        "order_datetime": "order_date",
        "ship_datetime": "shipping_date",
        "days_ship_scheduled": "days_for_shipment_scheduled",
        "days_ship_real": "days_for_shipping_real",
        "order_profit": "order_profit_per_order",
    },
    priority=_EARLIEST_LINE,
)
ORDER_ITEMS = Entity(
    Table(
        "order_items",
        {
            "order_item_id": "bigint",
            "order_id": "bigint",
            "product_card_id": "bigint",
            "order_item_quantity": "int",
            "order_item_price": MONEY_TYPE,
            "order_item_total": MONEY_TYPE,
            "order_item_discount": MONEY_TYPE,
            "order_item_discount_rate": RATE_TYPE,
            "order_item_profit_ratio": RATE_TYPE,
            "sales": MONEY_TYPE,
        },
    ),
    {
        "product_card_id": "order_item_cardprod_id",
        "order_item_price": "order_item_product_price",
    },
)
# Parent tables come before the tables that reference them.
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


def select_entity_columns(staged: DataFrame, *entities: Entity) -> DataFrame:
    """Select only the staging columns required by the given entities."""
    required_cols = set().union(*[entity.staged_columns for entity in entities])
    return staged.selectExpr(*sorted(required_cols))


@dataclass(frozen=True)
class Warehouse:
    """The four normalized supply chain tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def require_primary_keys(self) -> None:
        """Raise ``KeyViolation`` if any table has a null or duplicate primary key."""
        run_concurrently(
            self.orders.sparkSession,
            lambda table: require_primary_key(
                getattr(self, table.name), table.key, table.name
            ),
            [entity.table for entity in ENTITIES],
        )

    def orphans(self) -> dict[str, DataFrame]:
        """Return the orphan rows for each of the three foreign keys."""
        items = self.order_items
        return {
            "orders_without_customer": find_orphan_rows(
                self.orders, self.customers, "customer_id"
            ),
            "items_without_order": find_orphan_rows(items, self.orders, "order_id"),
            "items_without_product": find_orphan_rows(
                items, self.products, "product_card_id"
            ),
        }
