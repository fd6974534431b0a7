"""Supply chain queries over a directory that contains the export as an all-string table.

Queries that write tables publish them to ``output``, or to scratch space if none is given. Queries
that need several normalized tables stage the export only once, as staging is the expensive step.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.keys import find_conflicting_keys, find_orphan_rows
from tallyhouse.plans.supply import late_delivery, reports
from tallyhouse.plans.supply.extract import read_staged
from tallyhouse.plans.supply.lookups import CustomerLookup, LineLookup, OrderLookup
from tallyhouse.plans.supply.warehouse import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SOURCE_LINE,
    Entity,
    Warehouse,
    select_entity_columns,
)
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize


def customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the customer table; also write the IDs with conflicting source rows."""
    staged = _materialize_staged(spark, data_dir, CUSTOMERS)
    tables = {
        "customers": CUSTOMERS.derive(staged),
        "conflicts": _find_key_conflicts(CUSTOMERS, staged),
    }
    with publishing(spark, output) as run:
        return run.write_tables(tables)["customers"]


def products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the product table, keeping the latest version of each product."""
    with publishing(spark, output) as run:
        return run.write_table(
            "products", PRODUCTS.derive(read_staged(spark, data_dir))
        )


def orders(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write and return the order headers; also write the orders with no matching customer."""
    staged = _materialize_staged(
        spark, data_dir, ORDERS, CUSTOMERS.up_to("customer_id")
    )
    with publishing(spark, output) as run:
        orders_df = run.write_table("orders", ORDERS.derive(staged))
        run.write_table(
            "orders_without_customer",
            find_orphan_rows(orders_df, staged, "customer_id"),
        )
    return orders_df


def order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the order lines; also write the conflicting IDs and orphan rows."""
    parent_entities = ORDERS.up_to("order_id"), PRODUCTS.up_to("product_card_id")
    staged = _materialize_staged(spark, data_dir, ORDER_ITEMS, *parent_entities)
    with publishing(spark, output) as run:
        items_df = run.write_table("order_items", ORDER_ITEMS.derive(staged))
        run.write_tables(
            {
                "conflicts": _find_key_conflicts(ORDER_ITEMS, staged),
                "items_without_order": find_orphan_rows(items_df, staged, "order_id"),
                "items_without_product": find_orphan_rows(
                    items_df, staged, "product_card_id"
                ),
            }
        )
    return items_df


def avg_days_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of calendar days from order to shipment."""
    return reports.compute_avg_days_to_ship(
        *_derive_entities(spark, data_dir, ORDERS.up_to("ship_datetime"))
    )


def on_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and delayed orders."""
    return reports.compute_on_time_split(
        *_derive_entities(spark, data_dir, ORDERS.up_to("days_ship_real"))
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per order region."""
    entities = ORDERS.up_to("order_region"), ORDER_ITEMS.up_to("order_item_total")
    return reports.compute_revenue_by_region(
        *_derive_entities(spark, data_dir, *entities)
    )


def city_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders by city, ignoring case and accents."""
    return reports.summarize_cities(
        *_derive_entities(spark, data_dir, ORDERS.up_to("order_city"))
    )


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly delivery performance per market and shipping mode."""
    entities = ORDERS.up_to("shipping_mode"), ORDER_ITEMS.up_to("order_item_total")
    return reports.build_delivery_scorecard(
        *_derive_entities(spark, data_dir, *entities)
    )


def segment_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per customer segment and product category."""
    entities = (
        CUSTOMERS.up_to("segment"),
        PRODUCTS.up_to("category_name"),
        ORDERS.up_to("customer_id"),
        ORDER_ITEMS.up_to("order_item_total"),
    )
    return reports.compute_segment_category_revenue(
        Warehouse(*_derive_entities(spark, data_dir, *entities))
    )


def discount_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and margin per category and discount band."""
    entities = ORDER_ITEMS.up_to("order_item_profit_ratio"), PRODUCTS.up_to(
        "category_name"
    )
    return reports.compute_discount_margins(
        *_derive_entities(spark, data_dir, *entities)
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's list prices with their validity periods."""
    return reports.build_price_history(read_staged(spark, data_dir))


def orders_by_place(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the order lookup table and summarize it by location."""
    return OrderLookup.write(
        ORDERS.derive(read_staged(spark, data_dir)), output
    ).places()


def lines_by_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the order lines for lookup by order and by product, and summarize them per product."""
    lines = materialize(ORDER_ITEMS.derive(read_staged(spark, data_dir)))
    return LineLookup.write(lines, output).products()


def customers_by_place(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the customer lookup table and summarize it by country and state."""
    customers_df = materialize(CUSTOMERS.derive(read_staged(spark, data_dir)))
    return CustomerLookup.write(customers_df, output).places()


def late_delivery_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on orders before the cutoff and predict the delay probability of the rest."""
    orders_df = ORDERS.up_to("shipping_mode").derive(read_staged(spark, data_dir))
    return late_delivery.train_and_score(orders_df, output)


def _materialize_staged(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> DataFrame:
    return materialize(select_entity_columns(read_staged(spark, data_dir), *entities))


def _derive_entities(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    is_reused = len(entities) > 1
    staged = (
        _materialize_staged(spark, data_dir, *entities)
        if is_reused
        else read_staged(spark, data_dir)
    )
    return [entity.derive(staged) for entity in entities]


def _find_key_conflicts(entity: Entity, staged: DataFrame) -> DataFrame:
    return find_conflicting_keys(
        entity.versions(staged).drop(SOURCE_LINE), entity.table.key
    )
