"""Market basket analysis: products frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tallyhouse.operators.cooccurrence import find_frequent_pairs
from tallyhouse.plans.sales.shop import Shop
from tallyhouse.sources.scratch import materialize


def compute_basket_pairs(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_orders`` orders; ``lift`` > 1 means above chance."""
    order_products = materialize(
        shop.lines().select("order_id", "product_id").distinct()
    )
    total_orders = order_products.agg(
        count_distinct("order_id").cast("double")
    ).scalar()
    pairs = find_frequent_pairs(order_products, min_orders).toDF(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b"
    )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", total_orders * col("orders_together") / lift_denominator
    )
