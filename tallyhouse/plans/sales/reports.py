"""Standard sales reports. Reports without a ``status`` parameter include all order statuses."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_format,
    desc,
    expr,
    lit,
    make_date,
    month,
    sequence,
    when,
)

from tallyhouse.functions.dates import in_year
from tallyhouse.functions.numbers import percent, rounded_ratio
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.joins import join_null_safe, with_group_totals
from tallyhouse.operators.ranking import with_rank
from tallyhouse.operators.timeline import fill_calendar
from tallyhouse.plans.sales.shop import (
    COMPLETED,
    HIGH_VALUE_THRESHOLD,
    REPORT_YEAR,
    Shop,
)
from tallyhouse.sources.scratch import materialize


def order_product_value(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Return revenue by order and product name for orders with the given status."""
    lines = shop.with_status(status).lines()
    return lines.groupBy("order_id", "product_name", "status").agg(
        _round_to_cents(F.sum("revenue")).alias("avg_product_value")
    )


def compute_average_order_value(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Compute mean revenue per order for the given status, excluding orders with no lines."""
    orders = shop.with_status(status).order_revenue()
    return orders.agg(
        rounded_ratio(F.sum("revenue"), count("*")).alias("avg_order_value")
    )


def category_share(shop: Shop, year: int = REPORT_YEAR) -> DataFrame:
    """Compute each category's percentage of the year's revenue, in descending order."""
    lines = shop.with_orders(in_year(col("order_date"), year)).lines()
    category_totals = materialize(
        lines.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    )
    with_total = with_group_totals(category_totals, [], {"total": F.sum("revenue")})
    share = percent(col("revenue"), col("total")).alias("category_share_of_revenue")
    shares = with_total.select("category", share)
    return shares.orderBy(desc("category_share_of_revenue"), "category")


def count_orders_per_customer(shop: Shop) -> DataFrame:
    """Count orders per customer, including customers with no orders."""
    counts = shop.orders.groupBy("customer_id").count()
    return shop.customers.join(counts, "customer_id", "left").select(
        "customer_id", "customer_name", coalesce("count", lit(0)).alias("total_orders")
    )


def find_repeat_customers(shop: Shop, min_orders: int = 2) -> DataFrame:
    """Return customers with at least ``min_orders`` orders."""
    counts = shop.orders.groupBy("customer_id").agg(count("*").alias("order_count"))
    repeat_customers = counts.filter(col("order_count") >= min_orders)
    return shop.customers.select("customer_id", "customer_name").join(
        repeat_customers, "customer_id"
    )


def missing_email(shop: Shop) -> DataFrame:
    """Return customers whose email is null or blank."""
    return shop.customers.filter(is_blank(col("email"))).select(
        "customer_id", "customer_name"
    )


def high_value_orders(
    shop: Shop, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return order totals, flagging those that exceed ``threshold`` before rounding."""
    revenue = col("revenue")
    flag = when(revenue > threshold, "High Value Order").otherwise("Normal Order")
    return shop.order_revenue().select(
        "order_id",
        _round_to_cents(revenue).alias("order_total"),
        flag.alias("order_flag"),
    )


def monthly_revenue(
    shop: Shop, year: int = REPORT_YEAR, fill_gaps: bool = True
) -> DataFrame:
    """Return monthly revenue for ``year``; empty months are 0 if ``fill_gaps``, else omitted."""
    lines = shop.with_orders(in_year(col("order_date"), year)).lines()
    monthly = lines.groupBy(month("order_date").alias("month")).agg(
        coalesce(F.sum("revenue"), lit(0)).alias("total_revenue")
    )
    if fill_gaps:
        monthly = fill_calendar(monthly, [], "month", sequence(lit(1), lit(12)))
    month_name = date_format(make_date(lit(year), "month", lit(15)), "MMMM")
    return monthly.orderBy("month").select(
        month_name.alias("month_name"), "total_revenue"
    )


def rank_products(shop: Shop) -> DataFrame:
    """Rank product names by unrounded revenue within their category."""
    by_product_name = shop.product_revenue().groupBy("category", "product_name")
    totals = materialize(by_product_name.agg(F.sum("revenue").alias("total_revenue")))
    ranked = with_rank(totals, ["category"], "total_revenue", "revenue_rank")
    return ranked.withColumn("total_revenue", _round_to_cents(col("total_revenue")))


def classify_products_abc(
    shop: Shop, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC inventory classes based on the cumulative revenue of higher-ranked products.

    Class A covers the first ``a_percent`` of revenue, B the rest up to ``b_percent``, and C the
    remainder. Products without positive revenue are class D.
    """
    product_revenue = shop.product_revenue().select("product_id", "revenue")
    positive_revenue = materialize(product_revenue.filter("revenue > 0"))
    tie_totals = positive_revenue.groupBy("revenue").agg(F.sum("revenue").alias("tied"))
    ranked = with_rank(positive_revenue, [], "revenue", "place", running_total="so_far")
    preceding_revenue_x100 = (col("so_far") - col("tied")) * 100
    total = positive_revenue.agg(F.sum("revenue")).scalar()
    abc_class = when(preceding_revenue_x100 < total * a_percent, "A").when(
        preceding_revenue_x100 < total * b_percent, "B"
    )
    classified = join_null_safe(ranked, tie_totals, ["revenue"]).withColumn(
        "class", abc_class.otherwise("C")
    )
    products = shop.products.join(classified, "product_id", "left").fillna(
        {"class": "D"}
    )
    return products.select("product_id", "product_name", "category", "class")


def top_products(shop: Shop, k: int = 3) -> DataFrame:
    """Return the top ``k`` product names by revenue rounded to whole currency units."""
    rounded_revenue = F.sum("revenue").cast("decimal(38,0)").alias("total_revenue")
    totals = shop.product_revenue().groupBy("product_name").agg(rounded_revenue)
    return totals.orderBy(desc("total_revenue"), asc_nulls_last("product_name")).limit(
        k
    )


def category_revenue(shop: Shop) -> DataFrame:
    """Return revenue per category, in ascending order.

    ``revenue_as_written`` uses ``quantity * unit_price - discount / 100``. That formula is missing
    a pair of parentheses and is included to reconcile figures that were computed with it.
    """
    by_category = shop.product_revenue().groupBy("category")
    return by_category.agg(
        F.sum("revenue").alias("total_revenue"),
        expr("sum(units * unit_price - rates)")
        .cast("decimal(38,6)")
        .alias("revenue_as_written"),
    ).orderBy("total_revenue", "category")


def _round_to_cents(amount: Column) -> Column:
    return amount.cast("decimal(38,2)")
