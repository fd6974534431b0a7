"""Entry points that run the sales reports on a directory containing the four shop tables.

Queries that write results publish them to ``output``, or to scratch space if it is not set.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.sales import (
    baskets,
    customers,
    dashboard,
    forecast,
    recommendations,
    reports,
)
from tallyhouse.plans.sales.shop import (
    COMPLETED,
    HIGH_VALUE_THRESHOLD,
    REPORT_YEAR,
    Shop,
)
from tallyhouse.sources.outputs import publishing


def order_product_value(
    spark: SparkSession, data_dir: str, status: str = COMPLETED
) -> DataFrame:
    """Return revenue by order and product name for orders with the given status."""
    return reports.order_product_value(Shop.read(spark, data_dir), status)


def average_order_value(
    spark: SparkSession, data_dir: str, status: str = COMPLETED
) -> DataFrame:
    """Return the average value of orders with the given status."""
    return reports.compute_average_order_value(Shop.read(spark, data_dir), status)


def category_share(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each category's share of the report year's revenue."""
    return reports.category_share(Shop.read(spark, data_dir), year)


def customer_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count for each customer."""
    return reports.count_orders_per_customer(Shop.read(spark, data_dir))


def missing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose email is null or blank."""
    return reports.missing_email(Shop.read(spark, data_dir))


def high_value_orders(
    spark: SparkSession, data_dir: str, threshold: Decimal = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return order totals, flagging those above ``threshold``."""
    return reports.high_value_orders(Shop.read(spark, data_dir), threshold)


def monthly_revenue(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return revenue for all twelve months of the report year."""
    return reports.monthly_revenue(Shop.read(spark, data_dir), year)


def trading_month_revenue(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly revenue for the report year, omitting months with no order lines."""
    return reports.monthly_revenue(Shop.read(spark, data_dir), year, fill_gaps=False)


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within their category."""
    return reports.rank_products(Shop.read(spark, data_dir))


def product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products from A to D by revenue contribution (ABC analysis)."""
    return reports.classify_products_abc(Shop.read(spark, data_dir))


def repeat_customers(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Return customers with at least ``min_orders`` orders."""
    return reports.find_repeat_customers(Shop.read(spark, data_dir), min_orders)


def top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` product names by revenue."""
    return reports.top_products(Shop.read(spark, data_dir), k)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue per category."""
    return reports.category_revenue(Shop.read(spark, data_dir))


def unbracketed_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category revenue using the formula missing parentheses, to reconcile old reports."""
    category_totals = category_revenue(spark, data_dir)
    return category_totals.selectExpr("category", "revenue_as_written AS total_revenue")


def revenue_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the revenue cube by month, category and country, with all subtotals."""
    with publishing(spark, output) as run:
        return run.write_table(
            "revenue_cube", dashboard.build_revenue_cube(Shop.read(spark, data_dir))
        )


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""
    return dashboard.compute_category_growth(Shop.read(spark, data_dir))


def distinct_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write buyer sketches by category and month, and estimate distinct buyers for every rollup."""
    with publishing(spark, output) as run:
        sketches = dashboard.build_buyer_sketches(Shop.read(spark, data_dir))
        return dashboard.estimate_distinct_buyers(
            run.write_table("buyer_sketches", sketches)
        )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention for cohorts defined by first order month."""
    return customers.compute_cohort_retention(Shop.read(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue from completed orders, with the cumulative share."""
    return customers.compute_revenue_concentration(Shop.read(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Shop.read(spark, data_dir))


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer accounts to person IDs."""
    return customers.resolve_identities(Shop.read(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are bought together."""
    return baskets.compute_basket_pairs(Shop.read(spark, data_dir))


def revenue_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a one-month revenue forecast and its holdout error, and return the forecast."""
    return forecast.forecast_and_evaluate(Shop.read(spark, data_dir), output)


def product_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return recommendations as of the cutoff; also write their holdout hit rate."""
    return recommendations.recommend_and_evaluate(Shop.read(spark, data_dir), output)
