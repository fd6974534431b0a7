"""Customer analytics: cohort retention, revenue concentration, RFM and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    lower,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.functions.dates import month_index, month_index_to_label
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.text import strip
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_null_safe, with_group_totals
from tallyhouse.operators.ranking import with_rank
from tallyhouse.plans.sales.shop import COMPLETED, Shop
from tallyhouse.sources.scratch import materialize


def compute_cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    dated_orders = shop.orders.filter(col("order_date").isNotNull())
    activity = dated_orders.select(
        "customer_id", month_index("order_date").alias("month")
    ).distinct()
    valid_activity = activity.join(shop.customers, "customer_id", "left_semi")
    # In both windows, each partition has at most one row per calendar month.
    with_cohort = valid_activity.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    active_counts = with_cohort.groupBy("cohort", "month").agg(
        count("*").alias("active_customers")
    )
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
    )
    retention_percent = percent(col("active_customers"), col("cohort_size"))
    return with_cohort_size.select(
        month_index_to_label(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_customers",
        "cohort_size",
        retention_percent.cast("decimal(5,2)").alias("retention_percent"),
    )


def compute_revenue_concentration(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Rank all customers by revenue, with cumulative revenue and share that include ties."""
    customer_revenue = shop.with_status(status).order_revenue().groupBy("customer_id")
    customer_revenue = customer_revenue.agg(F.sum("revenue").alias("revenue"))
    all_customers = shop.customers.join(customer_revenue, "customer_id", "left").select(
        "customer_id", coalesce("revenue", lit(0)).alias("revenue")
    )
    all_customers = materialize(all_customers)
    ranked = with_rank(
        all_customers, [], "revenue", "revenue_rank", running_total="cumulative_revenue"
    )
    total_revenue = all_customers.agg(F.sum("revenue").cast("double")).scalar()
    share = try_divide(col("cumulative_revenue").cast("double"), total_revenue) * 100
    return ranked.withColumn("cumulative_percent", share)


def compute_rfm_scores(shop: Shop, status: str = COMPLETED) -> DataFrame:
    """Score buyers on recency, frequency and monetary value (RFM) for campaign targeting.

    Each score is the customer's quintile among all buyers, from 1 to 5 (best); ties get the same
    score. The three measures are unpivoted and ranked together, partitioned by measure.
    """
    orders = shop.with_status(status).order_revenue().filter("order_date IS NOT NULL")
    buyers = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        count("*").alias("orders"),
        coalesce(F.sum("revenue"), lit(0)).alias("revenue"),
    )
    buyers = materialize(buyers.join(shop.customers, "customer_id", "left_semi"))
    measures = {
        "recency": unix_date("last_order"),
        "frequency": col("orders"),
        "money": col("revenue"),
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        "customer_id", list(measures), "measure", "value"
    )
    ranked = with_rank(unpivoted, ["measure"], "value", "place", descending=False)
    quintile = floor(5 * (col("place") - 1) / buyers.agg(count("*")).scalar()) + 1
    by_customer = ranked.withColumn("score", quintile.cast("int")).groupBy(
        "customer_id"
    )
    score_cols = [
        F.max(when(col("measure") == m, col("score"))).alias(m) for m in measures
    ]
    return buyers.join(by_customer.agg(*score_cols), "customer_id")


def resolve_identities(shop: Shop) -> DataFrame:
    """Map each account to a ``person_id``, with that person's account and order counts.

    Accounts are linked if they share an email, or both a name and a country. Each connected
    component is one person, identified by its smallest account ID.
    """
    order_counts = shop.orders.groupBy("customer_id").count()
    accounts = shop.customers.select("customer_id").join(
        order_counts, "customer_id", "left"
    )
    edges = _build_account_edges(shop.customers)
    resolved = materialize(
        connected_components(accounts, "customer_id", edges, "person_id")
    )
    totals = {"accounts": count("*"), "person_orders": coalesce(F.sum("count"), lit(0))}
    return with_group_totals(resolved, ["person_id"], totals).drop("count")


def _build_account_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the smallest ID sharing its match key, avoiding an all-pairs join."""
    normalized = customers.withColumns(
        {c: lower(strip(c)) for c in ("email", "customer_name")}
    )
    # Email keys have a null country and name keys require one, so the two never collide.
    match_keys = normalized.selectExpr(
        "customer_id AS a",
        "stack(2, email, NULL, nvl2(country, customer_name, NULL), country) AS (trait, country)",
    ).filter("trait != ''")
    key_stats = match_keys.groupBy("trait", "country").agg(
        F.min("a").alias("b"), count("*").alias("n")
    )
    return join_null_safe(
        match_keys, key_stats.filter("n > 1"), ["trait", "country"]
    ).select("a", "b")
