"""Top-k product recommendations for each customer.

Products bought by the same customers are clustered. A product's score is the customer's affinity
for its cluster times its share of that cluster's purchases, with its share of all purchases as a
lower bound. All purchases are used, and the cost is linear in their number: there is no
product-product or customer-product cross join.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct, xxhash64

from tallyhouse.operators.joins import (
    join_null_safe,
    union_with_source_label,
    with_group_totals,
)
from tallyhouse.operators.keys import deduplicate_by_priority
from tallyhouse.operators.ranking import top_per_group, with_rank
from tallyhouse.operators.tuning import repartition_for_fanout
from tallyhouse.plans.sales.shop import Shop
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize

CUTOFF = datetime.date(2025, 7, 1)
NUM_RECOMMENDATIONS = 5
# Clustering has converged once an iteration reduces the cluster count by at most this fraction.
TOLERANCE = 0.15

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]
# Scale votes to integers so that sums are order-independent and tie-breaking is deterministic.
_VOTE_SCALE = 10**6
_RANKS_PER_ROW = 10_000


def get_first_purchases(shop: Shop) -> DataFrame:
    """Return the first ``day`` on which each known customer bought each product."""
    lines = shop.with_orders(col("order_date").isNotNull()).lines()
    first_purchases = lines.groupBy(_CUSTOMER_PRODUCT_KEYS).agg(
        F.min("order_date").alias("day")
    )
    return first_purchases.join(shop.customers, "customer_id", "left_semi")


def cluster_products(history: DataFrame) -> DataFrame:
    """Cluster products by label propagation, returning each product's ``buyers`` and ``group``.

    Each product starts in its own cluster. Customers vote for the cluster whose share of their
    purchases most exceeds its overall share, and each product moves to the cluster with the
    highest weighted vote among its buyers.
    """
    history = materialize(
        with_group_totals(history, ["customer_id"], {"purchases": count("*")})
    )
    buyer_counts = history.groupBy("product_id").agg(count("*").alias("buyers"))
    clusters = materialize(buyer_counts.withColumn("group", xxhash64("product_id")))
    num_purchases = max(history.count(), 1)
    num_clusters = clusters.count()
    while True:
        cluster_purchases = join_null_safe(history, clusters, ["product_id"])
        cluster_purchases = cluster_purchases.groupBy(
            "customer_id", "purchases", "group"
        ).count()
        cluster_sizes = clusters.groupBy("group").agg(F.sum("buyers").alias("size"))
        vote_expr = f"floor((count / purchases - size / {num_purchases}) * {_VOTE_SCALE}) AS vote"
        affinities = join_null_safe(
            cluster_purchases, cluster_sizes, ["group"]
        ).selectExpr("customer_id", vote_expr, "group")
        votes = join_null_safe(
            history,
            deduplicate_by_priority(affinities, ["customer_id"]),
            ["customer_id"],
        )
        votes = votes.groupBy("product_id", "group").agg(
            F.sum("vote").alias("votes"), count("*").alias("buyers")
        )
        top_cluster = F.max(struct("votes", "group"))["group"].alias("group")
        clusters = votes.groupBy("product_id").agg(
            F.sum("buyers").alias("buyers"), top_cluster
        )
        clusters = materialize(clusters)
        prev_num_clusters = num_clusters
        num_clusters = clusters.select("group").distinct().count()
        if num_clusters >= (1 - TOLERANCE) * prev_num_clusters:
            return clusters


def recommend_best_sellers(
    history: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``k`` most popular products that each customer in ``history`` has not bought."""
    single_cluster = lit(0).alias("group")
    products = history.groupBy("product_id", single_cluster).agg(
        count("*").alias("buyers")
    )
    purchase_counts = history.groupBy("customer_id", single_cluster).agg(
        count("*").alias("owned")
    )
    candidates = _score_candidates(
        purchase_counts.withColumn("taste", lit(1)), materialize(products), k
    )
    return _select_top_k(candidates, history, k)


def recommend(
    history: DataFrame, best_sellers: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, with ``position`` and ``score``."""
    clusters = cluster_products(history)
    cluster_purchases = join_null_safe(history, clusters, ["product_id"]).groupBy(
        "customer_id", "group"
    )
    cluster_purchases = materialize(cluster_purchases.agg(count("*").alias("owned")))
    affinities = with_group_totals(
        cluster_purchases, ["customer_id"], {"purchases": F.sum("owned")}
    )
    # Affinity is the cluster's share of the customer's purchases, shrunk toward 0 for low counts.
    affinities = affinities.withColumn(
        "taste", expr("owned / (purchases + 1) * owned / (owned + 1)")
    )
    candidates = _score_candidates(affinities, clusters, k).unionByName(
        best_sellers.drop("position")
    )
    return _select_top_k(
        candidates.groupBy(_CUSTOMER_PRODUCT_KEYS).agg(F.max("score").alias("score")),
        history,
        k,
    )


def _score_candidates(affinities: DataFrame, clusters: DataFrame, k: int) -> DataFrame:
    """Score the cluster's most popular products for each customer-cluster pair in ``affinities``.

    If a customer bought n products in a cluster, its top n + ``k`` include at least ``k``
    unpurchased ones, so pruning lower ranks does not change the result.
    """
    with_sort_key = clusters.withColumn(
        "standing", struct(-col("buyers"), "product_id")
    )
    ranked = with_rank(with_sort_key, ["group"], "standing", "rank", descending=False)
    cluster_sizes = clusters.groupBy("group").agg(F.sum("buyers").alias("size"))
    ranked = join_null_safe(ranked, cluster_sizes, ["group"])

    chunk_start_expr = f"explode(sequence(1L, owned + {k}, {_RANKS_PER_ROW})) AS start"
    rank_expr = f"explode(sequence(start, least(owned + {k}, start + {_RANKS_PER_ROW - 1}))) AS rank"
    rank_chunks = repartition_for_fanout(
        affinities.selectExpr("*", chunk_start_expr), "customer_id", "group", "start"
    )
    # Force a sort-merge join: Spark estimates size before the explode and could broadcast the ranks.
    candidates = rank_chunks.selectExpr("*", rank_expr).join(
        ranked.hint("merge"), ["group", "rank"]
    )
    return candidates.selectExpr(
        *_CUSTOMER_PRODUCT_KEYS, "taste * buyers / size AS score"
    )


def _select_top_k(candidates: DataFrame, history: DataFrame, k: int) -> DataFrame:
    unpurchased = candidates.join(history, _CUSTOMER_PRODUCT_KEYS, "left_anti")
    top_k = top_per_group(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], k
    )
    return top_k.select("customer_id", "position", "product_id", "score")


def hit_rate(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compute the share of customers present in both inputs who bought a recommended product."""
    eligible_purchases = join_null_safe(
        holdout, recommendations.select("customer_id").distinct(), ["customer_id"]
    )
    with_position = eligible_purchases.join(
        recommendations.select(*_CUSTOMER_PRODUCT_KEYS, "position"),
        _CUSTOMER_PRODUCT_KEYS,
        "left",
    )
    customer_hits = with_position.groupBy("customer_id").agg(
        (count("position") > 0).alias("hit")
    )
    return customer_hits.selectExpr(
        "count(*) AS customers", "count_if(hit) AS hits", "avg(int(hit)) AS hit_rate"
    )


def recommend_and_evaluate(
    shop: Shop, output: str | None = None, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Publish recommendations fit on data before ``cutoff`` and their hit rate vs. best sellers."""
    purchases = materialize(get_first_purchases(shop))
    history = purchases.filter(col("day") < cutoff).select(_CUSTOMER_PRODUCT_KEYS)
    holdout = purchases.filter(col("day") >= cutoff)
    best_sellers = materialize(recommend_best_sellers(history))
    with publishing(purchases.sparkSession, output) as run:
        recommendations = run.write_table("offers", recommend(history, best_sellers))
        by_method = {"related_products": recommendations, "best_sellers": best_sellers}
        hit_rates = {name: hit_rate(df, holdout) for name, df in by_method.items()}
        run.write_table(
            "held_out_hit_rate", union_with_source_label("method", hit_rates)
        )
    return recommendations
