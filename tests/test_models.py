"""Tests that the models beat their baselines on held-out data without data leakage."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, when

from tallyhouse.definitions import prepend_dependency_ctes
from tallyhouse.plans.logistics import durations
from tallyhouse.plans.logistics.network import Network
from tallyhouse.plans.sales import forecast, recommendations
from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.sales.shop import Shop
from tallyhouse.plans.supply import late_delivery
from tallyhouse.plans.supply import queries as supply
from tallyhouse.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_sample_data_dir,
    settings,
    query_duckdb,
    stored,
)

SCORED_ORDERS_SQL = prepend_dependency_ctes("""
-- uses: order_table
SELECT order_id, days_ship_real > days_ship_scheduled AS delayed
FROM order_table
WHERE order_datetime >= '2025-01-01' AND delayed IS NOT NULL
""")
PREDICTED_TRIPS_SQL = prepend_dependency_ctes("""
-- uses: shipment_detail
SELECT shipment_id, expected_duration, actual_duration
FROM shipment_detail
QUALIFY count(*) OVER (PARTITION BY shipment_id) = 1
    AND ship_date >= '2025-01-01' AND expected_duration IS NOT NULL
""")
FORECAST_DAYS_SQL = prepend_dependency_ctes("""
-- uses: order_lines
SELECT category, day, (
    SELECT coalesce(sum(revenue), 0)
    FROM order_lines
    WHERE category = known.category AND order_date = day
) AS actual_revenue
FROM (
    SELECT DISTINCT category, DATE '2025-10-01' + unnest(range(31))::INT AS day
    FROM order_lines
    WHERE order_date < '2025-10-01' AND category IS NOT NULL
) AS known
""")
PURCHASES_SQL = prepend_dependency_ctes("""
-- uses: order_lines
SELECT customer_id, product_id, min(order_date) < '2025-07-01' AS early
FROM order_lines JOIN shop_customers USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
""")


@pytest.fixture(params=["awkward_data", "empty_data"])
def odd_data(request):
    return request.getfixturevalue(request.param)


def test_late_orders_are_predicted_without_leakage(spark, tmp_path):
    orders_df = supply.orders(spark, get_sample_data_dir("sf0.01"))
    scored_df = late_delivery.train_and_score(orders_df, str(tmp_path))
    scores = scored_df.toPandas()
    n_late = scores.delayed.sum()
    n_on_time = (~scores.delayed).sum()
    rank_sum = scores.late_probability.rank()[scores.delayed].sum()
    auc = (rank_sum - n_late * (n_late + 1) / 2) / n_late / n_on_time
    assert len(scores) >= 500 and auc >= 0.75
    assert abs(scores.late_probability.mean() - scores.delayed.mean()) <= 0.08
    metrics = stored(spark, tmp_path, "held_out_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc)

    perturbed_days = expr(
        "if(year(order_datetime) >= 2025, days_ship_real + 99, days_ship_real)"
    )
    rerun_df = late_delivery.train_and_score(
        orders_df.withColumn("days_ship_real", perturbed_days)
    )
    assert_same_rows(rerun_df.drop("delayed"), scored_df.drop("delayed"))


def test_every_held_out_order_gets_a_probability(spark, odd_data):
    scored_df = supply.late_delivery_scores(spark, odd_data)
    assert_matches_sql(scored_df.drop("late_probability"), odd_data, SCORED_ORDERS_SQL)
    assert all(0 <= row.late_probability <= 1 for row in scored_df.collect())


def test_duration_model_beats_planned_duration_without_leakage(spark, tmp_path):
    network = Network.read(spark, get_sample_data_dir("sf0.01"))
    predictions_df = durations.train_and_predict(network, str(tmp_path))
    trips = predictions_df.toPandas().dropna()
    model_mae = (trips.predicted_duration - trips.actual_duration).abs().mean()
    baseline_mae = (trips.expected_duration - trips.actual_duration).abs().mean()
    assert len(trips) >= 1000 and model_mae <= 0.7 * baseline_mae
    metrics_df = stored(spark, tmp_path, "held_out_error")
    assert_same_rows(metrics_df, [(len(trips), model_mae, baseline_mae)])

    is_held_out = col("shipment_id").isin(trips.shipment_id.tolist())
    masked_duration = when(~is_held_out, col("actual_duration"))
    routes_df = network.routes.withColumn("actual_duration", masked_duration)
    rerun_df = durations.train_and_predict(replace(network, routes=routes_df))
    assert_same_rows(
        rerun_df.drop("actual_duration"), predictions_df.drop("actual_duration")
    )


def test_every_held_out_single_leg_trip_gets_a_prediction(spark, odd_data):
    predictions_df = durations.train_and_predict(Network.read(spark, odd_data))
    assert_matches_sql(
        predictions_df.drop("predicted_duration"), odd_data, PREDICTED_TRIPS_SQL
    )
    assert all(
        0 <= row.predicted_duration < math.inf for row in predictions_df.collect()
    )


def test_forecast_beats_last_week_baseline_without_leakage(spark, tmp_path):
    forecasts_df = sales.revenue_forecast(
        spark, get_sample_data_dir("sf0.1"), str(tmp_path)
    )
    assert_matches_sql(
        forecasts_df.drop("forecast_revenue"),
        get_sample_data_dir("sf0.1"),
        FORECAST_DAYS_SQL,
    )
    metrics = stored(spark, tmp_path, "held_out_error").first()
    assert metrics.model_error < metrics.last_week_error

    daily_df = materialize(
        forecast.compute_daily_revenue(Shop.read(spark, get_sample_data_dir("sf0.1")))
    )
    rerun_df = forecast.forecast_revenue(
        daily_df.where(col("day") < forecast.FORECAST_START)
    )
    assert_same_rows(
        rerun_df.drop("actual_revenue"), forecasts_df.drop("actual_revenue")
    )


def test_every_known_category_gets_a_forecast(spark, odd_data):
    forecasts_df = sales.revenue_forecast(spark, odd_data)
    assert_matches_sql(
        forecasts_df.drop("forecast_revenue"), odd_data, FORECAST_DAYS_SQL
    )
    assert all(0 <= row.forecast_revenue < math.inf for row in forecasts_df.collect())


def validate_offers_and_count_hits(recommendations_df, data_dir):
    """Validate the recommendations and count, per method, the customers who later bought one."""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer, product, before_cutoff in query_duckdb(data_dir, PURCHASES_SQL):
        (train_items if before_cutoff else test_items)[customer].add(product)
    for row in recommendations_df.orderBy("position").collect():
        recs_by_customer[row.customer_id].append(row)
    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert set(recs_by_customer) <= set(train_items)
    hits = Counter(related_products=0, best_sellers=0)
    for customer, products in train_items.items():
        candidates = [product for product in best_sellers if product not in products]
        rows, recommended = recs_by_customer[customer], {
            row.product_id for row in recs_by_customer[customer]
        }
        assert [row.position for row in rows] == list(range(1, len(candidates[:5]) + 1))
        assert len(recommended) == len(rows) and recommended <= set(candidates)
        assert rows == sorted(rows, key=lambda row: -row.score)
        hits["related_products"] += bool(test_items[customer] & recommended)
        hits["best_sellers"] += bool(test_items[customer] & set(candidates[:5]))
    return hits


def test_recommendations_beat_best_sellers_without_leakage(
    spark, tmp_path, monkeypatch
):
    recommendations_df = sales.product_recommendations(
        spark, get_sample_data_dir("sf0.01"), str(tmp_path)
    )
    hits = validate_offers_and_count_hits(
        recommendations_df, get_sample_data_dir("sf0.01")
    )
    assert hits["related_products"] > hits["best_sellers"]
    metrics_df = stored(spark, tmp_path, "held_out_hit_rate")
    assert_same_rows(metrics_df.select("method", "hits"), hits.items())

    shop = Shop.read(spark, get_sample_data_dir("sf0.01"))
    train_shop = shop.with_orders(col("order_date") < recommendations.CUTOFF)
    # Results must also be independent of how large accounts are chunked and partitioned.
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            recommendations.recommend_and_evaluate(train_shop), recommendations_df
        )


def test_every_buyer_with_candidates_gets_recommendations(spark, odd_data):
    validate_offers_and_count_hits(
        sales.product_recommendations(spark, odd_data), odd_data
    )
