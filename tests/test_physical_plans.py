"""Check that physical plans are suitable for large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.keys import find_orphan_rows
from tallyhouse.operators.ranking import with_rank
from tallyhouse.plans.charts import queries as charts
from tallyhouse.plans.logistics import queries as logistics
from tallyhouse.plans.orders import queries as orders
from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.sales import reports as sales_reports
from tallyhouse.plans.sales.shop import ORDER_ITEMS, TABLES, Shop
from tallyhouse.plans.supply import queries as supply
from tests.support import get_final_plan, get_sample_data_dir, settings

# Lower the thresholds so Spark plans small test inputs like terabyte-scale tables.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with settings(spark, LARGE_TABLE_CONFIG):
        yield spark.range(60_000).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
        )


def test_group_totals_use_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        with_group_totals(skewed, ["key"], {"rows": count("*")})
    )


def test_orphan_check_uses_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        find_orphan_rows(skewed, skewed.where("key > 5"), "key")
    )


def test_order_lines_use_skew_joins_even_when_grouped_by_join_keys(spark, skewed):
    ids_df = spark.range(60_000).selectExpr("id AS order_id", "id AS product_id")
    items_df = skewed.selectExpr(
        "key AS order_id", "key AS product_id", "hash(text) AS quantity"
    )
    shop = Shop(
        *[t.conform(items_df if t is ORDER_ITEMS else ids_df) for t in TABLES.values()]
    )
    plan = get_final_plan(
        shop.lines().groupBy("order_id", "product_id").sum("quantity")
    )
    assert plan.count("skew=true") == 2


def test_ranking_distributes_single_group_and_ties_across_partitions(skewed):
    ranked_df = with_rank(skewed, [], "key", "place")
    partition_stats = (
        ranked_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("place"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 60_000 / 4


def test_prepared_shop_reports_do_not_scan_or_join_order_lines(spark):
    shop = Shop.read(spark, get_sample_data_dir("sf0.001")).prepared()
    for report in (
        sales_reports.order_product_value,
        sales_reports.high_value_orders,
        sales_reports.monthly_revenue,
        sales_reports.top_products,
        sales_reports.category_revenue,
    ):
        plan = get_final_plan(report(shop))
        assert plan.count("FileScan") == 1 and not re.search("Join|quantity", plan)


def test_scan_pushes_down_year_filter_and_prunes_columns(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            sales.monthly_revenue(spark, get_sample_data_dir("sf0.001"))
        )
    assert (
        "GreaterThanOrEqual(order_date,2025-01-01), LessThan(order_date,2026-01-01)"
        in plan
    )
    assert "ReadSchema: struct<order_id:bigint,order_date:date>" in plan


def test_leaderboard_prunes_columns_and_limits_before_shuffle(spark):
    plan = get_final_plan(
        charts.top_songs_by_country(spark, get_sample_data_dir("sf0.001"))
    )
    assert (
        "ReadSchema: struct<name:string,artists:string,country:string,popularity:string>"
        in plan
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query, tables",
    [
        (sales.high_value_orders, 3),
        (supply.on_time_split, 1),
        (logistics.warehouse_kpis, 5),
        (logistics.daily_backlog, 1),
        (charts.country_summary, 1),
        (charts.artist_trend, 1),
        (charts.missing_values, 1),
    ],
)
def test_query_scans_each_table_once_and_runs_in_jvm(spark, query, tables):
    plan = get_final_plan(query(spark, get_sample_data_dir("sf0.001")))
    assert plan.count("FileScan") == tables
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
