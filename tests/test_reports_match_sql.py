"""Compare exact reports with their SQL definitions on sample, edge-case and empty tables."""

import pytest
from tallyhouse.definitions import prepend_dependency_ctes, load_definition
from tallyhouse.plans.charts import queries as charts
from tallyhouse.plans.logistics import queries as logistics
from tallyhouse.plans.orders import queries as orders
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.supply import queries as supply
from tallyhouse.recipes import (
    checking,
    combining,
    grouping,
    ordering,
    selecting,
    storing,
    text,
    values,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows_in_order,
    get_sample_data_dir,
    query_duckdb,
)

QUERIES_WITH_MATCHING_SQL_NAMES = [
    sales.order_product_value,
    sales.average_order_value,
    sales.category_share,
    sales.customer_order_count,
    sales.missing_email,
    sales.high_value_orders,
    sales.monthly_revenue,
    sales.trading_month_revenue,
    sales.product_rank,
    sales.product_classes,
    sales.repeat_customers,
    sales.top_products,
    sales.category_revenue,
    sales.unbracketed_category_revenue,
    sales.revenue_cube,
    sales.category_growth,
    sales.cohort_retention,
    sales.customer_concentration,
    sales.customer_identity,
    sales.rfm_scores,
    sales.basket_pairs,
    supply.avg_days_to_ship,
    supply.on_time_split,
    supply.revenue_by_region,
    supply.city_groups,
    supply.delivery_scorecard,
    supply.segment_category_revenue,
    supply.price_history,
    supply.discount_margins,
    supply.orders_by_place,
    supply.lines_by_product,
    supply.customers_by_place,
    logistics.shipment_detail,
    logistics.warehouse_kpis,
    logistics.driver_scorecard,
    logistics.promise_kpis,
    logistics.daily_backlog,
    logistics.doubtful_shipments,
    orders.cleaning_audit,
    charts.missing_values,
    charts.artist_credits,
    charts.country_summary,
    charts.release_date_counts,
    charts.unique_artists,
    charts.top_songs,
    charts.top_artists,
    charts.top_unstripped_credits,
    charts.top_songs_by_country,
    charts.artist_top_songs,
    charts.song_runs,
    charts.snapshot_gaps,
    charts.artist_trend,
    charts.country_overlap,
    charts.artist_circles,
    quality.duplicate_row_counts,
    quality.primary_key_faults,
    quality.foreign_key_faults,
    quality.extract_type_faults,
]
REPORTS = {query.__name__: query for query in QUERIES_WITH_MATCHING_SQL_NAMES} | {
    "customer_table": supply.customers,
    "product_table": supply.products,
    "order_table": supply.orders,
    "order_item_table": supply.order_items,
    "cleaned_shipments": logistics.clean_shipments,
    "cleaned_routes": logistics.clean_routes,
    "cleaned_vehicles": logistics.clean_vehicles,
    "complete_orders": orders.clean_strict,
    "distinct_orders": orders.clean_dedup,
    "cleaned_entries": charts.checked_entries,
}


def get_recipes_with_sql(*modules):
    """Return pytest parameters pairing each recipe with its module's ``<NAME>_SQL`` constant."""
    return [
        pytest.param(getattr(module, recipe_name), statement, id=recipe_name)
        for module in modules
        for constant_name, statement in vars(module).items()
        if constant_name.endswith("_SQL")
        for recipe_name in [constant_name.removesuffix("_SQL").lower()]
    ]


@pytest.mark.parametrize(
    "recipe, statement",
    get_recipes_with_sql(
        checking, combining, grouping, ordering, selecting, storing, text, values
    ),
)
def test_recipe_matches_sql(spark, awkward_data, recipe, statement):
    assert_matches_sql(
        recipe(spark, awkward_data), awkward_data, prepend_dependency_ctes(statement)
    )
    if not query_duckdb(awkward_data, prepend_dependency_ctes(statement)):
        sample_dir = get_sample_data_dir("sf0.01")
        assert query_duckdb(
            sample_dir, prepend_dependency_ctes(statement)
        ), "no rows tell this recipe from a wrong one"
        assert_matches_sql(
            recipe(spark, sample_dir), sample_dir, prepend_dependency_ctes(statement)
        )


def test_orders_newest_first_is_globally_sorted(spark, awkward_data):
    expected = query_duckdb(awkward_data, ordering.ORDERS_NEWEST_FIRST_SQL)
    assert_same_rows_in_order(
        ordering.orders_newest_first(spark, awkward_data), expected
    )
