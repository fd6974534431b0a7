"""Tests for sketch error bounds and spelling suggestions, checked against exact results."""

from collections import Counter, defaultdict

import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.functions.text import MISSING_MARKERS
from tallyhouse.plans.charts import queries as charts
from tallyhouse.plans.logistics import queries as logistics
from tallyhouse.plans.logistics.shipments import COST_QUANTILES
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.sales import queries as sales
from tests import brute_force
from tests.support import assert_same_rows, get_sample_data_dir, query_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_data, empty_data):
    return {"awkward": awkward_data, "empty": empty_data}.get(
        request.param, get_sample_data_dir("sf0.1")
    )


def test_distinct_buyers(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in query_duckdb(data_dir, load_definition("exact_distinct_buyers"))
    }
    estimates = {
        row[:2]: row.buyers for row in sales.distinct_buyers(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_column_profile(spark, data_dir):
    profile = quality.extract_profile(spark, data_dir).collect()
    value_expr = "nullif(COLUMNS(*), '')"
    non_empty_counts, max_lengths, distinct_counts = (
        query_duckdb(data_dir, f"SELECT {agg_expr} FROM supply_extract")[0]
        for agg_expr in (
            f"count({value_expr})",
            f"max(length({value_expr}))",
            f"count(DISTINCT {value_expr})",
        )
    )
    assert [(row.filled_count, row.max_length) for row in profile] == list(
        zip(non_empty_counts, max_lengths)
    )
    assert [row.distinct_values for row in profile] == pytest.approx(
        distinct_counts, rel=0.05, abs=2
    )
    assert all(
        bool(row.filled_count) <= row.distinct_values <= row.filled_count
        for row in profile
    )


def test_frequent_artists(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in query_duckdb(data_dir, load_definition("exact_artist_credits"))
    }
    estimates = {
        row[:2]: row[2:] for row in charts.frequent_artists(spark, data_dir).collect()
    }
    frequent_keys = {
        key for key, (credits, total) in exact.items() if credits >= 0.005 * total
    }
    assert frequent_keys <= set(estimates)
    for key, (estimate, reported_total) in estimates.items():
        credits, total = exact[key]
        assert reported_total == total
        assert credits >= 0.004 * total and abs(estimate - credits) <= 0.001 * total


def test_cost_quantiles(spark, data_dir):
    costs = defaultdict(list)
    shipments_sql = f"SELECT warehouse_id, shipping_cost FROM ({load_definition('cleaned_shipments')})"
    sorted_costs_sql = f"{shipments_sql} WHERE shipping_cost IS NOT NULL ORDER BY 2"
    for warehouse, cost in query_duckdb(data_dir, sorted_costs_sql):
        costs[warehouse].append(cost)
    estimates = logistics.shipping_cost_quantiles(spark, data_dir).collect()
    assert {row[0]: row.row_count for row in estimates} == {
        w: len(c) for w, c in costs.items()
    }
    for row in estimates:
        for name, quantile in COST_QUANTILES.items():
            ranks = [
                rank
                for rank, cost in enumerate(costs[row.warehouse_id], 1)
                if cost == row[name]
            ]
            rank_error = min(abs(rank - quantile * row.row_count) for rank in ranks)
            assert rank_error <= row.row_count / 1000 + 1


def test_spelling_fixes(spark, data_dir):
    expected = []
    for table, column in quality.LABEL_COLUMNS:
        rows = query_duckdb(
            data_dir, f"SELECT {column} FROM {table.name} WHERE {column} NOT NULL"
        )
        counts = Counter(
            label.strip().lower() for (label,) in rows if label not in MISSING_MARKERS
        )
        del counts[""]
        for spelling, row_count in counts.items():
            more_frequent = sorted(
                (-n, other) for other, n in counts.items() if n >= 2 * row_count
            )
            distances = [
                (other, brute_force.edit_distance(spelling, other, 2))
                for _, other in more_frequent
            ]
            best_match = [candidate for candidate in distances if candidate[1] <= 2][:1]
            expected += [
                (f"{table.name}.{column}", spelling, row_count, *fix)
                for fix in best_match
            ]
    assert_same_rows(quality.label_spelling_fixes(spark, data_dir), expected)
