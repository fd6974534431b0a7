"""Tests comparing the distributed operators with brute-force reference implementations."""

import datetime
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, rank

from tallyhouse.operators import (
    cleaning,
    cooccurrence,
    keys,
    profiling,
    ranking,
    teams,
    timeline,
)
from tallyhouse.operators.components import connected_components
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture
def generator():
    return random.Random(17)


@pytest.mark.parametrize("group_by, descending", [(["team"], True), ([], False)])
def test_rank_and_running_total_match_window_functions(
    spark, generator, group_by, descending
):
    rows = [
        (
            n,
            generator.choice(["a", "a", "b", None]),
            generator.choice([0, None, n % 7, n - 300]),
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(rows, "id int, team string, points int")
    sort_order = desc_nulls_last("points") if descending else asc_nulls_last("points")
    window = Window.partitionBy(group_by).orderBy(sort_order)
    assert_same_rows(
        ranking.with_rank(df, group_by, "points", "place", descending, "so_far"),
        df.select("*", rank().over(window), F.sum("points").over(window)),
    )


def test_consecutive_ids_follow_code_point_order(spark):
    names = [
        "",
        '"',
        "a\\",
        "É",
        "夜",
        chr(0xFF5E),
        chr(0x1F3B5),
        *[f"n{n}" for n in range(300)],
    ]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    numbered_df = keys.with_consecutive_ids(df, "id", "name", start=5)
    assert_same_rows(numbered_df, zip(sorted(names), itertools.count(5)))


def test_deduplicate_by_priority_keeps_one_intact_row_per_key(spark):
    rows = [
        (1, 9, None, "x"),
        (1, 2, "z", "z"),
        (2, None, "a", "z"),
        (2, None, "b", None),
    ]
    df = spark.createDataFrame(rows, "id int, line int, first string, second string")
    assert_same_rows(
        keys.deduplicate_by_priority(df, ["id"], col("line")), [rows[0], rows[3]]
    )


def test_upsert_overwrites_even_with_null(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c")], "id int, name string"
    )
    source_df = spark.createDataFrame(
        [(2, None), (3, None), (4, None)], target_df.schema
    )
    assert_same_rows(
        keys.upsert(target_df, source_df, "id"),
        [
            (1, "a", "kept"),
            (2, None, "unchanged"),
            (3, None, "updated"),
            (4, None, "inserted"),
        ],
    )


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_duplicate_or_null_primary_key_raises(spark, ids):
    with pytest.raises(keys.KeyViolation, match="things.id"):
        keys.require_primary_key(
            spark.createDataFrame(zip(ids), "id int"), "id", "things"
        )


def test_normalize_headers_raises_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], ["order id", " Order ID"])
    assert cleaning.normalize_headers(df, underscore=True).columns == [
        "order_id",
        "_Order_ID",
    ]
    with pytest.raises(ValueError, match="collide"):
        cleaning.normalize_headers(df, strip=True)


def test_single_nonconforming_value_widens_inferred_type(spark):
    columns = {
        "whole": ([" 1", "-2", "N/A"], "bigint", [1, -2, None]),
        "too big": (["1", "9" * 20, None], "double", [1.0, 1e20, None]),
        "a.point": (["1", "3.0", "1e2"], "double", [1.0, 3.0, 100.0]),
        "flag": (["True", " false", ""], "boolean", [True, False, None]),
        "mixed": (["1", "true", "nan"], "string", ["1", "true", None]),
        "nothing": (["", None, "NULL"], "double", [None] * 3),
    }
    raw_values, expected_types, expected_values = zip(*columns.values())
    df = spark.createDataFrame(list(zip(*raw_values)), list(columns))
    typed_df = profiling.cast_to_inferred_types(df, profiling.infer_types(df))
    assert typed_df.dtypes == list(zip(columns, expected_types))
    assert_same_rows(typed_df, zip(*expected_values))


def test_connected_components_handles_long_chains_and_hubs(spark, generator):
    shuffled_nodes = generator.sample(range(200, 300), 100)
    edges = [
        *itertools.pairwise(range(150)),
        *itertools.pairwise(shuffled_nodes),
        (7, 7),
        (1, 0),
    ]
    edges += [(399, spoke) for spoke in range(310, 399)]
    components_df = connected_components(
        spark.range(400), "id", spark.createDataFrame(edges, "a long, b long"), "root"
    )
    assert_same_rows(components_df, brute_force.components(range(400), edges).items())


@pytest.mark.parametrize(
    "links_per_task, largest_small_team", [(1000, 64), (2, 64), (1000, 3)]
)
def test_team_network_matches_all_pairs_graph(
    spark, generator, monkeypatch, links_per_task, largest_small_team
):
    monkeypatch.setattr(teams, "LINKS_PER_TASK", links_per_task)
    monkeypatch.setattr(teams, "LARGEST_SMALL_TEAM", largest_small_team)
    sizes = [0, 1, *[2, 3] * 8, 4, 6, 6, 9, 12]
    rows = [
        (n % 3, sorted(generator.sample(range(20), size)))
        for n, size in enumerate(sizes)
    ]
    rows += [rows[-1], (None, rows[-1][1]), rows[2]]
    collaborations = {
        (song, pair) for song, team in rows for pair in itertools.combinations(team, 2)
    }
    edges = [
        (*pair, weight)
        for pair, weight in Counter(pair for _, pair in collaborations).items()
    ]

    network = teams.TeamNetwork(
        spark.createDataFrame(rows, "song int, team array<long>"), ["song"]
    )
    assert_same_rows(
        network.strengths(),
        Counter(n for _, pair in collaborations for n in pair).items(),
    )
    scores_df = network.page_rank(spark.range(25).toDF("node"), steps=11)
    assert_same_rows(
        scores_df, brute_force.page_rank(range(25), edges, steps=11).items()
    )


def test_large_overlapping_teams_avoid_pair_explosion(spark):
    large_teams_df = spark.range(2).selectExpr(
        "sequence(id * 20000 + 1, id * 20000 + 50000) AS team"
    )
    strengths_df = teams.TeamNetwork(large_teams_df).strengths()
    assert_same_rows(
        strengths_df.groupBy("value").count(), [(49_999, 40_000), (69_999, 30_000)]
    )


@pytest.mark.parametrize("min_groups, block_size", [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_count_groups_of_every_size(
    spark, generator, min_groups, block_size
):
    groups = [
        generator.sample(range(40), generator.choice([1, 2, 3, 4, 9, 25]))
        for _ in range(30)
    ]
    support = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for g in groups for pair in itertools.combinations(sorted(g), 2)
    )
    memberships = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    df = spark.createDataFrame(memberships, "basket int, product int")
    assert_same_rows(
        cooccurrence.find_frequent_pairs(df, min_groups, block_size),
        [
            (a, b, n, support[a], support[b])
            for (a, b), n in pair_counts.items()
            if n >= min_groups
        ],
    )


def test_explode_item_pairs_returns_all_pairs_across_blocks(spark):
    arrays = [list(range(length)) for length in (0, 1, 4, 5, 8, 13)]
    df = spark.createDataFrame([(a, len(a)) for a in arrays], "items array<int>, n int")
    assert_same_rows(
        cooccurrence.explode_item_pairs(df, "items", block_size=4),
        [
            (len(items), *pair)
            for items in arrays
            for pair in itertools.combinations(items, 2)
        ],
    )


def test_two_large_groups_are_counted_without_pair_explosion(spark):
    items_df = spark.range(60_000)
    memberships_df = items_df.selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id"
    )
    pairs_df = cooccurrence.find_frequent_pairs(memberships_df, 3)
    assert_same_rows(
        pairs_df.groupBy(col("b") - col("a"), "together").count(), [(1, 3, 30_000)]
    )


def test_value_periods_span_week_boundaries(spark, generator):
    start = datetime.datetime(2025, 1, 1)
    readings, expected = [], []
    for product, change_probability in enumerate([0, 0.03, 0.3, 1]):
        price, period_starts = 1, []
        for hours in sorted(generator.sample(range(3000), 80)):
            price = 3 - price if generator.random() < change_probability else price
            readings.append((product, start + datetime.timedelta(hours=hours), price))
            if not period_starts or period_starts[-1][0] != price:
                period_starts.append((price, readings[-1][1]))
        period_ends = [time for _, time in period_starts[1:]] + [None]
        expected += [
            (product, n + 1, *period_starts[n], end)
            for n, end in enumerate(period_ends)
        ]
    df = spark.createDataFrame(readings, "product int, time timestamp_ntz, price int")
    assert_same_rows(timeline.value_periods(df, "product", "time", "price"), expected)
