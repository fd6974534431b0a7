"""Tests for the charts job and the chart analyses that have no SQL equivalent."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.definitions import load_definition
from tallyhouse.plans.charts import entries, leaderboards, queries, sound
from tallyhouse.plans.charts.entries import AUDIO_MEASURES, CHART_ENTRIES
from tallyhouse.sources.scratch import materialize
from tests import brute_force
from tests.made_up import generate_edge_case_tables, write_csv_file
from tests.support import assert_same_rows, get_sample_data_dir, query_duckdb, stored


@pytest.fixture(scope="module")
def cleaned(spark):
    return materialize(
        entries.clean_entries(CHART_ENTRIES.read(spark, get_sample_data_dir("sf0.01")))
    )


@pytest.mark.parametrize("summed_first", [False, True])
def test_leaderboards_match_hand_computed_values(spark, summed_first):
    rows = [
        ("US", "Sun", "A, B", 80),
        ("US", "Sun", "A, B", 90),
        ("US", "Sun", "A, B", None),
        ("US", "Sun", "C", 10),
        ("US", "Moon", "B", 60),
        ("US", "Fog", "C", None),
        ("DE", "Moon", "B", 30),
    ]
    df = spark.createDataFrame(
        rows, ["country", "song_name", "artists", "song_popularity"]
    )
    df = leaderboards.song_totals(df) if summed_first else df
    expected = {
        ("country_songs", "US"): [("Moon", 60.0), ("Sun", 60.0), ("Fog", None)],
        ("artist_songs", "US"): [("Sun", 85.0), ("Moon", 60.0)],
        ("overall_artists", "ALL"): [("A", 85.0), ("B", 65.0), ("C", 10.0)],
        ("overall_songs", "ALL"): [
            ("Sun - A, B", 85.0),
            ("Moon - B", 45.0),
            ("Sun - C", 10.0),
            ("Fog - C", None),
        ],
    }
    assert_same_rows(
        leaderboards.build_leaderboards(df, ["US"], " B"),
        [
            (*key, rank, *row)
            for key, board in expected.items()
            for rank, row in enumerate(board, 1)
        ],
    )


def test_invalid_measures_are_counted_or_raise(spark):
    raw_df = spark.createDataFrame(
        [("loud", "1"), ("N/A", "x"), ("?", None)], ["energy", "tempo"]
    )
    flagged_df = entries.parse_entries(raw_df, mark_unreadable=True)
    assert entries.check_measures(flagged_df) == {
        "energy_song_activity_level": 2,
        "tempo_bpm": 1,
    }
    with pytest.raises(entries.InvalidMeasuresError):
        entries.check_measures(flagged_df, stop=True)


def test_artist_influence_matches_pagerank_over_shared_titles(
    spark, awkward_data, empty_data
):
    artists = [
        name
        for (name,) in query_duckdb(awkward_data, load_definition("unique_artists"))
        if name
    ]
    directed_edges = query_duckdb(awkward_data, load_definition("artist_links"))
    edges = [(a, b, weight) for a, b, weight in directed_edges if a < b]
    expected = brute_force.page_rank(artists, edges, steps=20)
    assert_same_rows(queries.artist_influence(spark, awkward_data), expected.items())
    assert queries.artist_influence(spark, empty_data).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_style_clusters_explain_most_of_the_variance(spark, scale, tmp_path):
    styles = queries.song_styles(
        spark, get_sample_data_dir(scale), str(tmp_path)
    ).toPandas()
    styles = styles.set_index("track_id").sort_index()
    features_df = queries.checked_entries(spark, get_sample_data_dir(scale)).select(
        "track_id", *AUDIO_MEASURES
    )
    tracks = features_df.toPandas().dropna().groupby("track_id")
    assert styles.entries.to_dict() == tracks.size().to_dict()
    assert set(styles.cluster) == set(range(6))

    means = tracks.mean()
    scaled = (means - means.mean()) / means.std(ddof=0)
    residual = scaled - scaled.groupby(styles.cluster).transform("mean")
    assert (residual**2).sum().sum() <= 0.3 * (scaled**2).sum().sum()
    centroids = stored(spark, tmp_path, "style_centres").orderBy("cluster").toPandas()
    assert np.allclose(centroids[AUDIO_MEASURES], means.groupby(styles.cluster).mean())


@pytest.mark.parametrize("tempos", [[], [5], [1, 2, 3, 1e3, 1e6, 1e9]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tempos):
    rows = [(*[0.1] * 8, float(tempo)) for tempo in tempos + tempos[:1] * 200]
    profiles_df = spark.createDataFrame(
        rows, ", ".join(f"{name} double" for name in AUDIO_MEASURES)
    )
    styles = (
        sound.assign_style_clusters(profiles_df)
        .select("tempo_bpm", "cluster")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster for row in styles) == list(range(len(tempos)))


def test_regression_matches_numpy_least_squares(cleaned):
    design_df = cleaned.select(lit(1), *AUDIO_MEASURES, "song_popularity").na.drop()
    matrix = np.array(design_df.collect())
    expected = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0]
    coefficients = sound.fit_popularity_regression(cleaned).collect()
    assert [row.term for row in coefficients] == ["intercept", *AUDIO_MEASURES]
    assert [row.coefficient for row in coefficients] == pytest.approx(
        expected, rel=1e-8
    )
    assert {row.row_count for row in coefficients} == {len(matrix)}


@pytest.mark.parametrize(
    "liveness", ["0.1D", "2 * danceability - speechiness", "double(NULL)"]
)
def test_rank_deficient_regression_returns_null_coefficients(cleaned, liveness):
    coefficients_df = sound.fit_popularity_regression(
        cleaned.withColumn("liveness", expr(liveness))
    )
    assert [row.coefficient for row in coefficients_df.collect()] == [None] * 10
