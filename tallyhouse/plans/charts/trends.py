"""Chart trends over time by track, artist and country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    explode,
    lead,
    sort_array,
    try_divide,
    unix_date,
)

from tallyhouse.functions.dates import month_label
from tallyhouse.operators.cooccurrence import explode_item_pairs
from tallyhouse.operators.timeline import with_run_number
from tallyhouse.operators.tuning import prevent_filter_pushdown
from tallyhouse.plans.charts.entries import SNAPSHOT_DATE, explode_artists
from tallyhouse.sources.scratch import materialize


def filter_dated_entries(entries: DataFrame) -> DataFrame:
    """Rename the snapshot date to ``day`` and drop entries where it is null."""
    renamed = prevent_filter_pushdown(
        entries.withColumnRenamed(SNAPSHOT_DATE, "day"), ["day"]
    )
    return renamed.filter("day IS NOT NULL")


def compute_song_streaks(entries: DataFrame) -> DataFrame:
    """Return streaks of consecutive chart days per country and track, with each one's best rank."""
    keys = ["country", "track_id"]
    valid_entries = filter_dated_entries(entries).filter("track_id IS NOT NULL")
    daily_ranks = valid_entries.groupBy(*keys, "day").agg(
        F.min("daily_rank_top50list").alias("rank")
    )
    streaks = (
        with_run_number(daily_ranks, keys, "day", "run")
        .groupBy(*keys, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.min("rank").alias("best_rank"),
        )
    )
    return streaks.drop("run")


def find_snapshot_gaps(entries: DataFrame) -> DataFrame:
    """Find missing date ranges between a country's snapshots. A gap ends all of its streaks."""
    snapshot_days = filter_dated_entries(entries).select("country", "day").distinct()
    country_window = Window.partitionBy("country").orderBy("day")
    with_next_day = snapshot_days.withColumn("next", lead("day").over(country_window))
    return with_next_day.filter("next > day + 1").selectExpr(
        "country",
        "day + 1 AS first_day",
        "next - 1 AS last_day",
        "datediff(next, day) - 1 AS days",
    )


def compute_artist_trend(entries: DataFrame) -> DataFrame:
    """Return daily entry and country counts per artist, with 7-day rolling mean popularity."""
    artist_entries = explode_artists(filter_dated_entries(entries)).filter(
        "artist != ''"
    )
    daily_totals = artist_entries.groupBy("artist", "day").agg(
        count("*").alias("entries"),
        count_distinct("country").alias("countries"),
        F.sum("song_popularity").alias("points"),
        count("song_popularity").alias("rated"),
    )
    window_7d = (
        Window.partitionBy("artist").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    rolling_mean = try_divide(
        F.sum("points").over(window_7d), F.sum("rated").over(window_7d)
    )
    return daily_totals.select(
        "artist", "day", "entries", "countries", rolling_mean.alias("popularity_7d")
    )


def compute_country_overlap(entries: DataFrame) -> DataFrame:
    """Compute the shared track count and Jaccard similarity per month and country pair.

    Tracks are pre-aggregated by the set of countries they charted in, so pairs are generated
    once per distinct set rather than per track. Set size is bounded by the number of countries.
    """
    valid_entries = filter_dated_entries(entries).filter("track_id IS NOT NULL")
    track_countries = valid_entries.groupBy(
        month_label("day").alias("chart_month"), "track_id"
    ).agg(sort_array(collect_set("country")).alias("countries"))
    country_sets = materialize(
        track_countries.groupBy("chart_month", "countries").count()
    )
    track_counts = country_sets.withColumn("country", explode("countries")).groupBy(
        "chart_month", "country"
    )
    track_counts = track_counts.sum("count")
    pairs = explode_item_pairs(country_sets, "countries").groupBy(
        "chart_month", "a", "b"
    )
    overlap = pairs.agg(F.sum("count").alias("shared_tracks"))
    for side in ("a", "b"):
        overlap = overlap.join(
            track_counts.toDF("chart_month", side, f"size_{side}"),
            ["chart_month", side],
        )
    return overlap.selectExpr(
        "chart_month",
        "a AS country_a",
        "b AS country_b",
        "shared_tracks",
        "shared_tracks / (size_a + size_b - shared_tracks) AS similarity",
    )
