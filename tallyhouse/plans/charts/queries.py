"""Chart report queries over a data directory holding the raw, string-typed entries table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.charts import collaborations, entries, leaderboards, sound, trends
from tallyhouse.plans.charts.entries import CHART_ENTRIES
from tallyhouse.sources.outputs import publishing


def checked_entries(
    spark: SparkSession, data_dir: str, stop_on_unreadable: bool = False
) -> DataFrame:
    """Return the cleaned entries, logging or raising on non-numeric audio measures."""
    flagged = entries.parse_entries(
        CHART_ENTRIES.read(spark, data_dir), mark_unreadable=True
    )
    entries.check_measures(flagged, stop_on_unreadable)
    return entries.filter_valid_entries(flagged)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, before and after cleaning."""
    return entries.count_missing_values(
        entries.parse_entries(CHART_ENTRIES.read(spark, data_dir))
    )


def artist_credits(
    spark: SparkSession, data_dir: str, stripped: bool = True
) -> DataFrame:
    """Return the cleaned entries, exploded to one row per credited artist."""
    return entries.explode_artists(_entries(spark, data_dir), stripped)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per chart country."""
    return leaderboards.country_summary(_entries(spark, data_dir))


def release_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per album release date."""
    return leaderboards.release_date_counts(_entries(spark, data_dir))


def unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct credited artists."""
    return leaderboards.unique_artists(_entries(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular songs across all charts."""
    return leaderboards.top_songs(_entries(spark, data_dir), k)


def top_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular artists."""
    return leaderboards.top_artists(_entries(spark, data_dir), k)


def top_unstripped_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular untrimmed credits; a guest credit keeps its leading space."""
    return leaderboards.top_artists(_entries(spark, data_dir), stripped=False)


def top_songs_by_country(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = leaderboards.COUNTRIES,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most popular songs in each of ``countries``."""
    ranked = leaderboards.top_songs_by_country(_entries(spark, data_dir), countries, k)
    return ranked.drop("position")


def artist_top_songs(
    spark: SparkSession,
    data_dir: str,
    artist: str = leaderboards.FEATURED_ARTIST,
    countries: Sequence[str] = leaderboards.COUNTRIES,
    k: int = 5,
) -> DataFrame:
    """Return one artist's ``k`` most popular songs in each of ``countries``."""
    ranked = leaderboards.get_artist_top_songs(
        _entries(spark, data_dir), artist, countries, k
    )
    return ranked.drop("position")


def frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently credited artists per country, with estimated counts."""
    return leaderboards.estimate_frequent_artists(_entries(spark, data_dir))


def song_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consecutive-day chart streaks per track and country."""
    return trends.compute_song_streaks(_entries(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a country's snapshot is missing."""
    return trends.find_snapshot_gaps(_entries(spark, data_dir))


def artist_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's daily chart presence and rolling seven-day popularity."""
    return trends.compute_artist_trend(_entries(spark, data_dir))


def country_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly chart overlap between pairs of countries."""
    return trends.compute_country_overlap(_entries(spark, data_dir))


def artist_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return collaborations.find_artist_components(_entries(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return collaborations.compute_artist_pagerank(_entries(spark, data_dir))


def song_styles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster tracks into six styles and publish the centroids to ``output``."""
    clustered = sound.assign_style_clusters(
        sound.build_track_profiles(_entries(spark, data_dir))
    )
    with publishing(spark, output) as run:
        run.write_table("style_centres", sound.style_centres(clustered))
    return clustered.select("track_id", "entries", "cluster")


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of popularity on the audio measures."""
    return sound.fit_popularity_regression(_entries(spark, data_dir))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.clean_entries(CHART_ENTRIES.read(spark, data_dir))
