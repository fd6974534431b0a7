"""Counts and popularity leaderboards.

Averages are computed over chart rows, so a song counts once for each day and country it appears in.
Songs are identified by title, not by track ID. Every leaderboard accepts either entries or their
pre-aggregated :func:`song_totals` and returns the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.operators.joins import union_with_source_label, with_group_totals
from tallyhouse.operators.profiling import value_counts
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.tuning import sketch_merge_bucket
from tallyhouse.plans.charts.entries import NOT_AVAILABLE, explode_artists

# Defaults for the per-country and per-artist leaderboards.
COUNTRIES = ("US", "HK", "IN", "FR", "JP", "BR")
FEATURED_ARTIST = "Zorvane Quillith"

POPULARITY = "song_popularity"


def country_summary(entries: DataFrame) -> DataFrame:
    """Count entries per country, and add the total number of countries to every row."""
    country_counts = entries.groupBy("country").agg(count("*").alias("row_count"))
    # Referencing row_count keeps both subplans identical, so they share one scan and shuffle.
    return with_group_totals(
        country_counts, [], {"country_count": count_if(col("row_count") > 0)}
    )


def release_date_counts(entries: DataFrame) -> DataFrame:
    """Count entries per album release date, most frequent first; null dates count as ``N/A``."""
    date_label = coalesce(col("album_release_date").cast("string"), lit(NOT_AVAILABLE))
    return value_counts(
        entries.select(date_label.alias("album_release_date")), "album_release_date"
    )


def song_totals(entries: DataFrame) -> DataFrame:
    """Sum (``points``) and count (``rated``) non-null popularity per country, song and credit."""
    return entries.groupBy("country", "song_name", "artists").agg(
        F.sum(POPULARITY).alias("points"), count(POPULARITY).alias("rated")
    )


def unique_artists(entries: DataFrame) -> DataFrame:
    """Return the distinct credited artists."""
    return explode_artists(entries).select("artist").distinct()


def top_songs(entries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular ``song - artists`` labels across all charts."""
    labelled = entries.withColumn(
        "song_artists", concat("song_name", lit(" - "), "artists")
    )
    return (
        _mean_popularity(labelled, "song_artists")
        .orderBy(popularity_sort_order("song_artists"))
        .limit(k)
    )


def top_artists(entries: DataFrame, k: int = 10, stripped: bool = True) -> DataFrame:
    """Return the ``k`` most popular artists; a shared credit counts in full for each artist."""
    credits = explode_artists(entries, stripped)
    return (
        _mean_popularity(credits, "artist")
        .orderBy(popularity_sort_order("artist"))
        .limit(k)
    )


def top_songs_by_country(
    entries: DataFrame, countries: Sequence[str] = COUNTRIES, k: int = 10
) -> DataFrame:
    """Return the ``k`` most popular songs in each of ``countries``, with their ``position``."""
    country_entries = entries.filter(col("country").isin(*countries))
    songs = _mean_popularity(country_entries, "country", "song_name")
    return top_per_group(songs, ["country"], popularity_sort_order("song_name"), k)


def get_artist_top_songs(
    entries: DataFrame,
    artist: str = FEATURED_ARTIST,
    countries: Sequence[str] = COUNTRIES,
    k: int = 5,
) -> DataFrame:
    """Like :func:`top_songs_by_country` for one artist, matched exactly but for padding."""
    artist_name = artist.strip(WHITE_SPACE)
    candidates = entries.filter(col("artists").contains(artist_name))
    credits = explode_artists(candidates).filter(col("artist") == artist_name)
    return top_songs_by_country(credits, countries, k)


def build_leaderboards(
    entries: DataFrame,
    countries: Sequence[str] = COUNTRIES,
    artist: str = FEATURED_ARTIST,
) -> DataFrame:
    """Union the four leaderboards into one table; the overall ones use the country ``ALL``."""

    def format_per_country(df: DataFrame) -> DataFrame:
        return df.selectExpr("country", "position", "song_name AS label", POPULARITY)

    def format_overall(df: DataFrame) -> DataFrame:
        renamed = df.toDF("label", POPULARITY)
        sort_key = struct(isnull(POPULARITY), -col(POPULARITY), "label", POPULARITY)
        ranked = renamed.select(posexplode(sort_array(collect_list(sort_key))))
        return ranked.selectExpr(
            "'ALL' AS country", "pos + 1 AS position", "col.label", f"col.{POPULARITY}"
        )

    leaderboards = {
        "country_songs": format_per_country(top_songs_by_country(entries, countries)),
        "overall_songs": format_overall(top_songs(entries)),
        "overall_artists": format_overall(top_artists(entries)),
        "artist_songs": format_per_country(
            get_artist_top_songs(entries, artist, countries)
        ),
    }
    return union_with_source_label("board", leaderboards)


def estimate_frequent_artists(
    entries: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Estimate credit counts for artists with roughly ``min_share`` or more of a country's credits.

    Uses one frequent-items sketch per country, with an error below a tenth of ``min_share``, so
    the shuffle size does not grow with the number of artists.
    """
    credits = explode_artists(entries).filter("artist != ''")
    k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    partial_sketches = credits.groupBy("country", sketch_merge_bucket()).agg(
        expr(f"approx_top_k_accumulate(artist, {max_items_tracked})").alias("sketch"),
        count("*").alias("credits"),
    )
    country_estimates = partial_sketches.groupBy("country").agg(
        expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {k})").alias(
            "leaders"
        ),
        F.sum("credits").alias("country_credits"),
    )
    artist_counts = country_estimates.selectExpr(
        "country", "inline(leaders) AS (artist, credits)", "country_credits"
    )
    return artist_counts.filter(
        col("credits") >= col("country_credits") * (0.9 * min_share)
    )


def popularity_sort_order(label_col: str) -> list[Column]:
    """Return the leaderboard sort order: popularity descending with nulls last, then label."""
    return [desc_nulls_last(POPULARITY), asc(label_col)]


def _mean_popularity(df: DataFrame, *keys: str) -> DataFrame:
    mean_from_totals = try_divide(F.sum("points"), F.sum("rated"))
    mean = avg(POPULARITY) if POPULARITY in df.columns else mean_from_totals
    return df.groupBy(*keys).agg(mean.alias(POPULARITY))
