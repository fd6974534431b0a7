"""Collaboration graph of artists who are credited together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    count,
    explode,
    get,
    sort_array,
    transform,
)

from tallyhouse.functions.text import split_list, strip
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.teams import TeamNetwork
from tallyhouse.sources.scratch import materialize

PAGERANK_ITERATIONS = 20


def extract_artist_teams(entries: DataFrame, *scope: str) -> DataFrame:
    """Parse each distinct credit string per ``scope`` into a sorted, deduplicated ``team`` array.

    Songs repeat across days and countries, so the result is much smaller than the input.
    """
    artist_names = transform(split_list("artists"), strip)
    team = sort_array(array_remove(array_distinct(artist_names), ""))
    return (
        entries.select(*scope, "artists").distinct().select(*scope, team.alias("team"))
    )


def find_artist_components(entries: DataFrame) -> DataFrame:
    """Return each artist's connected component (``circle``), its size and the artist's degree."""
    teams = materialize(extract_artist_teams(entries))
    degrees = TeamNetwork(teams).strengths().toDF("artist", "collaborators")
    artists = _members(teams, "artist").join(degrees, "artist", "left").fillna(0)
    # Linking every member to the team's first artist yields the same components as all pairs.
    star_edges = teams.withColumn("a", get("team", 0)).select(
        "a", explode("team").alias("b")
    )
    components = materialize(
        connected_components(artists, "artist", star_edges, "circle")
    )
    with_sizes = with_group_totals(components, ["circle"], {"circle_size": count("*")})
    return with_sizes.select("artist", "circle", "circle_size", "collaborators")


def compute_artist_pagerank(
    entries: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each artist's PageRank, with edges weighted by the number of shared song titles."""
    teams = materialize(extract_artist_teams(entries, "song_name"))
    scores = TeamNetwork(teams, ["song_name"]).page_rank(
        _members(teams, "node"), iterations
    )
    return scores.toDF("artist", "influence")


def _members(teams: DataFrame, output_col: str) -> DataFrame:
    return teams.select(explode("team").alias(output_col)).distinct()
