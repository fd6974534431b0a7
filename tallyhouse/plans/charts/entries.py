"""Schema, parsing and cleaning for chart entries, nominally one per country, day and track."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, explode_outer, expr, split

from tallyhouse.functions.dates import to_date
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import (
    identifier,
    null_if_missing,
    split_list,
    strip,
    to_boolean,
)
from tallyhouse.operators.cleaning import Rule, apply_rules, normalize_headers
from tallyhouse.operators.profiling import aggregate_per_column
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)

# Snapshot schema in file order: (source header, target column name, data type).
COLUMNS = (
    ("track_id", "track_id", "string"),
    ("name", "song_name", "string"),
    ("artists", "artists", "string"),
    ("daily_rank", "daily_rank_top50list", "int"),
    ("daily_movement", "daily_rank_movement", "int"),
    ("weekly_movement", "weekly_rank_movement", "int"),
    ("country", "country", "string"),
    ("snapshot_date", "snapshot_date_fromapi", "date"),
    ("popularity", "song_popularity", "int"),
    ("is_explicit", "is_explicit", "boolean"),
    ("duration_ms", "duration_milliseconds", "bigint"),
    ("album_name", "album_name", "string"),
    ("album_release_date", "album_release_date", "date"),
    ("danceability", "danceability", "double"),
    ("energy", "energy_song_activity_level", "double"),
    ("key", "song_key", "int"),
    ("loudness", "loudness_db", "double"),
    ("mode", "mode_major_minor", "int"),
    ("speechiness", "speechiness", "double"),
    ("acousticness", "acousticness", "double"),
    ("instrumentalness", "instrumentalness", "double"),
    ("liveness", "liveness", "double"),
    ("valence", "valence_positiveness", "double"),
    ("tempo", "tempo_bpm", "double"),
    ("time_signature", "time_signature", "int"),
)
CHART_ENTRIES = Table("chart_entries", {header: "string" for header, _, _ in COLUMNS})
RENAMES = {header: name for header, name, _ in COLUMNS if header != name}
AUDIO_MEASURES = [name for _, name, data_type in COLUMNS if data_type == "double"]

SNAPSHOT_DATE = "snapshot_date_fromapi"
NOT_AVAILABLE = "N/A"
INVALID_MEASURES_COLUMN = "_unreadable_measures"
_VALID_ENTRY_CONDITION = "song_name IS NOT NULL AND artists IS NOT NULL"


class InvalidMeasuresError(ValueError):
    """Raised when audio measures contain non-numeric values."""


def parse_entries(raw: DataFrame, mark_unreadable: bool = False) -> DataFrame:
    """Normalize the headers and cast the columns present; unparseable values become null.

    ``mark_unreadable`` adds the column required by :func:`check_measures`.
    """
    renamed = normalize_headers(raw, strip=True, renames=RENAMES)
    rules = {name: _get_parser(data_type) for _, name, data_type in COLUMNS}
    measures = [name for name in AUDIO_MEASURES if name in renamed.columns]
    if not mark_unreadable:
        return apply_rules(renamed, rules)
    raw_values = {f"_given_{name}": null_if_missing(name) for name in measures}
    checks = [
        f"if(_given_{m} IS NOT NULL AND {m} IS NULL, '{m}', NULL)" for m in measures
    ]
    parsed = apply_rules(renamed.withColumns(raw_values), rules)
    invalid_measures = expr(
        f"concat_ws(' ', array({', '.join(['string(NULL)', *checks])}))"
    )
    return parsed.withColumn(INVALID_MEASURES_COLUMN, invalid_measures).drop(
        *raw_values
    )


def _get_parser(data_type: str) -> Rule:
    parsers = {"string": null_if_missing, "date": to_date, "boolean": to_boolean}
    return parsers.get(data_type, partial(to_number, data_type=data_type))


def check_measures(flagged: DataFrame, stop: bool = False) -> dict[str, int]:
    """Count non-numeric values per audio measure; log any found, or raise if ``stop`` is set."""
    invalid = flagged.filter(col(INVALID_MEASURES_COLUMN) != "")
    measures = invalid.select(
        explode(split(INVALID_MEASURES_COLUMN, " ")).alias("measure")
    )
    counts = dict(measures.groupBy("measure").count().collect())
    if counts and stop:
        raise InvalidMeasuresError(f"Audio measures that are not numbers: {counts}")
    if counts:
        log.warning("Audio measures that are not numbers were read as null: %s", counts)
    return counts


def filter_valid_entries(parsed: DataFrame) -> DataFrame:
    """Keep entries with a song name and artists; a null country (global chart) becomes ``N/A``."""
    return (
        parsed.drop(INVALID_MEASURES_COLUMN)
        .filter(_VALID_ENTRY_CONDITION)
        .fillna({"country": NOT_AVAILABLE})
    )


def clean_entries(raw: DataFrame) -> DataFrame:
    """Parse raw entries and drop invalid ones, without deduplicating. Supports streaming input."""
    return filter_valid_entries(parse_entries(raw))


def explode_artists(entries: DataFrame, stripped: bool = True) -> DataFrame:
    """Explode the comma-separated credits into one row per ``artist``.

    If ``stripped`` is false, a name keeps its leading space and counts as a different artist.
    """
    credits = entries.withColumn("artist", explode_outer(split_list("artists")))
    return credits.withColumn("artist", strip("artist")) if stripped else credits


def count_missing_values(parsed: DataFrame) -> DataFrame:
    """Count nulls per column in parsed entries, before and after :func:`filter_valid_entries`."""

    def build_count_exprs(name: str) -> dict[str, str]:
        is_null = f"{identifier(name)} IS NULL"
        cleaned_count = (
            "0L"
            if name == "country"
            else f"count_if({is_null} AND {_VALID_ENTRY_CONDITION})"
        )
        return {
            "null_count": f"count_if({is_null})",
            "cleaned_null_count": cleaned_count,
        }

    return aggregate_per_column(
        parsed,
        {
            name: build_count_exprs(name)
            for name in parsed.drop(INVALID_MEASURES_COLUMN).columns
        },
    )
