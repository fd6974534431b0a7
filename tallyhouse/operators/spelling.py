"""Spelling normalization, and edit-distance corrections for rare spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lower

from tallyhouse.functions.text import (
    collate_ignore_case_and_accents,
    null_if_missing,
    strip,
)
from tallyhouse.operators.joins import join_null_safe, with_group_totals
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.similarity import close_texts


def unify_spellings(df: DataFrame, *columns: str) -> DataFrame:
    """Normalize case and accent variants to the spelling that sorts first by code point.

    Grouping the result by exact text then matches a case- and accent-insensitive collation.
    """
    for column in columns:
        spellings = df.select(column).distinct()
        collated = spellings.withColumn(
            "_folded", collate_ignore_case_and_accents(column)
        )
        canonical = with_group_totals(
            collated, ["_folded"], {"_chosen": F.min(column)}
        ).drop("_folded")
        df = join_null_safe(df, canonical, [column])
        df = df.withColumn(column, col("_chosen")).drop("_chosen")
    return df


def spelling_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per trimmed, lowercased ``spelling`` in a column, excluding missing values."""
    spelling = lower(strip(null_if_missing(column))).alias("spelling")
    counts = df.groupBy(spelling).agg(count("*").alias("row_count"))
    return counts.filter("spelling != ''")


def suggest_spelling_fixes(
    counts: DataFrame, scope: str, max_edits: int = 2, min_ratio: int = 2
) -> DataFrame:
    """Suggest each spelling's most frequent alternative within ``max_edits`` in the same ``scope``.

    A suggestion must occur at least ``min_ratio`` times as often as the original spelling.
    """
    candidates = counts.filter(col("row_count") >= min_ratio).selectExpr(
        f"{scope} AS _scope", "spelling AS suggestion", "row_count AS _support"
    )
    is_eligible = expr(
        f"spelling != suggestion AND _support >= row_count * {min_ratio}"
    )
    scopes = (scope, "_scope")
    pairs = close_texts(
        counts, "spelling", candidates, "suggestion", max_edits, is_eligible, scopes
    )
    best_matches = top_per_group(
        pairs, [scope, "spelling"], [desc("_support"), "suggestion"], 1
    )
    return best_matches.select(scope, "spelling", "row_count", "suggestion", "edits")
