"""Key-based operations: deduplication, upserts, surrogate keys and key constraint checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from tallyhouse.functions.text import identifier
from tallyhouse.operators.joins import join_null_safe, join_on_id
from tallyhouse.operators.ranking import with_rank
from tallyhouse.sources.scratch import materialize


class KeyViolation(ValueError):
    """Raised when a key column contains a null or duplicate value."""


def deduplicate_by_priority(
    df: DataFrame, keys: Sequence[str], priority: Column | None = None
) -> DataFrame:
    """Keep the row with the highest ``priority`` per key, breaking ties by the greatest values.

    Values are compared in column order with nulls lowest, so the result is independent of row order
    and partial results can be deduplicated again. Using an aggregate allows map-side combining.
    """
    value_cols = [identifier(name) for name in df.columns if name not in keys]
    priority_cols = [] if priority is None else [priority.alias("_priority")]
    candidate = struct(
        *priority_cols, expr(f"struct({', '.join(value_cols)})").alias("row")
    )
    deduplicated = df.groupBy(*keys).agg(F.max(candidate).alias("_winner"))
    return deduplicated.select(*keys, "_winner.row.*").selectExpr(
        *map(identifier, df.columns)
    )


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert new keys and overwrite existing ones, even with nulls.

    Both inputs must have unique, non-null keys. The result has the columns of ``source`` plus an
    ``action``: inserted, updated, unchanged (same values in both) or kept (absent from ``source``).
    """
    values = struct(*[name for name in source.columns if name != key])
    old, new = col("_old"), col("_new")
    joined = target.select(key, values.alias("_old")).join(
        source.select(key, values.alias("_new")), key, "full"
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        key, coalesce(new, old).alias("_row"), action.alias("action")
    )
    return merged.select(key, "_row.*", "action")


def find_new_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return distinct ``source`` rows not in ``target``, with null-safe equality on all columns."""
    return join_null_safe(source.distinct(), target, source.columns, "left_anti")


def with_consecutive_ids(
    df: DataFrame, output_col: str, order_by: str, start: int = 1
) -> DataFrame:
    """Assign consecutive ids from ``start``, ascending by the unique column ``order_by``."""
    ranked = with_rank(df, [], order_by, output_col, descending=False)
    return ranked.withColumn(output_col, col(output_col) + (start - 1))


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate ``key`` values with their total and distinct row counts."""
    versions = df.groupBy(*map(identifier, df.columns)).agg(count("*").alias("_copies"))
    counts = versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("version_count")
    )
    return counts.filter("row_count > 1 OR key_value IS NULL")


def find_rows_with_invalid_key(df: DataFrame, key: Column) -> DataFrame:
    """Return rows with a null or duplicate ``key``, detected by an initial key-only scan."""
    counts = df.groupBy(key.alias("_key")).count()
    invalid_keys = materialize(
        counts.filter("count > 1 OR _key IS NULL").select("_key")
    )
    return join_null_safe(df.withColumn("_key", key), invalid_keys, ["_key"]).drop(
        "_key"
    )


def find_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys from :func:`find_key_violations` whose rows are not all exact duplicates."""
    return (
        find_key_violations(df, key)
        .filter("version_count > 1")
        .withColumnRenamed("key_value", key)
    )


def require_primary_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise :class:`KeyViolation` unless ``key`` is non-null and unique. Reads only that column."""
    counts = df.groupBy(key).count()
    violation = counts.filter(col(key).isNull() | (col("count") > 1)).first()
    if violation:
        raise KeyViolation(
            f"{table_name}.{key} = {violation[key]} in {violation['count']} rows"
        )


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return ``child`` rows whose non-null foreign key has no match in ``parent``."""
    return join_on_id(child, parent.select(key).distinct(), key, "left_anti")
