"""Helpers for tuning partitioning and query plans. None of them changes query results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.functions.text import identifier

_MERGE_BUCKETS = 512


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to ``spark.sql.shuffle.partitions`` before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input, and would give such a step too few.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sketch_merge_bucket() -> Column:
    """Return a grouping key for a two-stage sketch merge, so no task receives every sketch."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent filters on ``columns`` from being pushed below the projection that computes them.

    Catalyst inlines a column's whole expression into a filter to push it down, so an expensive
    parse runs twice. Passing the columns through a single-row generator blocks the pushdown.
    """
    if not columns:
        return df
    other_cols = [identifier(name) for name in df.columns if name not in columns]
    barrier = expr(f"inline(array(struct({', '.join(map(identifier, columns))})))")
    return df.select(*other_cols, barrier).selectExpr(*map(identifier, df.columns))
