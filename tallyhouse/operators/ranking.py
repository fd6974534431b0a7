"""Top-k, ranks and running totals that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    from_json,
    lit,
    rank,
    row_number,
    sort_array,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.operators.joins import join_null_safe

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 10_000
_SAMPLES_PER_RANGE = 10


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    rank_col: str,
    descending: bool = True,
    running_total: str | None = None,
) -> DataFrame:
    """Add each row's rank by ``measure`` within its group; ties share a rank and nulls sort last.

    ``running_total`` names an optional column for the cumulative sum of the measure in rank order,
    including ties. With no ``keys`` the whole table is one group. ``df`` is scanned several times,
    so materialize it if it is expensive to compute.

    The measure is range-partitioned on sampled boundaries. Rows are ranked within their range, then
    offset by the totals of the preceding ranges. Each boundary value gets its own range, whose rows
    all tie and can therefore be salted; a heavily skewed value is almost certain to be sampled.
    Sampling affects only how the work is distributed, never the result.
    """
    value, range_id = col(measure), col("_range")
    bucketed = df.withColumn(
        "_range", _find_range_index(value, _sample_range_boundaries(df, measure))
    )
    sort_order = desc_nulls_last if descending else asc_nulls_last
    amount = value if running_total else lit(0)

    preceding_window = Window.partitionBy(*keys).orderBy(sort_order(range_id))
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    range_totals = bucketed.groupBy(*keys, range_id).agg(
        count("*").alias("_rows"), F.sum(amount).alias("_sum")
    )
    offsets = range_totals.withColumns(
        {
            "_rows_ahead": coalesce(F.sum("_rows").over(preceding_window), lit(0)),
            "_sum_ahead": coalesce(F.sum("_sum").over(preceding_window), lit(0)),
        }
    )

    all_tied = range_id.isNull() | (range_id % 2 == 1)
    salt = when(all_tied, xxhash64(*df.columns)).otherwise(0)
    range_window = Window.partitionBy(*keys, range_id, salt).orderBy(sort_order(value))
    new_cols = [(col("_rows_ahead") + rank().over(range_window)).alias(rank_col)]
    if running_total:
        range_sum = when(all_tied, col("_sum")).otherwise(
            F.sum(value).over(range_window)
        )
        new_cols.append(
            (col("_sum_ahead") + coalesce(range_sum, lit(0))).alias(running_total)
        )
    return join_null_safe(bucketed, offsets, [*keys, "_range"]).select(
        *df.columns, *new_cols
    )


def _sample_range_boundaries(df: DataFrame, measure: str) -> Column:
    """Return a constant array of ascending boundaries that split the rows roughly evenly.

    The sample holds about ``_SAMPLES_PER_RANGE`` values per range, regardless of the row count.
    """
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(max(row_count // ROWS_PER_RANGE, 8 * parallelism), MAX_RANGES)
    sample = df.select(measure).sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1)), 0
    )
    sorted_values = sort_array(collect_list(measure))
    boundaries = array_distinct(
        F.filter(sorted_values, lambda _, i: i % _SAMPLES_PER_RANGE == 0)
    )
    boundaries_json = sample.agg(to_json(boundaries)).first()[0]
    return from_json(lit(boundaries_json), ArrayType(df.schema[measure].dataType))


def _find_range_index(value: Column, boundaries: Column) -> Column:
    """Binary-search the range index: 2 * (boundaries below the value), plus 1 on a boundary."""
    strides = lit([1 << bit for bit in range(MAX_RANGES.bit_length() - 1, -1, -1)])

    def search_step(offset: Column, stride: Column) -> Column:
        is_below = try_element_at(boundaries, offset + stride) < value
        return when(is_below, offset + stride).otherwise(offset)

    def to_range_index(offset: Column) -> Column:
        return 2 * offset + try_element_at(boundaries, offset + 1).eqNullSafe(
            value
        ).cast("int")

    return when(
        value.isNotNull(), aggregate(strides, lit(0), search_step, to_range_index)
    )
