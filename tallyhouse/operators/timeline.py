"""Time series operators: gap filling, consecutive-day streaks and validity periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
    to_date,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize


def fill_calendar(
    totals: DataFrame, keys: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Return one row per group and element of the ``periods`` array, filling gaps with 0.

    ``totals`` must have one row per group and ``period_col`` (a day or a month), so the calendar
    length bounds the data collected per group. With no ``keys`` the calendar is returned even if
    ``totals`` is empty.
    """
    measures = [name for name in totals.columns if name not in (*keys, period_col)]
    entry = struct(period_col, struct(*measures))
    series = totals.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("_series")
    )
    calendar = series.withColumn("_steps", periods).withColumn(
        period_col, explode("_steps")
    )
    period_values = try_element_at("_series", col(period_col))
    filled_cols = [
        coalesce(period_values[name], lit(0)).alias(name) for name in measures
    ]
    return calendar.select(*keys, period_col, *filled_cols)


def with_run_number(
    df: DataFrame, keys: Sequence[str], date_col: str, output_col: str
) -> DataFrame:
    """Add a streak ID shared by a group's consecutive days. Expects one row per group and day."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn(output_col, unix_date(date_col) - row_number)


def value_periods(df: DataFrame, key: str, time_col: str, value_col: str) -> DataFrame:
    """Merge consecutive equal values into SCD Type 2 periods.

    Each period has a ``version``, ``valid_from`` and ``valid_to``. Expects one non-null value per
    key and timestamp. To handle hot keys, rows are sorted within weekly partitions, which are then
    combined using one summary row per week.
    """
    weekly = df.withColumn("_week", trunc(to_date(time_col), "week"))
    week_window = Window.partitionBy(key, "_week").orderBy(time_col)
    changes = materialize(
        weekly.withColumn(
            "_same", lag(value_col).over(week_window).eqNullSafe(col(value_col))
        )
        .filter("NOT _same")
        .withColumns(
            {
                "_turn": F.row_number().over(week_window),
                "_next": lead(time_col).over(week_window),
            }
        )
    )

    week_summaries = changes.groupBy(key, "_week").agg(
        count("*").alias("_turns"),
        min_by(value_col, "_turn").alias("_opening"),
        max_by(value_col, "_turn").alias("_closing"),
        F.min(time_col).alias("_first"),
        F.min(when(col("_turn") == 2, col(time_col))).alias("_second"),
    )
    key_window = Window.partitionBy(key).orderBy("_week")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(desc("_week"))
    is_continuation = (
        lag("_closing").over(key_window).eqNullSafe(col("_opening")).cast("int")
    )
    first_start = expr("if(_carried = 1, _second, _first)")
    week_offsets = week_summaries.withColumn("_carried", is_continuation).select(
        key,
        "_week",
        "_carried",
        F.sum(expr("_turns - _carried"))
        .over(preceding_window)
        .alias("_periods_before"),
        F.min(first_start).over(following_window).alias("_start_after"),
    )

    period_starts = join_null_safe(changes, week_offsets, [key, "_week"]).filter(
        "_turn > _carried"
    )
    return period_starts.select(
        key,
        expr("int(coalesce(_periods_before, 0) + _turn - _carried)").alias("version"),
        value_col,
        col(time_col).alias("valid_from"),
        coalesce("_next", "_start_after").alias("valid_to"),
    )
