"""Join and union helpers that tolerate key skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.text import identifier


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each key column.

    Adaptive query execution does not split a skewed partition if the join shares its partitioning
    with an upstream or downstream aggregate. Null-safe keys force separate shuffles for the join,
    so a hot key in ``left`` is always split, unless ``right`` is small enough to be broadcast.
    """
    key_aliases = {key: f"_group_{position}" for position, key in enumerate(keys)}
    condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def join_on_id(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Drop rows of ``df`` with a null ``key``, then join using :func:`join_null_safe`."""
    return join_null_safe(
        df.filter(f"{identifier(key)} IS NOT NULL"), lookup, [key], how
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if ``keys`` is empty.

    A window would shuffle each group to a single task. This aggregates first and joins back, so it
    scans ``df`` twice: materialize it first if it is expensive to compute.
    """
    if not keys:
        return df.withColumns(
            {name: df.agg(expr).scalar() for name, expr in aggregates.items()}
        )
    aggregated = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_null_safe(df, aggregated, keys)


def union_with_source_label(
    label_col: str, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    labeled = [
        df.select(lit(name).alias(label_col), "*") for name, df in sources.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )
