"""Data profiling: null counts, duplicates, value distributions and type inference."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    octet_length,
    when,
)

from tallyhouse.functions.numbers import NUMBER_PATTERN, to_number
from tallyhouse.functions.text import (
    identifier,
    literal,
    null_if_missing,
    strip,
    to_boolean,
)
from tallyhouse.operators.joins import union_with_source_label
from tallyhouse.operators.tuning import sketch_merge_bucket

# HyperLogLog with 2^14 registers: 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14

# Cell types are bit flags, so a single bitmask records all the types found in a column.
_MISSING = 0
_WHOLE = 1
_REAL = 2
_FLAG = 4
_TEXT = 8
_BOOLEAN_PATTERN = r"^(?U:\s*+)(?i:true|false)(?U:\s*+)\z"


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Evaluate ``{column: {metric: SQL aggregate}}`` in one scan, returning a row per column."""
    struct_exprs = [
        f"struct({literal(column)} AS column_name, "
        + ", ".join(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        + ")"
        for column, aggregates in metrics.items()
    ]
    aggregated = df.selectExpr(f"array({', '.join(struct_exprs)}) AS records")
    return aggregated.selectExpr("inline(records)")


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return aggregate_per_column(
        df,
        {c: {"null_count": f"count(*) - count({identifier(c)})"} for c in df.columns},
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Return the non-empty count, max length and approximate distinct count per string column."""
    value_exprs = [
        f"if({name} = '', NULL, {name})" for name in map(identifier, df.columns)
    ]
    summary_exprs = [
        f"struct(count({expr}) AS filled, max(length({expr})) AS longest,"
        f" hll_sketch_agg({expr}, {SKETCH_PRECISION}) AS sketch) AS c{position}"
        for position, expr in enumerate(value_exprs)
    ]

    def build_metrics(summary_col: str) -> dict[str, str]:
        non_empty_count = f"coalesce(sum({summary_col}.filled), 0)"
        approx_distinct = f"hll_sketch_estimate(hll_union_agg({summary_col}.sketch))"
        return {
            "filled_count": non_empty_count,
            "max_length": f"max({summary_col}.longest)",
            "distinct_values": f"least({approx_distinct}, {non_empty_count})",
        }

    partial_aggs = df.groupBy(sketch_merge_bucket()).agg(*map(F.expr, summary_exprs))
    return aggregate_per_column(
        partial_aggs,
        {name: build_metrics(f"c{i}") for i, name in enumerate(df.columns)},
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count occurrences of each non-null value, most frequent first."""
    counts = (
        df.na.drop(subset=column).groupBy(column).agg(count("*").alias("row_count"))
    )
    return counts.orderBy(desc("row_count"), column)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_source_label("table_name", counts)


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Return one row counting total rows, redundant copies and distinct rows with duplicates."""
    counts = df.groupBy(*map(identifier, df.columns)).agg(count("*").alias("_copies"))
    return counts.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
        "count_if(_copies > 1) AS repeated_rows",
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer each string column's type as the first of bigint, double, boolean or string that fits.

    Every row is scanned, so a single unparseable value makes a column string. A column with no
    values is inferred as double. Also counts missing-value markers and numeric values.
    """
    cell = col("cell")
    is_integer = ~(cell.contains(".") | cell.contains("e") | cell.contains("E"))
    fits_bigint = (octet_length(cell) < 19) | strip(cell).try_cast("bigint").isNotNull()
    cell_type = (
        when(
            cell.rlike(NUMBER_PATTERN),
            when(is_integer & fits_bigint, _WHOLE).otherwise(_REAL),
        )
        .when(null_if_missing("cell").isNull(), _MISSING)
        .when(cell.rlike(_BOOLEAN_PATTERN), _FLAG)
        .otherwise(_TEXT)
    )
    cell_types = df.selectExpr("posexplode(array(*)) AS (position, cell)").withColumn(
        "kind", cell_type
    )
    # Add an untyped placeholder row per column so that empty input still lists every column.
    positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF("position")
    profile = (
        cell_types.unionByName(positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            coalesce(bit_or("kind"), lit(_MISSING)).alias("kinds"),
            count_if(col("kind") == _MISSING).alias("missing_count"),
            count_if(col("kind").isin(_WHOLE, _REAL)).alias("number_count"),
        )
    )
    inferred_type = (
        when(col("kinds") == _WHOLE, "bigint")
        .when(col("kinds").isin(_MISSING, _REAL, _WHOLE | _REAL), "double")
        .when(col("kinds") == _FLAG, "boolean")
        .otherwise("string")
    )
    name = get(lit(df.columns), col("position").cast("int")).alias("column_name")
    return profile.select(
        name, inferred_type.alias("inferred_type"), "missing_count", "number_count"
    )


def cast_to_inferred_types(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast string columns to the types in ``profile``, as returned by :func:`infer_types`."""
    converters = {
        "bigint": partial(to_number, data_type="bigint"),
        "double": partial(to_number, data_type="double"),
        "boolean": lambda name: to_boolean(identifier(name)),
        "string": null_if_missing,
    }
    types = profile.select("column_name", "inferred_type").collect()
    return df.withColumns(
        {name: converters[data_type](name) for name, data_type in types}
    )
