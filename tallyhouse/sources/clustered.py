"""A partitioned, sorted table layout that enables partition pruning and data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, left, lit, regexp_replace, sha1

PARTITION_COLUMN = "folder"


def write_clustered(
    df: DataFrame, path: str, partition_by: str, sort_by: Sequence[str]
) -> DataFrame:
    """Write one partition per exact value of the string column ``partition_by`` and read it back.

    Rows are range-partitioned on both the partition value and ``sort_by``, so a skewed value is
    written by many tasks and each file covers a narrow range for data skipping. End ``sort_by``
    with a unique column so that rows with equal sort keys are also spread across tasks.
    """
    keyed = df.withColumn(PARTITION_COLUMN, _partition_name(col(partition_by)))
    partition_by_key_range(keyed, PARTITION_COLUMN, *sort_by).write.partitionBy(
        PARTITION_COLUMN
    ).parquet(path)
    return df.sparkSession.read.schema(keyed.schema).parquet(path)


def partition_by_key_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys`` so output files cover non-overlapping key ranges."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def partition_filter(value: str | None) -> Column:
    """Return a predicate that selects the partition for ``value`` and prunes all others."""
    return col(PARTITION_COLUMN) == _partition_name(lit(value).cast("string"))


def _partition_name(value: Column) -> Column:
    """Build a short ASCII name, as raw values may be too long for a path or differ only in case."""
    prefix = left(regexp_replace(value, "[^A-Za-z0-9]", "_"), lit(40))
    return coalesce(concat(prefix, lit("-"), sha1(value)), lit("none"))
