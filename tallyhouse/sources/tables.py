"""Parquet tables with declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: its name and a mapping of column names to SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def key(self) -> str:
        """The primary key, which by convention is the first column."""
        return next(iter(self.columns))

    def path(self, data_dir: str) -> str:
        """Return the path of the table's file or directory under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` using the declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return self.conform(spark.sql("SELECT 1 AS _nothing WHERE false"))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the declared schema, filling missing ones with null."""
        input_columns = {name.lower() for name in df.columns}
        return df.selectExpr(
            *[
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            ]
        )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to a new directory and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
