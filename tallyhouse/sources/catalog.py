"""Registering stored tables in the Spark catalog for SQL access."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.text import identifier, literal
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class Database:
    """A catalog database of external Parquet tables, which can be recreated without data loss."""

    spark: SparkSession
    name: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, path: str) -> "Database":
        """Create the database if it does not exist."""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} {_resolve_location(spark, path)}"
        )
        return cls(spark, name)

    def recreate_table(self, table: Table, path: str) -> None:
        """Create or replace an external table at ``path``, leaving existing data files on disk."""
        name = self._qualified(table.name)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is not an external table; dropping it would lose data"
                )
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({table.schema}) USING parquet {_resolve_location(self.spark, path)}"
        )

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table`` by column name, filling missing columns with null."""
        table.conform(df).write.insertInto(self._qualified(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` through the catalog."""
        return self.spark.table(self._qualified(table.name))

    def _qualified(self, table_name: str) -> str:
        return f"{identifier(self.name)}.{identifier(table_name)}"


def _resolve_location(spark: SparkSession, path: str) -> str:
    """Build a ``LOCATION`` clause with an absolute path.

    Unlike a DataFrame writer, the catalog resolves relative paths against the warehouse directory.
    """
    return f"LOCATION {literal(Folder(spark, path).absolute())}"
