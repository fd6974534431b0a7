"""Incremental loads that merge new deliveries of the export into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.keys import upsert, deduplicate_by_priority
from tallyhouse.plans.supply.warehouse import (
    ENTITIES,
    PRODUCTS,
    SOURCE_LINE,
    Entity,
    Warehouse,
    select_entity_columns,
)
from tallyhouse.sources.bucketed import CHANGE, Batch, ChangeLog
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table


class IncrementalTable:
    """An incrementally loaded table that matches a full load regardless of row arrival order."""

    def __init__(self, spark: SparkSession, base_dir: str, entity: Entity) -> None:
        self.entity = entity
        self.table = ChangeLog(spark, base_dir, entity.tracked)

    def merge(self, batch: Batch, staged: DataFrame) -> None:
        """Deduplicate ``staged`` by key and append it without reading existing rows."""
        self.table.append(batch, self.entity.winners(self.entity.versions(staged)))

    def read(self) -> DataFrame:
        """Return the highest-priority version of each key across all batches."""
        return self.entity.winners(self.table.read().drop(CHANGE))

    def compact(self) -> None:
        """Drop superseded versions. Run this periodically, between batches."""
        self.table.compact(self.entity.winners)


class IncrementalWarehouse:
    """The four warehouse tables in ``base_dir``, loaded one delivery at a time."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._stores = [
            IncrementalTable(spark, base_dir, entity) for entity in ENTITIES
        ]

    def merge(self, delivery: str, staged: DataFrame) -> None:
        """Merge the named delivery into each table that has not applied it yet.

        Idempotent: each table records the delivery on commit, so a retry after a failure updates
        only the remaining tables, and further calls are no-ops.
        """
        batch = Batch(delivery)
        pending = [
            store for store in self._stores if not store.table.has_applied(batch)
        ]
        if pending:
            batch_df = materialize(
                select_entity_columns(staged, *[store.entity for store in pending])
            )
            run_concurrently(
                self._spark, lambda store: store.merge(batch, batch_df), pending
            )

    def deliveries(self) -> set[str]:
        """Return the deliveries that have been applied to all four tables."""
        return set.intersection(*[store.table.sources() for store in self._stores])

    def read(self) -> Warehouse:
        """Return the current state of the tables."""
        return Warehouse(*[store.read().drop(SOURCE_LINE) for store in self._stores])

    def compact(self) -> None:
        """Drop superseded versions from all four tables. Query results are unaffected."""
        run_concurrently(self._spark, IncrementalTable.compact, self._stores)

    def validate(self) -> dict[str, DataFrame]:
        """Validate primary keys, then publish and return the orphan rows."""
        warehouse = Warehouse(
            *run_concurrently(self._spark, materialize, vars(self.read()).values())
        )
        warehouse.require_primary_keys()
        with publishing(self._spark, f"{self._folder}/checks") as run:
            return run.write_tables(warehouse.orphans())


class ProductCatalogue:
    """A product table in which the latest delivery takes precedence, regardless of line IDs."""

    TABLE = Table("product_catalogue", {**PRODUCTS.table.columns, "delivery": "string"})

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._table = ChangeLog(spark, base_dir, self.TABLE)

    def upsert(self, delivery: str, staged: DataFrame) -> DataFrame:
        """Upsert the products of the named delivery, unless it has already been applied.

        Only those products are written. Returns all stored products with the ``action`` that this
        delivery took on them.
        """
        products = PRODUCTS.derive(staged).withColumn("delivery", lit(delivery))
        self._table.append(Batch(delivery), products)
        versions = self._table.read()
        in_delivery = col("delivery") == delivery
        incoming = self._latest(versions).filter(in_delivery).drop("delivery", CHANGE)
        return upsert(
            self._latest(versions.filter(~in_delivery)), incoming, self.TABLE.key
        )

    def read(self) -> DataFrame:
        """Return the latest version of each product."""
        return self._latest(self._table.read()).drop("delivery", CHANGE)

    def compact(self) -> None:
        """Drop superseded versions. This discards the change history of past deliveries."""
        self._table.compact(self._latest)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return deduplicate_by_priority(versions, [self.TABLE.key], col(CHANGE))
