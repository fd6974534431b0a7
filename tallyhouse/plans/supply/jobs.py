"""Jobs that ingest the CSV export: a full warehouse load and incremental merges."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import union_with_source_label
from tallyhouse.operators.profiling import row_counts
from tallyhouse.plans.supply import extract, reports
from tallyhouse.plans.supply.deliveries import IncrementalWarehouse, ProductCatalogue
from tallyhouse.plans.supply.warehouse import ENTITIES, Warehouse
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.outputs import Run, publishing


def run_stage_load(
    spark: SparkSession,
    csv_path: str,
    output: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load the export, replacing the staging and quarantine tables in ``output``."""
    with publishing(spark, output) as run:
        return extract.load_csv(run, csv_path, multiline).staged


def run_warehouse_load(
    spark: SparkSession,
    csv_path: str,
    output: str | None = None,
    database: str = "supply_chain",
    multiline: bool = True,
) -> DataFrame:
    """Rebuild the database from the export and return its row counts and KPIs, one row per metric.

    Nothing is published until all tables are written and their primary keys validated. The catalog
    tables are then repointed, parent tables first; if that step is interrupted, a rerun completes
    it. Orphan rows are retained and reported. Passwords are stored only in the staging and
    quarantine tables.
    """
    with publishing(spark, output) as run:
        load_result = extract.load_csv(run, csv_path, multiline)
        tables = run.write_tables(
            {e.table.name: e.derive(load_result.staged) for e in ENTITIES}
        )
        warehouse = Warehouse(**tables)
        warehouse.require_primary_keys()
        orphans = warehouse.orphans()
        report_tables = run.write_tables(orphans | _build_kpi_reports(warehouse))
        tables_to_count = {
            "raw_rows": load_result.staged,
            "refused_rows": load_result.refused,
            **tables,
        }
        tables_to_count |= {name: report_tables[name] for name in orphans}
        counts = run.write_table("row_counts", row_counts(tables_to_count))
    _recreate_database(run, database)
    return _build_metrics(counts, report_tables)


def run_merge(
    spark: SparkSession,
    csv_path: str,
    output: str,
    delivery: str,
    multiline: bool = True,
) -> DataFrame:
    """Merge a named delivery into the warehouse tables, validate them, and summarize all orders."""
    warehouse = IncrementalWarehouse(spark, output)
    if delivery not in warehouse.deliveries():
        staged = run_stage_load(
            spark, csv_path, f"{output}/staging/{delivery}", multiline
        )
        warehouse.merge(delivery, staged)
    warehouse.validate()
    return reports.order_summary(warehouse.read())


def run_upsert(
    spark: SparkSession,
    csv_path: str,
    output: str,
    delivery: str,
    multiline: bool = True,
) -> DataFrame:
    """Upsert a named delivery into the catalogue and return each product with the action taken."""
    staged = run_stage_load(spark, csv_path, f"{output}/staging/{delivery}", multiline)
    return ProductCatalogue(spark, output).upsert(delivery, staged)


def _build_kpi_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "avg_days_to_ship": reports.compute_avg_days_to_ship(warehouse.orders),
        "on_time_split": reports.compute_on_time_split(warehouse.orders),
        "revenue_by_region": reports.compute_revenue_by_region(
            warehouse.orders, warehouse.order_items
        ),
    }


def _recreate_database(run: Run, name: str) -> None:
    database = Database.create(run.spark, name, run.output)
    database.recreate_table(extract.STAGING, run.path(extract.STAGING_FOLDER))
    database.recreate_table(extract.QUARANTINE, run.path(extract.QUARANTINE_FOLDER))
    for entity in ENTITIES:
        database.recreate_table(entity.table, run.path(entity.table.name))


def _build_metrics(counts: DataFrame, report_tables: dict[str, DataFrame]) -> DataFrame:
    def select_kpi(report_name: str, expr: str) -> DataFrame:
        return report_tables[report_name].selectExpr(
            f"CAST({expr} AS decimal(38,2)) AS value"
        )

    kpis = {
        "avg_days_to_ship": select_kpi("avg_days_to_ship", "avg_days_to_ship"),
        "on_time_orders": select_kpi(
            "on_time_split", "coalesce(sum(if(status = 'On-Time', cnt, 0)), 0)"
        ),
        "delayed_orders": select_kpi(
            "on_time_split", "coalesce(sum(if(status = 'Delayed', cnt, 0)), 0)"
        ),
        "revenue": select_kpi("revenue_by_region", "sum(revenue)"),
    }
    return counts.toDF("metric", "value").union(union_with_source_label("metric", kpis))
