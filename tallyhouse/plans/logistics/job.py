"""The logistics job: clean the five tables once and publish all delivery reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.spelling import unify_spellings
from tallyhouse.plans.logistics import legs, shipments
from tallyhouse.plans.logistics.network import Network
from tallyhouse.sources.outputs import publishing


def run_logistics_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = shipments.BACKLOG_YEAR,
    ignore_case: bool = False,
) -> DataFrame:
    """Publish the cleaned tables and the delivery reports; return the KPIs per warehouse.

    With ``ignore_case``, warehouse names and countries that differ in case or accents are merged.
    """
    network = Network.read(spark, data_dir)
    if ignore_case:
        warehouses = unify_spellings(network.warehouses, "warehouse_name", "country")
        network = replace(network, warehouses=warehouses)
    with publishing(spark, output) as run:
        cleaned = {
            name: getattr(network, name) for name in ("shipments", "routes", "vehicles")
        }
        network = replace(network, **run.write_tables(cleaned))
        reports = run.write_tables(
            {
                "warehouse_kpis": legs.warehouse_kpis(network),
                "driver_scorecard": legs.driver_scorecard(network),
                "promise_kpis": shipments.promise_kpis(
                    network.shipments, network.routes
                ),
                "daily_backlog": shipments.daily_backlog(network.shipments, year),
                "cost_quantiles": shipments.cost_quantiles(network.shipments),
            }
        )
    return reports["warehouse_kpis"]
