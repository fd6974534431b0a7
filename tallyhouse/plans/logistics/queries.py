"""Entry points for the logistics reports, run on a directory containing the five raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.logistics import durations, legs, network, shipments
from tallyhouse.plans.logistics.network import ROUTES, SHIPMENTS, VEHICLES, Network


def clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated shipments with parsed dates and costs and a standardized status."""
    return network.clean_shipments(SHIPMENTS.read(spark, data_dir))


def clean_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route legs with distances in kilometres."""
    return network.clean_routes(ROUTES.read(spark, data_dir))


def clean_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with misspelt types corrected."""
    return network.clean_vehicles(VEHICLES.read(spark, data_dir))


def shipment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg joined to its shipment, vehicle, warehouse and driver."""
    return legs.build_shipment_detail(Network.read(spark, data_dir))


def warehouse_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery KPIs per warehouse from the raw tables."""
    return legs.warehouse_kpis(Network.read(spark, data_dir))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by on-time rate within each country."""
    return legs.driver_scorecard(Network.read(spark, data_dir))


def promise_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly SLA KPIs per warehouse against expected delivery dates."""
    parsed_shipments = network.parse_shipments(SHIPMENTS.read(spark, data_dir))
    return shipments.promise_kpis(parsed_shipments, clean_routes(spark, data_dir))


def daily_backlog(
    spark: SparkSession, data_dir: str, year: int = shipments.BACKLOG_YEAR
) -> DataFrame:
    """Count open and overdue shipments per warehouse and day."""
    return shipments.daily_backlog(
        network.parse_shipments(SHIPMENTS.read(spark, data_dir)), year
    )


def doubtful_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipment rows that fail each data quality check, per warehouse."""
    return shipments.audit_shipment_quality(SHIPMENTS.read(spark, data_dir))


def shipping_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 shipping cost per warehouse."""
    return shipments.cost_quantiles(clean_shipments(spark, data_dir))


def predicted_durations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict durations in hours for trips on or after the cutoff, training on earlier trips."""
    return durations.train_and_predict(Network.read(spark, data_dir), output)
