"""Leg-level reports: a shipment counts once per matching route, vehicle, warehouse and driver.

A shipment with two routes therefore contributes twice to counts and costs; see ``shipments`` for
shipment-level reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, expr, when

from tallyhouse.functions.numbers import percent, rounded_ratio
from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import join_on_id
from tallyhouse.operators.ranking import with_rank
from tallyhouse.plans.logistics.network import DELIVERED, Network, is_late
from tallyhouse.sources.scratch import materialize


def build_shipment_detail(network: Network) -> DataFrame:
    """Join each leg to its shipment, vehicle, warehouse and driver, and flag late legs."""
    joined = (
        network.shipments.join(network.vehicles, "vehicle_id")
        .join(network.warehouses, "warehouse_id")
        .join(network.drivers, "driver_id")
        .join(network.routes, "shipment_id")
    )
    return joined.select(
        "shipment_id",
        "warehouse_name",
        "country",
        "driver_id",
        full_name("first_name", "last_name").alias("driver_name"),
        "vehicle_id",
        "license_plate",
        "vehicle_type",
        "status",
        "ship_date",
        "expected_delivery",
        "actual_delivery",
        "distance_km",
        "weight",
        "shipping_cost",
        "expected_duration",
        "actual_duration",
        is_late().cast("int").alias("late_flag"),
    )


def aggregate_leg_totals(network: Network) -> DataFrame:
    """Aggregate leg metrics to one row per shipment row and warehouse.

    Each table is pre-aggregated before the join, and duplicate key counts become multipliers.
    Totals match those over :func:`build_shipment_detail` without the join fan-out.
    """
    routes = network.routes.groupBy("shipment_id").agg(
        count("*").alias("routes"),
        count_if(~is_late()).alias("punctual_routes"),
        count("distance_km").alias("measured_routes"),
        F.sum("distance_km").alias("route_km"),
        F.max("expected_duration").alias("expected_duration"),
        F.max("actual_duration").alias("actual_duration"),
    )
    vehicles = network.vehicles.groupBy("vehicle_id").agg(
        count("*").alias("vehicles"), F.min("vehicle_type").alias("vehicle_type")
    )
    warehouses = network.warehouses.groupBy(
        "warehouse_id", "warehouse_name", "country"
    ).agg(count("*").alias("warehouses"))
    drivers = network.drivers.groupBy("driver_id").agg(
        count("*").alias("drivers"),
        F.min(full_name("first_name", "last_name")).alias("driver_name"),
    )
    joined = network.shipments
    for summary in (vehicles, warehouses, drivers, routes):
        joined = join_on_id(joined, summary, summary.columns[0])

    multiplier = expr("vehicles * warehouses * drivers")
    delivered_multiplier = when(col("status") == DELIVERED, multiplier).otherwise(0)
    return joined.withColumns(
        {
            "legs": multiplier * col("routes"),
            "delivered_legs": delivered_multiplier * col("routes"),
            "on_time_legs": delivered_multiplier * col("punctual_routes"),
            "measured_legs": multiplier * col("measured_routes"),
            "distance_km": multiplier * col("route_km"),
        }
    )


def warehouse_kpis(network: Network) -> DataFrame:
    """Compute volume, on-time rate, distance and cost per warehouse, highest on-time rate first."""
    total_cost = expr("sum(legs * shipping_cost)")
    avg_cost = rounded_ratio(
        total_cost, expr("sum(legs) FILTER (WHERE shipping_cost IS NOT NULL)")
    )
    avg_distance = rounded_ratio(F.sum("distance_km"), F.sum("measured_legs"))
    kpis = (
        aggregate_leg_totals(network)
        .groupBy("country", "warehouse_name")
        .agg(
            F.sum("legs").alias("total_shipments"),
            F.sum("delivered_legs").alias("delivered_shipments"),
            _on_time_percent(),
            avg_distance.cast("decimal(18,2)").alias("avg_distance_km"),
            avg_cost.cast("decimal(18,2)").alias("avg_shipping_cost"),
            total_cost.alias("total_revenue"),
        )
    )
    return kpis.orderBy(desc("on_time_percent"), "country", "warehouse_name")


def driver_scorecard(network: Network) -> DataFrame:
    """Rank drivers by on-time rate within each warehouse country."""
    driver_kpis = (
        aggregate_leg_totals(network)
        .groupBy("country", "driver_id")
        .agg(
            F.min("driver_name").alias("driver_name"),
            count_distinct("shipment_id").alias("shipments"),
            F.sum("legs").alias("legs"),
            F.sum("distance_km").alias("distance_km"),
            _on_time_percent(),
        )
    )
    return with_rank(
        materialize(driver_kpis), ["country"], "on_time_percent", "driver_rank"
    )


def _on_time_percent() -> Column:
    on_time_percent = percent(F.sum("on_time_legs"), F.sum("legs"))
    return on_time_percent.cast("decimal(5,2)").alias("on_time_percent")
