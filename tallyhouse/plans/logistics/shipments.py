"""Shipment-level reports: each shipment counts once, regardless of its number of legs."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from tallyhouse.functions.dates import date_range, month_label
from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.keys import deduplicate_by_priority
from tallyhouse.operators.timeline import fill_calendar
from tallyhouse.plans.logistics.network import (
    DATE_COLUMNS,
    DELIVERED,
    UNKNOWN,
    parse_shipments,
)

BACKLOG_YEAR = 2025
STATUS_ORDER = [UNKNOWN, "Pending", "In Transit", DELIVERED]
COST_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2000

QUALITY_CHECKS = {
    "unknown status": f"status = '{UNKNOWN}'",
    "no ship date": "ship_date IS NULL",
    "delivered before dispatch": "actual_delivery < ship_date",
    "delivered without a date": f"status = '{DELIVERED}' AND actual_delivery IS NULL",
    "weight not positive": "weight <= 0",
    "negative cost": "shipping_cost < 0",
    "cost not a plain number": "cost_text IS NOT NULL AND stated_cost IS NULL",
}


def get_current_shipments(shipments: DataFrame) -> DataFrame:
    """Deduplicate parsed shipments by id, keeping the row with the most advanced status."""
    status_priority = array_position(lit(STATUS_ORDER), col("status"))
    return deduplicate_by_priority(
        shipments.filter("shipment_id IS NOT NULL"), ["shipment_id"], status_priority
    )


def promise_kpis(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute monthly KPIs per warehouse, measuring lateness against the expected delivery date."""
    distances = (
        routes.distinct().groupBy("shipment_id").agg(F.sum("distance_km").alias("km"))
    )
    joined = get_current_shipments(shipments).join(distances, "shipment_id", "left")
    is_delivered = col("status") == DELIVERED
    is_late = is_delivered & (col("actual_delivery") > col("expected_delivery"))
    return joined.groupBy(
        "warehouse_id", month_label("ship_date").alias("ship_month")
    ).agg(
        count("*").alias("shipments"),
        count_if(is_delivered).alias("delivered"),
        count_if(is_late).alias("delivered_late"),
        F.sum("shipping_cost").cast("decimal(38,2)").alias("shipping_cost"),
        F.sum("km").cast("decimal(38,5)").alias("distance_km"),
    )


def daily_backlog(shipments: DataFrame, year: int = BACKLOG_YEAR) -> DataFrame:
    """Count open and overdue shipments per warehouse for every day of ``year``.

    Each shipment emits +1 on the day it becomes open or overdue and -1 on delivery. The backlog
    is the running sum of these deltas, which avoids exploding shipments into one row per day.
    """
    year_start = datetime.date(year, 1, 1)
    year_end = datetime.date(year, 12, 31)
    valid_shipments = shipments.filter(
        "shipment_id IS NOT NULL AND warehouse_id IS NOT NULL"
    )
    min_dates = [F.min(name).alias(name) for name in DATE_COLUMNS]
    intervals = valid_shipments.groupBy("shipment_id", "warehouse_id").agg(*min_dates)
    intervals = intervals.filter("ship_date IS NOT NULL").selectExpr(
        "*",
        "greatest(ship_date, expected_delivery + 1) AS overdue_from",
        "int(coalesce(ship_date < actual_delivery, true)) AS opens",
        "int(expected_delivery IS NOT NULL AND coalesce(overdue_from < actual_delivery, true))"
        " AS slips",
    )
    deltas = intervals.selectExpr(
        "warehouse_id",
        "stack(3, ship_date, opens, 0, overdue_from, 0, slips, actual_delivery, -opens, -slips)"
        " AS (day, open, overdue)",
    ).filter("day IS NOT NULL")

    # Clamp earlier deltas to 1 January, and later ones to the day after the calendar ends.
    clamped_day = least(
        greatest("day", lit(year_start)), date_add(lit(year_end), 1)
    ).alias("day")
    daily_deltas = deltas.groupBy("warehouse_id", clamped_day).agg(
        F.sum("open").alias("open"), F.sum("overdue").alias("overdue")
    )
    running_window = Window.partitionBy("warehouse_id").orderBy("day")
    return fill_calendar(
        daily_deltas, ["warehouse_id"], "day", date_range(year_start, year_end)
    ).select(
        "warehouse_id",
        "day",
        F.sum("open").over(running_window).alias("open_shipments"),
        F.sum("overdue").over(running_window).alias("overdue_shipments"),
    )


def audit_shipment_quality(raw: DataFrame) -> DataFrame:
    """Count the raw shipment rows that fail each data quality check, per warehouse.

    Cleaning never fails: it parses a cost of ``1,240.00`` as 1 and ``$41.20`` as 0, and does not
    sanity-check dates. This shows how far each warehouse's metrics depend on such values.
    """
    with_stated_cost = raw.withColumn(
        "stated_cost", to_number("shipping_cost", "decimal(10,2)")
    )
    parsed = parse_shipments(
        with_stated_cost.withColumn("cost_text", col("shipping_cost"))
    )
    failed_checks = array(
        *[when(expr(condition), check) for check, condition in QUALITY_CHECKS.items()]
    )
    violations = parsed.select(
        "warehouse_id", explode(failed_checks).alias("doubt")
    ).filter("doubt IS NOT NULL")
    return violations.groupBy("warehouse_id", "doubt").agg(
        count("*").alias("row_count")
    )


def cost_quantiles(shipments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 shipping cost per warehouse, within a rank error of 0.05%."""
    probabilities = list(COST_QUANTILES.values())
    quantiles = percentile_approx("shipping_cost", probabilities, _QUANTILE_ACCURACY)
    summaries = shipments.groupBy("warehouse_id").agg(
        count("shipping_cost").alias("row_count"), quantiles.alias("costs")
    )
    quantile_cols = [
        col("costs")[i].alias(name) for i, name in enumerate(COST_QUANTILES)
    ]
    return summaries.filter("row_count > 0").select(
        "warehouse_id", "row_count", *quantile_cols
    )
