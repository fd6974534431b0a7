"""Schemas and cleaning for the five logistics tables. None has a reliable primary key."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallyhouse.functions.dates import ISO, to_date
from tallyhouse.functions.numbers import parse_leading_number
from tallyhouse.functions.text import canonicalize
from tallyhouse.sources.tables import Table

SHIPMENTS = Table(
    "shipments",
    {
        "shipment_id": "bigint",
        "ship_date": "string",
        "expected_delivery": "string",
        "actual_delivery": "string",
        "warehouse_id": "bigint",
        "driver_id": "bigint",
        "vehicle_id": "bigint",
        "weight": "double",
        "status": "string",
        "shipping_cost": "string",
    },
)
ROUTES = Table(
    "routes",
    {
        "route_id": "bigint",
        "shipment_id": "bigint",
        "distance": "string",
        "expected_duration": "int",
        "actual_duration": "int",
    },
)
VEHICLES = Table(
    "vehicles",
    {
        "vehicle_id": "bigint",
        "vehicle_type": "string",
        "license_plate": "string",
        "cost_per_unit": "decimal(10,2)",
    },
)
WAREHOUSES = Table(
    "warehouses",
    {"warehouse_id": "bigint", "warehouse_name": "string", "country": "string"},
)
DRIVERS = Table(
    "drivers", {"driver_id": "bigint", "first_name": "string", "last_name": "string"}
)

DELIVERED = "Delivered"
UNKNOWN = "Unknown"
DATE_COLUMNS = ("ship_date", "expected_delivery", "actual_delivery")

# Known spellings of statuses and vehicle types, and the agreed mile-to-km conversion factor.
STATUS_LABELS = {
    "delivered": DELIVERED,
    "delvered": DELIVERED,
    "pending": "Pending",
    "in transit": "In Transit",
}
VEHICLE_TYPE_FIXES = {"trcuk": "Truck", "lorrie": "Lorry", "vann": "Van"}
KM_PER_MILE = Decimal("1.609")


def parse_shipments(raw: DataFrame) -> DataFrame:
    """Parse dates and costs and standardize the status, without dropping rows."""
    return raw.withColumns(
        {
            **{name: to_date(name, [ISO]) for name in DATE_COLUMNS},
            "status": canonicalize(col("status"), STATUS_LABELS, UNKNOWN),
            "shipping_cost": parse_leading_number("shipping_cost"),
        }
    )


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Parse shipments, then deduplicate on the parsed values."""
    return parse_shipments(raw).distinct()


def distance_km(distance: Column) -> Column:
    """Parse text such as ``192.5 Miles`` to km. Values without ``miles`` are assumed to be km."""
    factor = when(distance.ilike("%miles%"), KM_PER_MILE).otherwise(Decimal(1))
    return (parse_leading_number(distance) * factor).cast("decimal(14,5)")


def clean_routes(raw: DataFrame) -> DataFrame:
    """Convert route leg distances to kilometres."""
    converted = raw.withColumn("distance", distance_km(col("distance")))
    return converted.withColumnRenamed("distance", "distance_km")


def clean_vehicles(raw: DataFrame) -> DataFrame:
    """Correct known misspellings of vehicle types."""
    vehicle_type = canonicalize(col("vehicle_type"), VEHICLE_TYPE_FIXES).alias(
        "vehicle_type"
    )
    return raw.select(vehicle_type, "vehicle_id", "license_plate", "cost_per_unit")


def is_late() -> Column:
    """Return whether a leg exceeded its expected duration; false if either duration is null."""
    return expr("coalesce(actual_duration > expected_duration, false)")


@dataclass(frozen=True)
class Network:
    """The five cleaned logistics tables."""

    shipments: DataFrame
    routes: DataFrame
    vehicles: DataFrame
    warehouses: DataFrame
    drivers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Network":
        """Read the raw tables from ``data_dir`` and clean them."""
        return cls(
            shipments=clean_shipments(SHIPMENTS.read(spark, data_dir)),
            routes=clean_routes(ROUTES.read(spark, data_dir)),
            vehicles=clean_vehicles(VEHICLES.read(spark, data_dir)),
            warehouses=WAREHOUSES.read(spark, data_dir),
            drivers=DRIVERS.read(spark, data_dir),
        )
