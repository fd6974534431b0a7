"""Join the shipment and route streams to alert on late legs of delivered shipments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.plans.logistics.network import (
    DELIVERED,
    clean_routes,
    is_late,
    parse_shipments,
)
from tallyhouse.sources.bucketed import CHANGE, Batch
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.base import StreamingJob

ALERTS = Table(
    "alerts",
    {
        "shipment_id": "bigint",
        "route_id": "bigint",
        "warehouse_id": "bigint",
        "ship_date": "date",
        "distance_km": "decimal(14,5)",
        "hours_late": "bigint",
    },
)


class LateLegAlerts(StreamingJob):
    """Emit one alert per distinct delivery and late leg, regardless of arrival order or delay.

    Pass the shipment stream to :meth:`start` first, followed by the route stream.
    """

    def prepare(self, shipments_df: DataFrame, routes_df: DataFrame) -> DataFrame:
        delivered_df = parse_shipments(shipments_df).filter(col("status") == DELIVERED)
        deliveries_df = delivered_df.select("shipment_id", "warehouse_id", "ship_date")
        hours_late = col("actual_duration").cast("bigint") - col("expected_duration")
        late_df = clean_routes(routes_df).filter(is_late())
        legs_df = late_df.select(
            "shipment_id", "route_id", "distance_km", hours_late.alias("hours_late")
        )
        return deliveries_df.distinct().join(legs_df.distinct(), "shipment_id")

    def apply(self, batch: Batch, rows: DataFrame) -> None:
        self._log(ALERTS).append(batch, rows)

    def read(self) -> DataFrame:
        return self._log(ALERTS).read().drop(CHANGE)
