"""Tests for the logistics reports, using a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.logistics import queries
from tallyhouse.plans.logistics.job import run_logistics_reports
from tests.made_up import write_tables
from tests.support import assert_same_rows_in_order, assert_same_rows

# Synthetic data. Shipment 1 is duplicated and has two legs; shipment 4 has an unknown vehicle.
ROWS = {
    "shipments": [
        (
            1,
            "2025-01-02",
            "2025-01-04",
            "2025-01-06",
            1,
            1,
            1,
            2.0,
            " delvered ",
            "10.50 USD",
        ),
        (
            1,
            "2025-01-02",
            "2025-01-04",
            "2025-01-06",
            1,
            1,
            1,
            2.0,
            "Delivered",
            "10.5",
        ),
        (2, "2025-01-03", "2025-01-20", None, 1, 1, 1, 1.0, "lost", "$4"),
        (3, "2025-01-03", "2025-01-05", "2025-01-04", 2, 2, 2, 1.0, "DELIVERED", "7"),
        (4, "soon", None, None, 2, 2, 9, 1.0, "pending", None),
    ],
    "routes": [
        (1, 1, "100 Miles", 5, 5),
        (2, 1, "50 mi", 5, 6),
        (3, 2, "unknown", 5, None),
        (4, 3, "20.005 km", None, 9),
    ],
    "vehicles": [(1, " TRCUK", "AA", Decimal(1)), (2, "van ", "BB", Decimal(2))],
    "warehouses": [(1, "HUB", "X"), (2, "Hüb", "X")],
    "drivers": [(1, "Ixa", None), (2, "Bru", "Ne")],
}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("network"), ROWS)


def test_cleaning_parses_units_and_deduplicates_normalized_rows(spark, network):
    assert_same_rows(
        queries.clean_shipments(spark, network).select(
            "ship_date", "status", "shipping_cost"
        ),
        [
            (date(2025, 1, 2), "Delivered", Decimal("10.5")),
            (date(2025, 1, 3), "Unknown", 0),
            (date(2025, 1, 3), "Delivered", 7),
            (None, "Pending", None),
        ],
    )
    distances_df = queries.clean_routes(spark, network).select("distance_km")
    assert_same_rows(
        distances_df, [(Decimal(km),) for km in ("160.9", "50", "0", "20.01")]
    )
    vehicle_types_df = queries.clean_vehicles(spark, network).select("vehicle_type")
    assert_same_rows(vehicle_types_df, [("Truck",), ("van ",)])


def test_leg_is_flagged_late_only_when_both_durations_are_known(spark, network):
    legs_df = queries.shipment_detail(spark, network).select(
        "shipment_id", "driver_name", "late_flag"
    )
    assert_same_rows(
        legs_df, [(1, "Ixa ", 0), (1, "Ixa ", 1), (2, "Ixa ", 0), (3, "Bru Ne", 0)]
    )


def test_warehouse_kpis_count_legs_and_sort_by_on_time_rate(spark, network):
    assert_same_rows_in_order(
        queries.warehouse_kpis(spark, network),
        [
            ("X", "Hüb", 1, 1, 100, Decimal("20.01"), 7, 7),
            ("X", "HUB", 3, 2, Decimal("33.33"), Decimal("70.30"), 7, 21),
        ],
    )


def test_daily_backlog_counts_open_and_overdue_shipments(spark, network):
    backlog_df = queries.daily_backlog(spark, network).filter(
        "warehouse_id = 1 AND day < '2025-01-07'"
    )
    counts_df = backlog_df.orderBy("day").select("open_shipments", "overdue_shipments")
    assert_same_rows_in_order(
        counts_df, [(0, 0), (1, 0), (2, 0), (2, 0), (2, 1), (1, 0)]
    )


def test_job_can_ignore_case_and_accents(spark, network, tmp_path):
    kpis_df = run_logistics_reports(spark, network, str(tmp_path), ignore_case=True)
    assert_same_rows(kpis_df, [("X", "HUB", 4, 3, 50, Decimal("57.73"), 7, 28)])
