"""Tests for the order jobs, from CSV input to published CSV output. All orders are synthetic."""

import csv
import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from tallyhouse.plans.orders import cleaning, queries
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.sources.outputs import get_latest_published_run
from tests.made_up import generate_edge_case_tables, write_csv_file, write_tables
from tests.support import assert_same_rows, settings, stored

HEADERS = [
    "Order Id",
    "Customer Name",
    "Order Date",
    "Product Category",
    "Amount",
    "Note",
]
UNNORMALIZED_HEADERS = [f" {name.upper()}" for name in HEADERS]
ORDER = ("ord 1", " ixa o'lum 3rd", "1/2/2025", " home décor", "1.005", "web")
ORDER_TIMESTAMP = datetime.datetime(2025, 1, 2)


def read_published_csv(spark, output_dir, name):
    """Read the records of the named CSV output of the latest published run, in filename order."""
    files = sorted(
        Path(get_latest_published_run(spark, str(output_dir)).path(name)).glob("*.csv")
    )
    contents = [file.read_bytes().decode() for file in files]
    return [
        row
        for text in contents
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_cleaning_policies_differ_on_whitespace_nulls_and_duplicates(spark):
    raw_df = spark.createDataFrame(
        [ORDER, ORDER, (*ORDER[:5], "N/A")], MESSY_ORDERS.schema
    )
    strict_row = (
        "Ord_1",
        "Ixa_O'Lum_3Rd",
        ORDER_TIMESTAMP,
        "Home Décor",
        Decimal("1.01"),
        "web",
    )
    assert_same_rows(cleaning.clean_strict(raw_df), [strict_row, strict_row])
    lenient_row = (
        "ord 1",
        "_Ixa_O'Lum_3Rd",
        ORDER_TIMESTAMP,
        " Home Décor",
        Decimal("1.01"),
    )
    assert_same_rows(
        cleaning.clean_dedup(raw_df), [(*lenient_row, "web"), (*lenient_row, None)]
    )


def test_audit_quarantines_rows_with_raw_values(spark, tmp_path):
    duplicate_row = (*ORDER[:2], "2025-01-02", *ORDER[3:])
    invalid_date_row = (*ORDER[:2], "soon", *ORDER[3:])
    data_dir = write_tables(
        tmp_path / "in", {MESSY_ORDERS.name: [ORDER, duplicate_row, invalid_date_row]}
    )
    queries.cleaning_audit(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        stored(spark, tmp_path / "out", "quarantine"),
        [
            ("lenient", "duplicate", *duplicate_row),
            ("lenient", "bad_date", *invalid_date_row),
            ("strict", "bad_date", *invalid_date_row),
        ],
    )
