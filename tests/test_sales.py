"""Test the sales reports against hand-calculated results, and the sales job end to end."""

import calendar
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.operators.keys import KeyViolation
from tallyhouse.plans.sales import reports
from tallyhouse.plans.sales.job import run_sales_reports
from tallyhouse.plans.sales.shop import Shop
from tallyhouse.sources.outputs import get_latest_published_run
from tests.made_up import write_tables
from tests.support import assert_matches_sql, assert_same_rows, stored

# Synthetic data. Order totals are exactly 1000, 1000.004 and 45 in 2025, and 10 in 2024.
ROWS = {
    "shop_products": [
        (1, "Tent", "Trail", Decimal(500)),
        (2, "Peg", "Trail", Decimal("0.01")),
        (3, "Mug", "Home", Decimal(10)),
    ],
    "shop_customers": [
        (1, "Ixa", "ixa@mail.example", "X"),
        (2, "Bru", " ", "X"),
        (3, "Ne", "\t", "Y"),
    ],
    "shop_orders": [
        (1, 1, date(2025, 1, 1), "Completed"),
        (2, 1, date(2025, 3, 31), "COMPLETED"),
        (3, 2, date(2025, 12, 31), "Pending"),
        (4, 9, date(2024, 12, 31), "Completed "),
    ],
    "shop_order_items": [
        (1, 1, 1, 2, Decimal(0)),
        (2, 2, 1, 2, Decimal(0)),
        (3, 2, 2, 1, Decimal(60)),
        (4, 3, 3, 5, Decimal(10)),
        (5, 3, 3, 1, None),
        (6, 4, 3, 1, Decimal(0)),
        (7, 4, 8, 1, Decimal(0)),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), ROWS)


@pytest.fixture
def shop(spark, shop_dir):
    return Shop.read(spark, shop_dir)


def test_high_value_threshold_is_applied_before_rounding(shop):
    assert_same_rows(
        reports.high_value_orders(shop).filter("order_id < 3"),
        [(1, 1000, "Normal Order"), (2, 1000, "High Value Order")],
    )


def test_status_filter_ignores_case_but_not_whitespace(shop):
    assert reports.compute_average_order_value(shop).collect() == [(1000,)]
    assert reports.compute_average_order_value(shop, "pending").collect() == [(45,)]


def test_monthly_revenue_is_in_calendar_order(shop):
    revenue = {"January": 1000, "March": Decimal("1000.004"), "December": 45}
    assert reports.monthly_revenue(shop, fill_gaps=False).collect() == list(
        revenue.items()
    )
    months = calendar.month_name[1:]
    assert reports.monthly_revenue(shop).collect() == [
        (month, revenue.get(month, 0)) for month in months
    ]


def test_category_reports_are_sorted(shop):
    expected_shares = [("Trail", Decimal("97.80")), ("Home", Decimal("2.20"))]
    assert reports.category_share(shop).collect() == expected_shares
    assert reports.category_revenue(shop).collect() == [
        ("Home", 55, Decimal("59.9")),
        ("Trail", Decimal("2000.004"), Decimal("1999.41")),
    ]


def test_rerun_replaces_tables_and_reports(spark, awkward_data, shop_dir, tmp_path):
    output_dir = str(tmp_path)
    totals_df = run_sales_reports(spark, awkward_data, output_dir)
    assert_matches_sql(totals_df, awkward_data, load_definition("sales_control_totals"))

    run_sales_reports(
        spark, shop_dir, output_dir, year=2024, status="Pending", threshold=Decimal(20)
    )
    assert_same_rows(spark.table("shop.orders"), ROWS["shop_orders"])
    assert_same_rows(stored(spark, output_dir, "sales_category_share"), [("Home", 100)])
    order_values_df = stored(spark, output_dir, "sales_order_product_value")
    assert_same_rows(order_values_df, [(3, "Mug", "Pending", 45)])
    high_value_df = stored(spark, output_dir, "sales_high_value_orders").filter(
        "order_flag LIKE 'High%'"
    )
    assert high_value_df.count() == 3
    assert_same_rows(
        stored(spark, output_dir, "orders_without_customer"), ROWS["shop_orders"][3:]
    )
    assert_same_rows(
        stored(spark, output_dir, "items_without_product"), ROWS["shop_order_items"][6:]
    )


def test_job_reports_length_violations_and_supports_ignore_case(spark, tmp_path):
    products = [(1, "Tent", "Trail", Decimal(500)), (2, "TÉNT", "trail", Decimal(1))]
    rows_by_table = ROWS | {
        "shop_products": products,
        "shop_customers": [(7, "é" * 100, None, "x" * 63)],
    }
    data_dir = write_tables(tmp_path / "in", rows_by_table)
    output_dir = f"{tmp_path}/out"
    run_sales_reports(spark, data_dir, output_dir, "folded", ignore_case=True)
    assert_same_rows(
        stored(spark, output_dir, "overlong_text"), [("customers", 7, "country", 3)]
    )
    ranked_df = stored(spark, output_dir, "sales_product_rank")
    assert_same_rows(ranked_df.select("category", "product_name"), [("Trail", "Tent")])


def test_duplicate_key_fails_job_without_publishing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", ROWS | {"shop_products": ROWS["shop_products"] * 2}
    )
    with pytest.raises(KeyViolation, match="products.product_id"):
        run_sales_reports(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        get_latest_published_run(spark, str(tmp_path / "out"))
