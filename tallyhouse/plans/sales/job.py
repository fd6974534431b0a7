"""The sales job: load the shop tables into a database and publish the ten standard reports."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import union_with_source_label
from tallyhouse.operators.keys import find_orphan_rows, require_primary_key
from tallyhouse.operators.spelling import unify_spellings
from tallyhouse.plans.sales import reports
from tallyhouse.plans.sales.shop import (
    COMPLETED,
    HIGH_VALUE_THRESHOLD,
    REPORT_YEAR,
    TABLES,
    MAX_TEXT_LENGTHS,
    Shop,
)
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.outputs import publishing
from tallyhouse.sources.scratch import materialize

# Column summed for each output's control total, which lets consumers verify completeness.
CONTROL_COLUMNS = {
    "products": "unit_price",
    "customers": None,
    "orders": None,
    "order_items": "quantity",
    "sales_order_product_value": "avg_product_value",
    "sales_category_share": "category_share_of_revenue",
    "sales_customer_order_count": "total_orders",
    "sales_missing_email": None,
    "sales_high_value_orders": "order_total",
    "sales_monthly_revenue": "total_revenue",
    "sales_product_rank": "total_revenue",
    "sales_repeat_customers": "order_count",
    "sales_top_products": "total_revenue",
    "sales_category_revenue": "total_revenue",
}


def run_sales_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "shop",
    year: int = REPORT_YEAR,
    status: str = COMPLETED,
    threshold: Decimal = HIGH_VALUE_THRESHOLD,
    ignore_case: bool = False,
) -> DataFrame:
    """Write the four tables and the reports, and return their row counts and control totals.

    A primary key violation fails the run before anything is published. Orphan rows and rows that
    exceed a text length limit stay in their tables and are also reported in separate outputs.
    With ``ignore_case``, reports merge product names and categories that differ in case or accents.
    """
    with publishing(spark, output) as run:
        tables = run.write_tables(
            {name: t.read(spark, data_dir) for name, t in TABLES.items()}
        )
        run_concurrently(
            spark, lambda n: require_primary_key(tables[n], TABLES[n].key, n), TABLES
        )
        shop = Shop(**tables)
        violations = _find_orphan_rows(shop) | {
            "overlong_text": _check_text_lengths(tables)
        }
        if ignore_case:
            normalized_products = unify_spellings(
                shop.products, "product_name", "category"
            )
            shop = replace(shop, products=materialize(normalized_products))
        report_tables = run.write_tables(
            _build_reports(shop.prepared(), year, status, threshold) | violations
        )

    catalog = Database.create(spark, database, run.output)
    for name, table in TABLES.items():
        catalog.recreate_table(replace(table, name=name), run.path(name))
    return _compute_control_totals(tables | report_tables)


def _build_reports(
    shop: Shop, year: int, status: str, threshold: Decimal
) -> dict[str, DataFrame]:
    return {
        "sales_order_product_value": reports.order_product_value(shop, status),
        "sales_category_share": reports.category_share(shop, year),
        "sales_customer_order_count": reports.count_orders_per_customer(shop),
        "sales_missing_email": reports.missing_email(shop),
        "sales_high_value_orders": reports.high_value_orders(shop, threshold),
        "sales_monthly_revenue": reports.monthly_revenue(shop, year),
        "sales_product_rank": reports.rank_products(shop),
        "sales_repeat_customers": reports.find_repeat_customers(shop),
        "sales_top_products": reports.top_products(shop),
        "sales_category_revenue": reports.category_revenue(shop),
    }


def _find_orphan_rows(shop: Shop) -> dict[str, DataFrame]:
    return {
        "orders_without_customer": find_orphan_rows(
            shop.orders, shop.customers, "customer_id"
        ),
        "items_without_order": find_orphan_rows(
            shop.order_items, shop.orders, "order_id"
        ),
        "items_without_product": find_orphan_rows(
            shop.order_items, shop.products, "product_id"
        ),
    }


def _check_text_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    def find_violations(name: str, limits: dict[str, int]) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', length({column}) - {n}" for column, n in limits.items()
        )
        stack_expr = f"stack({len(limits)}, {stack_args}) AS (column_name, excess)"
        return (
            tables[name]
            .selectExpr(f"{TABLES[name].key} AS id", stack_expr)
            .filter("excess > 0")
        )

    return union_with_source_label(
        "table_name",
        {n: find_violations(n, limits) for n, limits in MAX_TEXT_LENGTHS.items()},
    )


def _compute_control_totals(outputs: dict[str, DataFrame]) -> DataFrame:
    def compute_totals(name: str, column: str | None) -> DataFrame:
        total_expr = f"sum({column})" if column else "NULL"
        return outputs[name].selectExpr(
            "count(*) AS row_count",
            f"CAST({total_expr} AS decimal(38,6)) AS control_total",
        )

    return union_with_source_label(
        "output", {name: compute_totals(name, c) for name, c in CONTROL_COLUMNS.items()}
    )
