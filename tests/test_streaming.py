"""Check that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.definitions import prepend_dependency_ctes, load_definition
from tallyhouse.streaming.jobs import STREAMS, run_stream
from tallyhouse.streaming.products import CurrentProducts
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    stop_before_commit,
)

REJECTED_COUNT_QUERIES = {
    "distinct-orders": """
-- uses: lenient_values
SELECT count(*)
FROM lenient_values
WHERE customer_name IS NULL OR order_date IS NULL OR amount IS NULL
""",
    "products": """
-- uses: extract_cells
SELECT count(DISTINCT line) FROM extract_cells WHERE refused
""",
}


@pytest.mark.parametrize(
    "name, expected, last_table",
    [
        ("distinct-orders", "distinct_orders", "quarantine"),
        ("monthly-sales", "monthly_category_sales", "monthly_sales"),
        ("products", "tracked_products", "quarantine"),
        ("late-legs", "late_leg_alerts", "alerts"),
        ("weekly-charts", "weekly_leaderboards", "boards"),
        ("high-value-orders", "high_value_order_list", "high_value_orders"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_data, tmp_path, name, expected, last_table
):
    stream_cls, streaming_tables = STREAMS[name]
    rows_by_table = made_up.generate_edge_case_tables()
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for table in made_up.TABLES:
        random.Random(2).shuffle(rows_by_table[table.name])
        if table not in streaming_tables:
            made_up.write_parquet_file(
                table, rows_by_table[table.name], Path(table.path(data_dir))
            )

    def ingest_part(part):
        for table in streaming_tables:
            path = Path(table.path(data_dir), f"{part}.parquet")
            made_up.write_parquet_file(table, rows_by_table[table.name][part::3], path)
        return run_stream(spark, name, data_dir, output_dir, files_per_batch=1)

    ingest_part(0)
    with stop_before_commit(last_table):
        ingest_part(1)
    assert_matches_sql(ingest_part(2), awkward_data, load_definition(expected))
    if name in REJECTED_COUNT_QUERIES:
        [(rejected_count,)] = query_duckdb(
            awkward_data, prepend_dependency_ctes(REJECTED_COUNT_QUERIES[name])
        )
        assert (
            stream_cls(spark, output_dir).quarantined().na.drop().count()
            == rejected_count
            > 0
        )


def test_csv_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    def ingest_csv(filename, order_item_id, product_name, age_in_days):
        row = made_up.make_export_row(
            product_card_id=1, order_item_id=order_item_id, product_name=product_name
        )
        path = tmp_path / "supply_extract.csv" / filename
        made_up.write_csv_file(path, ["header"], [row, row[:9]], "latin-1")
        os.utime(path, (0, path.stat().st_mtime - age_in_days * 86_400))
        products_df = run_stream(
            spark, "products", str(tmp_path), output_dir, csv_encoding="ISO-8859-1"
        )
        return products_df.select("product_name")

    output_dir = str(tmp_path / "out")
    assert_same_rows(ingest_csv("a.csv", 1, "Kettle", 0), [("Kettle",)])
    assert_same_rows(
        ingest_csv("b.csv", 2, "Théière,\nlarge", 30), [("Théière,\nlarge",)]
    )
    reasons_df = CurrentProducts(spark, output_dir).quarantined().select("reason")
    assert_same_rows(reasons_df, [("wrong number of fields",)] * 2)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("distinct-orders", "distinct_orders"),
        ("monthly-sales", "monthly_category_sales"),
        ("products", "tracked_products"),
        ("weekly-charts", "weekly_leaderboards"),
    ],
)
def test_csv_stream_matches_batch_result_and_quarantines_malformed_rows(
    spark, awkward_data, tmp_path, name, expected
):
    stream_cls, [table] = STREAMS[name]
    rows = made_up.generate_edge_case_tables()[table.name]
    malformed_rows = [(*row, "one too many") for row in rows[:40]] + [rows[0][:-1]]
    for part, line_end in enumerate(["\n", "\r\n"]):
        path = tmp_path / f"{table.name}.csv/{part}.csv"
        part_rows = (rows + malformed_rows)[part::2]
        made_up.write_csv_file(path, list(table.columns), part_rows, line_end=line_end)
    result_df = run_stream(
        spark, name, str(tmp_path), f"{tmp_path}/out", csv_encoding="UTF-8"
    )
    assert_matches_sql(result_df, awkward_data, load_definition(expected))
    quarantined_df = stream_cls(spark, f"{tmp_path}/out").quarantined()
    assert quarantined_df.filter("reason = 'wrong number of fields'").count() == len(
        malformed_rows
    )


def make_valid_rows(row_id: int) -> dict[str, tuple]:
    """Return one valid synthetic row per table, using ``row_id`` for the keys."""
    date_str = f"2024-{row_id % 12 + 1}-1"
    return {
        "messy_orders": (f"ord {row_id}", "ixa", date_str, "toys", "5", "web"),
        "supply_extract": made_up.make_export_row(
            product_card_id=row_id, order_item_id=row_id
        ),
        "shipments": (
            row_id,
            date_str,
            date_str,
            date_str,
            1,
            1,
            1,
            1.0,
            "Delivered",
            "1",
        ),
        "routes": (row_id, row_id, "5 km", 1, 2),
        "shop_order_items": (row_id, row_id, 1, 1, Decimal(0)),
        "shop_orders": (row_id, 1, None, None),
    }
