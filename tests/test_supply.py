"""Test loads, incremental merges and lookups for the supply export."""

import datetime
from decimal import Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.definitions import load_definition
from tallyhouse.plans.supply import jobs, queries, reports
from tallyhouse.plans.supply.deliveries import IncrementalWarehouse, ProductCatalogue
from tallyhouse.plans.supply.extract import EXTRACT, QUARANTINE_FOLDER, read_staged
from tallyhouse.plans.supply.lookups import CustomerLookup, LineLookup, OrderLookup
from tallyhouse.plans.supply.warehouse import CUSTOMERS, ORDER_ITEMS, ORDERS
from tallyhouse.sources import csv_files
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.scratch import materialize
from tests.made_up import (
    generate_edge_case_tables,
    make_export_row,
    write_csv_file,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows_in_order,
    assert_same_rows,
    get_final_plan,
    count_scanned_rows,
    settings,
    stop_before_commit,
    stored,
)

SQL_NAME_BY_TABLE = {
    "customers": "customer_table",
    "products": "product_table",
    "orders": "order_table",
    "order_items": "order_item_table",
}


def write_export_file(path, rows, line_end="\n"):
    return write_csv_file(path, ["any", "header"], rows, "latin-1", line_end)


@pytest.fixture(scope="module")
def staged(spark, awkward_data):
    return materialize(read_staged(spark, awkward_data))


def test_every_row_is_staged_or_quarantined(spark, tmp_path):
    street = 'Rue "É", 3\\4\nback\r\ndoor'
    valid_row = make_export_row(
        order_id=" 3.0", product_status=0, customer_street=street, market=""
    )
    write_export_file(
        tmp_path / "in/unix.csv",
        [valid_row, valid_row[:-1], make_export_row(sales="1,049.50")],
    )
    write_export_file(
        tmp_path / "in/dos.csv",
        [valid_row, (*valid_row, "x"), make_export_row(type="x" * 51)],
        "\r\n",
    )
    output_dir = str(tmp_path / "out")

    staged_df = jobs.run_stage_load(spark, str(tmp_path / "in"), output_dir)
    result_df = staged_df.select(
        "order_id", "product_status", "customer_street", "market", "shipping_mode"
    )
    assert_same_rows(result_df, [(3, 0, street, None, None)] * 2)
    quarantined_rows = stored(spark, output_dir, QUARANTINE_FOLDER).collect()
    assert sorted(row.reason for row in quarantined_rows) == [
        "sales does not fit decimal(18,4)",
        "type is longer than 50 characters",
        "wrong number of fields",
        "wrong number of fields",
    ]
    assert '{"sales":"1,049.50"}' in [row.raw_row for row in quarantined_rows]


def test_non_multiline_csv_file_is_loaded_in_parallel(spark, tmp_path):
    rows = [make_export_row(order_id=n, order_city='Lé, "ma"') for n in range(2000)]
    export_path = write_export_file(
        tmp_path / "large.csv", [*rows, rows[0][:40]], "\r\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        staged_df = jobs.run_stage_load(
            spark, export_path, str(tmp_path / "out"), multiline=False
        )
    assert len(list(tmp_path.glob("out/*/load/outcome=staged/*.parquet"))) > 1
    assert_same_rows(
        staged_df.select("order_id", "order_city"),
        [(n, 'Lé, "ma"') for n in range(2000)],
    )
    assert stored(spark, tmp_path / "out", QUARANTINE_FOLDER).count() == 1


def test_multiline_csv_file_is_cast_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "TASK_BYTES", (1000, 20_000))
    rows = [make_export_row(order_id=n, order_city="Lé\r\nma") for n in range(2000)]
    staged_df = jobs.run_stage_load(
        spark, write_export_file(tmp_path / "in.csv", rows), f"{tmp_path}/out"
    )
    assert len(list(tmp_path.glob("out/*/load/outcome=staged/*.parquet"))) > 4
    assert_same_rows(
        staged_df.select("order_id", "order_city"),
        [(n, "Lé\r\nma") for n in range(2000)],
    )


def test_delivery_metrics_match_hand_calculated_values(spark, tmp_path):
    def make_order_line(
        order_item_id, order_id, region, total, shipping_date, actual_shipping_days
    ):
        return make_export_row(
            order_item_id=order_item_id,
            order_id=order_id,
            order_region=region,
            order_item_total=total,
            order_date="1/1/2025 23:00",
            shipping_date=shipping_date,
            days_for_shipping_real=actual_shipping_days,
            days_for_shipment_scheduled=2,
        )

    rows = [
        make_order_line(1, 1, "Osk", "10", "1/2/2025 1:00", 2),
        make_order_line(2, 1, "Elsewhere", "5.005", "9/9/2025 0:00", 9),
        make_order_line(3, 2, "léma", "7", "1/5/2025 0:00", 3),
        make_order_line(4, 3, "Lema", "9", "", ""),
    ]
    data_dir = write_tables(tmp_path, {EXTRACT.name: rows})
    assert_same_rows(queries.avg_days_to_ship(spark, data_dir), [(Decimal("2.50"),)])
    assert_same_rows(
        queries.on_time_split(spark, data_dir), [("On-Time", 1), ("Delayed", 2)]
    )
    expected_revenue = [("Lema", 16), ("Osk", Decimal("15.01"))]
    assert_same_rows_in_order(
        queries.revenue_by_region(spark, data_dir), expected_revenue
    )


def test_interrupted_warehouse_load_recovers_on_rerun(
    spark, awkward_data, empty_data, tmp_path
):
    output_dir = str(tmp_path / "out")
    export_path = write_export_file(tmp_path / "none.csv", [])
    metrics_df = jobs.run_warehouse_load(spark, export_path, output_dir, "depot")
    assert_matches_sql(metrics_df, empty_data, load_definition("warehouse_metrics"))

    export_path = write_export_file(
        tmp_path / "all.csv", generate_edge_case_tables()[EXTRACT.name]
    )
    with stop_before_commit("out"):
        jobs.run_warehouse_load(spark, export_path, output_dir, "depot")
    assert (
        spark.table("depot.orders").isEmpty()
        and spark.table("depot.quarantine").isEmpty()
    )

    def fail_on_orders_table(
        database, table, path, original_recreate=Database.recreate_table
    ):
        if table.name == "orders":
            raise InterruptedError
        original_recreate(database, table, path)

    with mock.patch.object(Database, "recreate_table", fail_on_orders_table):
        with pytest.raises(InterruptedError):
            jobs.run_warehouse_load(spark, export_path, output_dir, "depot")
    assert (
        spark.table("depot.orders").isEmpty()
        and not spark.table("depot.products").isEmpty()
    )
    assert spark.catalog.getDatabase("depot").locationUri.endswith(output_dir)

    metrics_df = jobs.run_warehouse_load(spark, export_path, output_dir, "depot")
    assert_matches_sql(metrics_df, awkward_data, load_definition("warehouse_metrics"))
    for table, sql_name in {**SQL_NAME_BY_TABLE, "staging": "staged_rows"}.items():
        assert_matches_sql(
            spark.table(f"depot.{table}"), awkward_data, load_definition(sql_name)
        )


def test_out_of_order_incremental_merges_match_full_load(
    spark, staged, awkward_data, tmp_path
):
    in_first_batch = F.hash("*") > 0
    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    warehouse.merge("second", staged.filter(~in_first_batch))
    with stop_before_commit("orders"):
        warehouse.merge("first", staged.filter(in_first_batch))
    assert warehouse.deliveries() == {"second"}

    resumed_warehouse = IncrementalWarehouse(spark, str(tmp_path))
    resumed_warehouse.merge("first", staged.filter(in_first_batch))
    resumed_warehouse.compact()
    resumed_warehouse.merge("second, sent again", staged.filter(~in_first_batch))
    assert resumed_warehouse.deliveries() == {"first", "second", "second, sent again"}
    for table, sql_name in SQL_NAME_BY_TABLE.items():
        assert_matches_sql(
            getattr(resumed_warehouse.read(), table),
            awkward_data,
            load_definition(sql_name),
        )
    summary_df = reports.order_summary(resumed_warehouse.read())
    assert_matches_sql(summary_df, awkward_data, load_definition("order_summary"))


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    def upsert_prices(batch_name, order_item_id, prices):
        rows = [
            make_export_row(
                product_card_id=product_id,
                product_price=price,
                order_item_id=order_item_id,
            )
            for product_id, price in prices.items()
        ]
        result_df = jobs.run_upsert(
            spark,
            write_export_file(tmp_path / batch_name, rows),
            output_dir,
            batch_name,
        )
        return result_df.select("product_card_id", "product_price", "action")

    output_dir = str(tmp_path / "out")
    upsert_prices("old", 9, {1: 5, 2: 5, 3: 5, 10**9: 5})
    new_prices = {2: 5, 3: "", 4: 0}
    with stop_before_commit("product_catalogue"):
        upsert_prices("new", 1, new_prices)
    assert_same_rows(
        ProductCatalogue(spark, output_dir).read().select("product_price"), [(5,)] * 4
    )

    expected = [(2, 5, "unchanged"), (3, None, "updated"), (4, 0, "inserted")]
    for _ in range(2):
        assert_same_rows(
            upsert_prices("new", 1, new_prices),
            [*expected, (1, 5, "kept"), (10**9, 5, "kept")],
        )


def test_conflicts_and_orphans_are_written_alongside_tables(spark, tmp_path):
    shared_keys = dict(
        order_id=1, product_card_id=1, order_item_cardprod_id=1, order_customer_id=7
    )
    rows = [
        make_export_row(
            **shared_keys, order_item_id=1, sales=1, customer_id=1, customer_city="Osk"
        ),
        make_export_row(
            **shared_keys, order_item_id=1, sales=2, customer_id=1, customer_city="Léma"
        ),
        *[make_export_row(order_item_id=2, order_item_cardprod_id=8, customer_id=2)]
        * 2,
    ]
    data_dir = write_tables(tmp_path / "in", {EXTRACT.name: rows})
    output_dir = str(tmp_path / "out")
    queries.customers(spark, data_dir, output_dir)
    assert_same_rows(stored(spark, output_dir, "conflicts"), [(1, 2, 2)])
    queries.orders(spark, data_dir, output_dir)
    assert stored(spark, output_dir, "orders_without_customer").first().customer_id == 7
    queries.order_items(spark, data_dir, output_dir)
    assert_same_rows(stored(spark, output_dir, "conflicts"), [(1, 2, 2)])
    assert_same_rows(
        stored(spark, output_dir, "items_without_product").select("order_item_id"),
        [(2,)],
    )


def test_order_lookups_filter_rows_and_prune_partitions(spark, staged, tmp_path):
    orders_df = materialize(ORDERS.derive(staged))
    OrderLookup.write(orders_df.limit(3), str(tmp_path))
    OrderLookup.write(orders_df, str(tmp_path))
    lookup = OrderLookup.open(spark, str(tmp_path))
    assert_same_rows(lookup.all(), orders_df)
    for path in tmp_path.glob("**/*.parquet"):
        timestamps = (
            pq.ParquetFile(path).read()["order_datetime"].drop_null().to_pylist()
        )
        assert timestamps == sorted(timestamps)

    region_df = lookup.in_region("Léma")
    assert_same_rows(region_df, orders_df.filter("order_region = 'Léma'"))
    assert "PartitionFilters: [isnotnull(folder" in get_final_plan(region_df)
    date_range_df = lookup.placed_between(
        datetime.date(2023, 12, 31), datetime.date(2024, 1, 1)
    )
    assert_same_rows(
        date_range_df,
        orders_df.filter("date(order_datetime) IN ('2023-12-31', '2024-01-01')"),
    )
    assert_same_rows(lookup.of_customer(3), orders_df.filter("customer_id = 3"))
    expected_state_df = orders_df.filter(
        "order_country = 'Osk' AND order_state = 'LEMA'"
    )
    assert_same_rows(lookup.in_state("Osk", "LEMA"), expected_state_df)


def test_line_and_customer_lookups_skip_most_rows(spark, tmp_path):
    source_df = spark.range(8000).selectExpr(
        "id AS order_item_id",
        "id div 4 AS order_id",
        "id % 500 AS product_card_id",
        "id AS customer_id",
        "concat('Land ', id % 2) AS country",
        "concat('State ', id % 50) AS state",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        LineLookup.write(ORDER_ITEMS.table.conform(source_df), f"{tmp_path}/lines")
        CustomerLookup.write(
            CUSTOMERS.table.conform(source_df), f"{tmp_path}/customers"
        )
    line_lookup = LineLookup.open(spark, f"{tmp_path}/lines")
    customer_lookup = CustomerLookup.open(spark, f"{tmp_path}/customers")
    for result_df, expected_ids in [
        (line_lookup.of_order(700), range(2800, 2804)),
        (line_lookup.of_product(123), range(123, 8000, 500)),
        (customer_lookup.in_state("Land 1", "State 7"), range(7, 8000, 50)),
    ]:
        assert count_scanned_rows(result_df) < 8000 / 3
        assert sorted(row[0] for row in result_df.collect()) == list(expected_ids)
