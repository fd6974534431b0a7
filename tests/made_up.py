"""Test data generators and writers. All names, addresses and malformed values are synthetic."""

import csv
import datetime
import random
import re
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.plans.charts import entries
from tallyhouse.plans.logistics.network import (
    DRIVERS,
    ROUTES,
    SHIPMENTS,
    VEHICLES,
    WAREHOUSES,
)
from tallyhouse.plans.orders.cleaning import MESSY_ORDERS
from tallyhouse.plans.sales import shop
from tallyhouse.plans.supply.extract import DATE_COLUMNS, EXTRACT, FIELDS
from tallyhouse.sources.tables import Table

TABLES = [
    *shop.TABLES.values(),
    EXTRACT,
    SHIPMENTS,
    ROUTES,
    VEHICLES,
    WAREHOUSES,
    DRIVERS,
    MESSY_ORDERS,
    entries.CHART_ENTRIES,
]

NAMES = [
    *[
        "ixa lum",
        "IXA LUM",
        " Ixa Lum\t",
        "Ixa  Lum",
        "Ixa Lun",
        "xa Lum",
        "Íxa Lum",
        "Ixa Lmu",
    ],
    *[
        "o'lum-vex 3rd",
        "\xa0Bru Ne",
        "nan",
        " NAN ",
        "NONE",
        "n/A",
        "N/A",
        "",
        "  ",
        "夜窓",
        None,
    ],
]
CATEGORIES = ["home décor", "HOME DÉCOR", " Home Décor", "e-readers"]
ARTIST = "Zorvane Quillith"
DATES = [
    *["2025-01-05", "2025-1-6", "2025/1/7", "1/8/2025"],
    *["2024-12-31T23:59", " 2025-02-01 7:05:09\t"],
    *[
        "2025-01-09",
        "2025-01-20",
        "2024-02-29",
        "2025-03-30 2:30",
        "2026-01-02",
        "1500-03-01",
    ],
]
BAD_DATES = [
    "0000-00-00",
    "0000-01-01",
    "2025-02-30",
    "2025-01-05 24:00",
    "17.05.2024",
    "",
    None,
]
EXPORT_TIMES = [
    *[
        "3/7/2023 9:05",
        "03/07/2023 09:05:00",
        "12/31/2023 23:59",
        "1/1/2024 0:00",
        "1/2/2024 5:00",
    ],
    *[
        "1/9/2024 5:00",
        "6/1/2024 12:00:30",
        " 1/1/2025 0:00 ",
        "3/30/2025 2:30",
        "4/1/2025 8:00",
    ],
    *["0/0/0000 0:00", "2/30/2024 1:00", "3/7/2024", "", None],
]
BAD_NUMBERS = [
    "1,350.00",
    "$5",
    "12d",
    "inf",
    "1e400",
    "2 pcs",
    "-",
    ".",
    "٣",
    "0x10",
    "1 2",
]
NOTES = [
    "web",
    'said "hi", left',
    "two\nlines",
    "back\\slash",
    " padded ",
    "Nan",
    "配達",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate rows for all tables from low-cardinality values to force duplicate keys and ties."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def pick_weighted(common, rare, common_probability=0.9):
        return rng.choice(common if rng.random() < common_probability else rare)

    def generate_id(max_id):
        return pick_weighted(range(max_id + 1), [None, -5, 1 << 40])

    def generate_date():
        offset = datetime.timedelta(days=rng.randrange(0, 520, 13))
        return pick_weighted(
            [datetime.date(2024, 1, 2) + offset], [None, datetime.date(2025, 12, 31)]
        )

    def generate_export_value(field):
        if field.name in DATE_COLUMNS:
            return pick(*EXPORT_TIMES)
        if field.is_text:
            common = ["Léma", "LEMA", "Lema ", "Osk", 'a "b",\nc\\', "é" * 50, "", None]
            return pick_weighted(common, ["x" * 256], 0.995)
        max_value = {"order_item_id": 200, "order_id": 70}.get(field.name, 7)
        number = rng.randint(0, max_value)
        decimals = [] if field.data_type.endswith("int") else [f"{number}.00005", "-.5"]
        numeric_strings = [
            f"{number}",
            f"{number}",
            f" {number}.0",
            f"+{number}0e-1",
            *decimals,
        ]
        return pick_weighted(
            [pick_weighted(numeric_strings, ["", None])],
            [*BAD_NUMBERS, "9" * 20, "2.5"],
            0.995,
        )

    def generate_chart_value(header, data_type):
        artist_lists = [
            "A",
            "A, B",
            "B,A",
            "B, C, B",
            "D,,E",
            "a",
            "E,\tF",
            "G",
            f"H, {ARTIST}",
        ]
        common = {
            "track_id": [f"t{n}" for n in range(9)],
            "name": [*[f"Song {n}" for n in range(13)], "Song - A", " None", "夜"],
            "artists": [
                *artist_lists,
                f" {ARTIST}",
                ARTIST.lower(),
                f"{ARTIST} Jr",
                ",",
            ],
            "country": ["US", "US", "us", "JP", "DE", None],
            "string": ["Album"],
            "date": DATES,
            "boolean": ["True", " false ", "FALSE", "yes"],
            "double": [f"{rng.random():.3f}", f" {rng.random():.2e}"],
        }
        values = common.get(header) or common.get(
            data_type, ["70", "71.0", " 72", "7.3e1"]
        )
        rare = {"string": ["None", "", None], "date": BAD_DATES}
        return pick_weighted(
            values, rare.get(data_type, [*BAD_NUMBERS, "3000000000", "n/a", None]), 0.96
        )

    decimal_amounts = [
        Decimal(text) for text in ("0", "0.05", "19.99", "250", "500", "1000")
    ]
    delivered_variants = ["Delivered", " delvered ", "DELIVERED", "Delivered\t"]
    statuses = [*delivered_variants, "in transit", "Pending", None]
    costs = [
        "41.20 USD",
        "41.2",
        " 7.005",
        "$41.20",
        "1,240.00",
        "-3",
        "1e2x",
        "9" * 12,
        "",
        None,
    ]
    distances = [
        "12.345 Miles",
        "100 mi",
        "310 km",
        "1,150 km",
        "approx 9 miles",
        "1e9",
        "",
        None,
    ]
    emails = [
        *[f"u{n}@mail.example" for n in range(9)],
        " U1@mail.example",
        "",
        " ",
        "\t",
        None,
    ]
    amounts = [
        "500",
        "500.005",
        "2000",
        "2000.01",
        "-12.345",
        "+75.",
        "1.5e3",
        "\xa0.99",
    ]
    table_specs = {
        "shop_products": (
            14,
            lambda n: (
                n,
                pick("Kettle", "kettle", 'Pan 14"', "Rope", None),
                pick("Home", "Trail", "", None),
                pick_weighted(decimal_amounts, [None]),
            ),
        ),
        "shop_customers": (
            40,
            lambda n: (n, pick(*NAMES), pick(*emails), pick("X", "x", "", None)),
        ),
        "shop_orders": (
            70,
            lambda n: (
                n,
                generate_id(45),
                generate_date(),
                pick("Completed", "COMPLETED", "Completed ", None),
            ),
        ),
        "shop_order_items": (
            260,
            lambda n: (
                n,
                generate_id(75),
                generate_id(15),
                pick_weighted([1, 1, 2, 4], [0, -1, None], 0.8),
                pick_weighted(
                    [Decimal(0), Decimal(0), Decimal("12.35"), Decimal(100)], [None]
                ),
            ),
        ),
        "supply_extract": (300, lambda n: tuple(map(generate_export_value, FIELDS))),
        "shipments": (
            150,
            lambda n: (
                generate_id(90),
                *[pick_weighted(DATES, BAD_DATES, 0.8) for _ in range(3)],
                *[generate_id(4) for _ in range(3)],
                pick(1.5, -1.0, None),
                pick(*statuses),
                pick(*costs),
            ),
        ),
        "routes": (
            140,
            lambda n: (
                generate_id(120),
                generate_id(95),
                pick(*distances),
                pick(5, 0, None),
                pick(5, 6, None),
            ),
        ),
        "vehicles": (
            7,
            lambda n: (
                generate_id(4),
                pick(" trcuk", "VANN", "Van", " van ", None),
                "ZZ",
                pick(*decimal_amounts),
            ),
        ),
        "warehouses": (
            7,
            lambda n: (generate_id(4), pick("Hub", "Dock", None), pick("X", "Y", None)),
        ),
        "drivers": (
            7,
            lambda n: (generate_id(4), pick("Ixa", "", None), pick("Lum", None)),
        ),
        "messy_orders": (
            300,
            lambda n: (
                pick_weighted(["ORD 1", "ord 2a", " ORD 3"], ["nan", "NAN", None]),
                pick(*NAMES),
                pick_weighted(DATES, BAD_DATES),
                pick_weighted(CATEGORIES, ["NULL", "nAn", " "]),
                pick_weighted(amounts, [*BAD_NUMBERS, "9" * 17, None]),
                pick(*NOTES),
            ),
        ),
        "chart_entries": (
            400,
            lambda n: tuple(generate_chart_value(h, t) for h, _, t in entries.COLUMNS),
        ),
    }
    tables = {
        name: [make_row(n) for n in range(count)]
        for name, (count, make_row) in table_specs.items()
    }
    for name, rows in tables.items():
        if not name.startswith("shop_"):
            rows += [*rows[::7], (None,) * len(rows[0])]
    tables["supply_extract"].append(tuple(name.title() for name in EXTRACT.columns))
    return tables


def write_parquet_file(table: Table, rows: list[tuple], path: Path) -> None:
    """Write rows as one Parquet file with the table's schema."""
    schema = pa.schema(
        {name: _to_arrow_type(sql_type) for name, sql_type in table.columns.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir``; those missing from ``rows_by_table`` are written empty."""
    for table in TABLES:
        write_parquet_file(
            table, rows_by_table.get(table.name, []), Path(table.path(data_dir))
        )
    return str(data_dir)


def write_csv_file(
    path: Path,
    headers: list[str],
    rows: Iterable[tuple],
    encoding: str = "utf-8",
    line_end: str = "\n",
) -> str:
    """Write a CSV file that simulates an external export, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, errors="replace", newline="") as stream:
        csv.writer(stream, lineterminator=line_end).writerows([headers, *rows])
    return str(path)


def make_export_row(**values: object) -> tuple:
    """Build a supply export row from the given column values, leaving other columns null."""
    return tuple(
        str(values[name]) if name in values else None for name in EXTRACT.columns
    )


def _to_arrow_type(sql_type: str) -> pa.DataType:
    if sql_type.startswith("decimal"):
        return pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
    return pa.type_for_alias(
        {"bigint": "int64", "int": "int32", "date": "date32"}.get(sql_type, sql_type)
    )
