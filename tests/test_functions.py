"""Tests comparing the column parsers with plain Python on hand-picked and fuzzed strings."""

import itertools
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, get_json_object

from tallyhouse.functions import dates, numbers, text
from tallyhouse.operators.staging import Field, validate_rows, get_rejected_rows
from tests.support import assert_same_rows, settings

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def generate_random_cells(tokens, count=3000, longest=6):
    """Generate reproducible random strings of up to ``longest`` tokens each."""
    rng = random.Random(5)
    lengths = (rng.randint(0, longest) for _ in range(count))
    return ["".join(rng.choices(tokens, k=length)) for length in lengths]


NUMBER_CELLS = [
    *[
        "+75.",
        ".99",
        "1.5e3",
        "3.0",
        "1,350.00",
        "$5",
        "12d",
        "inf",
        "NaN",
        "0x1p3",
        "1_0",
        "1٣3",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        "3.000000000000000000000000001",
        "1e-30",
        "0e999",
        "1e-99999999",
        "1e999",
        "9" * 400,
    ],
    *[
        "99999999.994",
        "99999999.995",
        "-0.005",
        "0" * 60 + "7",
        "\x015",
        "5\x7f",
        "5\n",
        "\xa05",
    ],
    *generate_random_cells([*"0011559..+-eE d\t", "\x01"]),
]


def evaluate(spark, cells, expression):
    df = spark.createDataFrame([(cell,) for cell in [*cells, None]], "cell string")
    results = dict(df.select("cell", expression).collect())
    assert results.pop(None) is None
    return results


def as_decimal(number):
    if abs(float(number)) < 1e-9:
        return Decimal(0)
    if abs(float(number)) > 1e9:
        return None
    value = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10**8 else None


def make_integer_parser(bits):
    def parse_integer(number):
        value = Decimal(number)
        is_valid = -(2**bits) <= value < 2**bits and value == value.to_integral_value()
        return int(value) if is_valid else None

    return parse_integer


@pytest.mark.parametrize(
    "data_type, convert",
    [
        ("int", make_integer_parser(31)),
        ("bigint", make_integer_parser(63)),
        ("decimal(10,2)", as_decimal),
        (
            "double",
            lambda number: float(number) if math.isfinite(float(number)) else None,
        ),
    ],
)
def test_to_number_requires_full_match(spark, data_type, convert):
    for cell, value in evaluate(
        spark, NUMBER_CELLS, numbers.to_number("cell", data_type)
    ).items():
        number = cell.strip(text.WHITE_SPACE)
        assert value == (
            convert(number) if re.fullmatch(NUMBER_PATTERN, number) else None
        ), cell


@pytest.mark.parametrize(
    "data_type", ["int", "bigint", "decimal(10,2)", "decimal(2,2)", "double"]
)
def test_staging_rejects_exactly_the_unparseable_numbers(spark, data_type):
    df = spark.createDataFrame(zip([*NUMBER_CELLS, "1;2", "0.999"]), "cell string")
    validated_df = validate_rows(df, [Field("cell", data_type)])
    unparseable_df = df.filter(
        (df.cell != "") & numbers.to_number("cell", data_type).isNull()
    )
    rejected_df = get_rejected_rows(validated_df).select(
        get_json_object("raw_row", "$.cell")
    )
    assert_same_rows(rejected_df, unparseable_df)


def test_parse_leading_number_ignores_trailing_text(spark):
    cells = [*NUMBER_CELLS, "41.20 USD", "12 miles\nmore", "approx 9"]
    for cell, value in evaluate(
        spark, cells, numbers.parse_leading_number("cell")
    ).items():
        match = re.match(NUMBER_PATTERN, cell.lstrip(" "))
        assert value == (as_decimal(match[0]) if match else 0), cell


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(1, 200), (-1, 200), (1, -200), (49_999_996, 10**10), (1, 0), (10**24, 7)]
    pairs += [(rng.randint(-999, 999), rng.randint(-400, 400)) for _ in range(500)]
    df = spark.createDataFrame(
        [(Decimal(a), Decimal(b)) for a, b in pairs], "a decimal(38,6), b decimal(38,6)"
    )
    for a, b, ratio in df.select("*", numbers.rounded_ratio(df.a, df.b)).collect():
        if b == 0:
            assert ratio is None
            continue
        exact = Fraction(a) / Fraction(b)
        with localcontext(prec=60):
            hundredths = math.floor(abs(exact) * 100 + Fraction(1, 2))
            assert ratio == Decimal(hundredths if exact >= 0 else -hundredths) / 100


def test_title_case_capitalizes_every_run_of_letters(spark):
    cells = [
        " ixa o'lum 3rd",
        "ÉLAN_vital",
        "a夜B",
        *generate_random_cells("aBéÑßǆაз夜  '-_3\t\xa0$\\", longest=9),
    ]
    for cell, actual in evaluate(spark, cells, text.title_case(col("cell"))).items():
        runs = ["".join(run) for _, run in itertools.groupby(cell, str.isalpha)]
        assert actual == "".join(run[0].upper() + run[1:].lower() for run in runs)


def test_strip_trims_all_unicode_whitespace(spark):
    cells = generate_random_cells([*text.WHITE_SPACE, "a", "é", "à", "夜", chr(0x200B)])
    assert evaluate(spark, cells, text.strip("cell")) == {
        cell: cell.strip() for cell in cells
    }


def test_null_if_missing_requires_exact_marker_match(spark):
    non_markers = ["NAN", " N/A", "none", "NA ", "it's"]
    results = evaluate(
        spark, [*non_markers, *text.MISSING_MARKERS], text.null_if_missing("cell")
    )
    assert [cell for cell, value in results.items() if value is not None] == non_markers


def test_to_boolean_accepts_only_true_and_false(spark):
    expected = {
        " TRUE\t": True,
        "false": False,
        "yes": None,
        "1": None,
        "t": None,
        "": None,
    }
    assert evaluate(spark, expected, text.to_boolean("cell")) == expected


def test_split_list_treats_separator_as_literal(spark):
    expected = {"a| b||": ["a", " b", "", ""]}
    assert evaluate(spark, expected, text.split_list("cell", "|")) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_date_parsing_is_independent_of_session_time_zone(spark, zone):
    expected = {
        "2025-3-9 2:30": "2025-03-09 02:30:00",
        "\t2024/02/29T23:59:58 ": "2024-02-29 23:59:58",
        "12/1/0001": "0001-12-01 00:00:00",
        "1582-10-10": "1582-10-10 00:00:00",
    }
    unparseable = [
        *[
            "2025-02-29",
            "0000-01-01",
            "13/1/2025",
            "2025-01",
            "25-01-01",
            "2025-1/1",
            "today",
        ],
        *[
            "2025-01-01 24:00",
            "2025-01-01 1:5",
            "2025-01-01 1:05:60",
            "2025-01-01T01:05:00Z",
        ],
    ]
    expected |= dict.fromkeys(unparseable)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(spark, expected, dates.to_timestamp("cell").cast("string"))
            == expected
        )
        parsed_dates = evaluate(spark, expected, dates.to_date("cell").cast("string"))
    assert parsed_dates == {
        cell: timestamp and timestamp[:10] for cell, timestamp in expected.items()
    }
