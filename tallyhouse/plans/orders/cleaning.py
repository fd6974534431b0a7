"""Strict and lenient cleaning policies for manually entered orders.

Strict cleaning requires a value in every column and keeps duplicates. Lenient cleaning requires
only a customer, a date and an amount, and deduplicates. Both match column names
case-insensitively, skip rules for absent columns and treat extra columns like ``note``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lower, struct, when

from tallyhouse.functions.dates import to_timestamp
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import (
    MISSING_MARKERS,
    null_if_missing,
    strip,
    title_case,
    spaces_to_underscores,
)
from tallyhouse.operators.cleaning import Rule, apply_rules
from tallyhouse.operators.tuning import prevent_filter_pushdown
from tallyhouse.sources.tables import Table

CLEANED_ORDERS = Table(
    "cleaned_orders",
    {
        "order_id": "string",
        "customer_name": "string",
        "order_date": "timestamp_ntz",
        "product_category": "string",
        "amount": "decimal(18,2)",
        "note": "string",
    },
)
MESSY_ORDERS = Table("messy_orders", dict.fromkeys(CLEANED_ORDERS.columns, "string"))

# Reject reason for a null in each required column; the first that applies is reported.
LENIENT_REJECT_REASONS = {
    "customer_name": "no_customer",
    "order_date": "bad_date",
    "amount": "bad_amount",
}
STRICT_REJECT_REASONS = LENIENT_REJECT_REASONS | {
    "product_category": "no_category",
    "order_id": "no_order_id",
    "note": "no_note",
}

# The NaN missing-value marker after title-casing.
_TITLE_CASE_NAN = "Nan"


def clean_strict(raw: DataFrame) -> DataFrame:
    """Keep complete rows only, normalizing `` ixa lum `` to ``Ixa_Lum``. Supports streaming."""

    def normalize_text(name: str) -> Column:
        return title_case(strip(name))

    def normalize_identifier(name: str) -> Column:
        return spaces_to_underscores(normalize_text(name))

    rules = {
        "order_id": normalize_identifier,
        "customer_name": normalize_identifier,
        "product_category": normalize_text,
    }
    return apply_rules(_parse_values(raw, strict_text).na.drop(), rules)


def strict_text(name: str) -> Column:
    """Return the named string column, null where it is missing or would be cleaned to ``Nan``."""
    if name.lower() in ("order_id", "customer_name", "product_category"):
        return when(
            lower(strip(name)) != _TITLE_CASE_NAN.lower(), null_if_missing(name)
        )
    return null_if_missing(name, (*MISSING_MARKERS, _TITLE_CASE_NAN))


def clean_dedup(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate the rows that have a customer, a date and an amount.

    Whitespace is not trimmed, so `` ixa lum`` becomes ``_Ixa_Lum``.
    """
    valid_orders = _parse_values(raw, null_if_missing).na.drop(
        subset=list(LENIENT_REJECT_REASONS)
    )
    return _apply_title_case(valid_orders).distinct()


def validate_lenient(raw: DataFrame) -> DataFrame:
    """Clean like :func:`clean_dedup` but keep all rows, adding ``raw`` values and any ``fault``."""
    with_raw_values = raw.withColumn("raw", struct(*CLEANED_ORDERS.columns))
    cleaned = _apply_title_case(_parse_values(with_raw_values, null_if_missing))
    return cleaned.withColumn("fault", first_reject_reason(LENIENT_REJECT_REASONS))


def first_reject_reason(reasons: dict[str, str]) -> Column:
    """Return the reject reason for the first null column in ``reasons``; null for a valid row."""
    return coalesce(*[when(isnull(name), reason) for name, reason in reasons.items()])


def _parse_values(raw: DataFrame, string_rule: Rule) -> DataFrame:
    """Parse the date and amount, and apply ``string_rule`` to all other string columns."""
    parsers = {
        "order_date": to_timestamp,
        "amount": lambda name: to_number(name, CLEANED_ORDERS.columns["amount"]),
    }
    string_rules = {
        name.lower(): string_rule
        for name, data_type in raw.dtypes
        if data_type == "string"
    }
    parsed = apply_rules(raw, string_rules | parsers)
    return prevent_filter_pushdown(
        parsed, [name for name in raw.columns if name.lower() in parsers]
    )


def _apply_title_case(orders: DataFrame) -> DataFrame:
    rules = {
        "customer_name": lambda name: spaces_to_underscores(title_case(col(name))),
        "product_category": lambda name: title_case(col(name)),
    }
    return apply_rules(orders, rules)
