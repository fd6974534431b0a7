"""Strict schema validation: a row is accepted only if every value is valid for its column."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.numbers import to_number_sql, plain_number_pattern
from tallyhouse.functions.text import literal
from tallyhouse.operators.cleaning import Rule
from tallyhouse.operators.profiling import aggregate_per_column
from tallyhouse.sources.csv_files import MALFORMED_LINE, WRONG_FIELD_COUNT

REJECTION_COLUMNS = ("reason", "raw_row")


@dataclass(frozen=True)
class Field:
    """A column definition: numeric, or a string of at most ``max_length`` characters.

    ``name`` must be a valid unquoted SQL identifier.
    """

    name: str
    data_type: str = "string"
    max_length: int = 255

    @property
    def is_text(self) -> bool:
        """Whether this is a string column."""
        return self.data_type == "string"


def filter_valid_rows(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the rows that conform to ``fields``, cast to their types; empty values become null."""
    valid = raw.filter(f"array_min({_invalid_positions_sql(fields)}) IS NULL")
    return valid.selectExpr(
        *[f"{_typed_value_sql(field)} AS {field.name}" for field in fields]
    )


def validate_rows(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast rows like :func:`filter_valid_rows`, but keep invalid rows for quarantine.

    Adds two columns, both null for valid rows: ``reason`` describes the first validation error,
    and ``raw_row`` preserves the original input so that it can be repaired.
    """
    error_messages = ", ".join(literal(_rejection_reason(field)) for field in fields)
    reason = (
        f"get(array({error_messages}), array_min({_invalid_positions_sql(fields)}))"
    )
    raw_row = f"to_json(struct({', '.join(field.name for field in fields)}))"
    if MALFORMED_LINE in raw.columns:
        reason = f"if({MALFORMED_LINE} IS NULL, {reason}, '{WRONG_FIELD_COUNT}')"
        raw_row = f"coalesce({MALFORMED_LINE}, {raw_row})"
    return raw.selectExpr("*", f"{reason} AS reason").selectExpr(
        *[f"{_typed_value_sql(field)} AS {field.name}" for field in fields],
        "reason",
        f"if(reason IS NULL, NULL, {raw_row}) AS raw_row",
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows that passed :func:`validate_rows`."""
    return validated.filter("reason IS NULL").drop(*REJECTION_COLUMNS)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejection reason and raw input of the rows that failed validation."""
    return validated.filter("reason IS NOT NULL").select(*REJECTION_COLUMNS)


def count_type_errors(
    raw: DataFrame, fields: Sequence[Field], parsers: Mapping[str, Rule] | None = None
) -> DataFrame:
    """Count empty values and schema validation failures per column.

    A non-empty value of a string column in ``parsers`` is also invalid if its parser returns null.
    """
    parsers = parsers or {}
    error_conditions = {
        field.name: f"array_contains(_misfits, {i})" for i, field in enumerate(fields)
    }
    for name in parsers:
        error_conditions[name] += f" OR ({name} != '' AND _{name} IS NULL)"
    flagged = raw.withColumn("_misfits", expr(_invalid_positions_sql(fields)))
    flagged = flagged.withColumns(
        {f"_{name}": parse(name) for name, parse in parsers.items()}
    )
    return aggregate_per_column(
        flagged,
        {
            name: {
                "empty_count": f"count_if({name} IS NULL OR {name} = '')",
                "bad_count": f"count_if({condition})",
            }
            for name, condition in error_conditions.items()
        },
    )


def _typed_value_sql(field: Field) -> str:
    if field.is_text:
        return f"if({field.name} = '', NULL, {field.name})"
    return to_number_sql(field.name, field.data_type)


def _invalid_positions_sql(fields: Sequence[Field]) -> str:
    """Build SQL for an array of a row's invalid field positions; it may be null for a valid row.

    Nearly every row takes the fast path, which checks all its numeric fields with a single regex.
    Only the remaining rows are validated field by field.
    """
    positions_by_type = defaultdict(dict)
    for position, field in enumerate(fields):
        positions_by_type[replace(field, name="cell")][field.name] = str(position)
    checks = [
        f"zip_with(array({', '.join(positions)}), array({', '.join(positions.values())}),"
        f" (cell, position) -> if({_is_invalid_sql(field_spec)}, position, NULL))"
        for field_spec, positions in positions_by_type.items()
    ]
    return f"if({_fast_path_check_sql(fields)}, NULL, concat({', '.join(checks)}))"


def _fast_path_check_sql(fields: Sequence[Field]) -> str:
    numeric_fields = [field for field in fields if not field.is_text]
    concat_args = "".join(f", coalesce({field.name}, '')" for field in numeric_fields)
    pattern = ";".join(
        f"(?:{plain_number_pattern(field.data_type)})?+" for field in numeric_fields
    )
    length_checks = [
        f"coalesce(octet_length({f.name}), 0) <= {f.max_length}"
        for f in fields
        if f.is_text
    ]
    return " AND ".join(
        [rf"concat_ws(';'{concat_args}) RLIKE r'^{pattern}\z'", *length_checks]
    )


def _is_invalid_sql(field: Field) -> str:
    if field.is_text:
        return f"length({field.name}) > {field.max_length}"
    return f"{field.name} != '' AND {_typed_value_sql(field)} IS NULL"


def _rejection_reason(field: Field) -> str:
    if field.is_text:
        return f"{field.name} is longer than {field.max_length} characters"
    return f"{field.name} does not fit {field.data_type}"
