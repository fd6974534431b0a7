"""Multi-format date parsing and date helpers, all independent of the session time zone."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    floor,
    format_string,
    lit,
    month,
    regexp_replace,
    sequence,
    substring,
    transform,
    when,
)

from tallyhouse.functions.text import identifier


class DateFormat(NamedTuple):
    """A date regex and the replacement template that converts a match to ISO format."""

    pattern: str
    rewrite: str


_YEAR = "(?!0000)([0-9]{4})"
_MONTH_OR_DAY = "([0-9]{1,2})"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"

ISO = DateFormat(f"{_YEAR}-{_MONTH_OR_DAY}-{_MONTH_OR_DAY}([ T]{_TIME})?", "$1-$2-$3$4")
YEAR_FIRST = DateFormat(
    f"{_YEAR}/{_MONTH_OR_DAY}/{_MONTH_OR_DAY}([ T]{_TIME})?", "$1-$2-$3$4"
)
MONTH_FIRST = DateFormat(
    f"{_MONTH_OR_DAY}/{_MONTH_OR_DAY}/{_YEAR}([ T]{_TIME})?", "$3-$1-$2$4"
)
MONTH_FIRST_WITH_TIME = DateFormat(
    f"{_MONTH_OR_DAY}/{_MONTH_OR_DAY}/{_YEAR}( {_TIME})", "$3-$1-$2$4"
)
COMMON_DATE_FORMATS = (ISO, YEAR_FIRST, MONTH_FIRST)


def to_timestamp(
    text: Column | str, layouts: Sequence[DateFormat] = COMMON_DATE_FORMATS
) -> Column:
    """Parse stripped text as ``timestamp_ntz``; unmatched formats and invalid dates become null."""
    return _to_iso_string(text, layouts).try_cast("timestamp_ntz")


def to_date(
    text: Column | str, layouts: Sequence[DateFormat] = COMMON_DATE_FORMATS
) -> Column:
    """Parse text like :func:`to_timestamp`, dropping the time of day."""
    return _to_iso_string(text, layouts).try_cast("date")


def _to_iso_string(text: Column | str, layouts: Sequence[DateFormat]) -> Column:
    col = F.col(identifier(text)) if isinstance(text, str) else text
    # Fast path: most values are already in ISO format and need no rewriting.
    candidates = [when(col.rlike(rf"^{ISO.pattern}\z"), col)] if ISO in layouts else []
    for pattern, replacement in layouts:
        regex = rf"(?U)^\s*+{pattern}\s*+\z"
        candidates.append(
            when(col.rlike(regex), regexp_replace(col, regex, replacement))
        )
    return coalesce(*candidates)


def month_label(date_col: Column | str) -> Column:
    """Format the calendar month as ``yyyy-MM``, which sorts chronologically."""
    return substring(F.to_date(date_col).cast("string"), 1, 7)


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + month(date_col) - 1


def month_index_to_label(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date falls in ``year``.

    Uses a range predicate because ``year(date_col)`` is not pushed down to scans.
    """
    return (date_col >= datetime.date(year, 1, 1)) & (
        date_col < datetime.date(year + 1, 1, 1)
    )


def date_range(start_date: datetime.date, end_date: datetime.date) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    offsets = sequence(lit(0), lit((end_date - start_date).days))
    return transform(offsets, lambda offset: date_add(lit(start_date), offset))
