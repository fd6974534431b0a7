"""Parse numbers from strings and compute ratios without double rounding."""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, try_divide, try_mod

from tallyhouse.functions.text import identifier

_MANTISSA = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_UNSIGNED = rf"{_MANTISSA}(?:[eE][+-]?[0-9]++)?"
NUMBER_PATTERN = rf"(?U)^\s*+([+-]?{_UNSIGNED})\s*+\z"

# Matches zero with any exponent, or any number with an exponent of -10000 or below. Both are 0
# as a decimal, but a cast would reject the first and take minutes on the second.
_ZERO_OR_UNDERFLOW = rf"(?:0*+\.?0*+[eE]|{_MANTISSA}[eE]-0*+[0-9]{{5}})"

# Maximum number of digits guaranteed to fit in each integer type.
_INTEGER_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}


def to_number(column: str, data_type: str) -> Column:
    """Parse the named string column as an integer type, ``decimal(p,s)`` or ``double``.

    The entire stripped value must be a number (``+75.``, ``.99``, ``1.5e3``) that fits the type.
    Integer types require an integral value, such as ``3.0``. Decimals round half away from zero.
    Anything else becomes null, including values a plain cast accepts, such as ``12d`` or ``inf``.
    """
    return expr(to_number_sql(column, data_type))


def to_number_sql(column: str, data_type: str) -> str:
    """Build the SQL for :func:`to_number`, avoiding one JVM call per operator on wide tables.

    Values that are safe to cast directly take a fast path; only the rest fall back to a regex.
    ``transform`` is used only to bind the extracted number to ``n``.
    """
    col = identifier(column)
    can_cast = f"{col} >= '+' AND contains('0123456789', substr({col}, -1))"
    if data_type in _INTEGER_DIGITS:
        fallback_sql = _to_integer_sql("n", data_type)
    elif data_type == "double":
        can_cast += f" AND NOT contains({col}, 'x') AND NOT contains({col}, 'X')"
        fallback_sql = "double(n)"
    else:
        can_cast += (
            f" AND length({col}) = octet_length({col}) AND locate('-', {col}, 2) = 0"
        )
        fallback_sql = f"try_cast(if(double(n) = 0, '0', n) AS {data_type})"
    extract_sql = f"regexp_extract({col}, r'{NUMBER_PATTERN}', 1)"
    parse_sql = (
        f"coalesce(if({can_cast}, try_cast({col} AS {data_type}), NULL),"
        f" transform(array({extract_sql}), n -> if(n != '', {fallback_sql}, NULL))[0])"
    )
    if data_type == "double":
        # Modulo infinity preserves finite values and turns an overflow into NaN.
        return f"nanvl({parse_sql} % double('Infinity'), NULL)"
    return parse_sql


def _to_integer_sql(number: str, data_type: str) -> str:
    """Build SQL that casts integral values to ``data_type`` and returns null otherwise.

    A number is integral if and only if rounding leaves its significant digits unchanged.
    """
    rounded = f"try_cast(if(double({number}) = 0, '0', {number}) AS decimal(19,0))"
    digits = f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"
    is_integral = f"{digits} = btrim(string({rounded}), '-0')"
    return f"if({is_integral}, try_cast({rounded} AS {data_type}), NULL)"


def plain_number_pattern(data_type: str) -> str:
    """Return a regex for plain numeric literals that are guaranteed to fit ``data_type``."""
    if data_type in _INTEGER_DIGITS:
        return f"-?[0-9]{{1,{_INTEGER_DIGITS[data_type]}}}+"
    precision, scale = map(int, re.findall("[0-9]+", data_type) or (38, 0))
    # Reserve one digit for a carry when rounding up.
    max_digits = precision - scale - 1
    integer_part = f"[0-9]{{1,{max_digits}}}+" if max_digits > 0 else "(?!)"
    return rf"-?{integer_part}(?:\.[0-9]++)?+"


def parse_leading_number(
    text: Column | str, data_type: str = "decimal(10,2)"
) -> Column:
    """Parse the numeric prefix of trimmed text: ``41.20 USD`` is 41.20 and ``1,240`` is 1.

    Returns 0 if there is no numeric prefix, and null for null input or on overflow.
    """
    pattern = (
        rf"(?s)^ *+(?:(?<sign>[+-]?)(?!{_ZERO_OR_UNDERFLOW})(?<digits>{_UNSIGNED}))?.*"
    )
    return regexp_replace(text, pattern, "${sign}0${digits}").try_cast(data_type)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the denominator is 0.

    Accepts integers or decimals with up to six decimal places. Dividing and then rounding would
    round twice, turning 0.0049999996 into 0.01, so the quotient is first truncated to
    ``scale + 1`` decimal places.
    """
    scaled = numerator.cast("decimal(38,6)") * 10 ** (scale + 1)
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    quotient = truncated.cast("decimal(32,0)") * Decimal(1).scaleb(-scale - 1)
    return quotient.cast(f"decimal(38,{scale})")


def percent(part: Column, total: Column, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(part.cast("decimal(38,6)") * 100, total, scale)
