"""Clean and normalize manually entered text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collate,
    concat,
    create_map,
    expr,
    initcap,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def identifier(column: str) -> str:
    """Quote a column name as a SQL identifier, so that it can contain spaces or dots."""
    return "`" + column.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_missing(column: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match one of ``markers`` with null, without stripping first."""
    col = identifier(column)
    return expr(f"if({col} IN ({', '.join(map(literal, markers))}), NULL, {col})")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``F.trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only ASCII spaces."""
    return text.isNull() | (trim(text) == "")


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``o'lum 3rd`` becomes ``O'Lum 3Rd``.

    ``initcap`` treats only spaces as word boundaries, so if a run follows any other character, a
    temporary space is inserted before each run. It also uses title case rather than upper case.
    These differ for ``ß`` and some letters outside Latin-1, so such text is capitalized
    one run at a time.
    """
    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalized_runs = transform(
        runs, lambda run: when(run.rlike(r"\p{L}"), _capitalize(run)).otherwise(run)
    )
    padded = regexp_replace(text, r"\p{L}+", " $0")
    initcap_text = regexp_replace(initcap(padded), r" (?=\p{L})", "")
    return (
        when(text.rlike(r"[^\x00-\xDE\xE0-\xFF]"), array_join(capitalized_runs, ""))
        .when(text.rlike(r"[^\p{L} ]\p{L}"), initcap_text)
        .otherwise(initcap(text))
    )


def _capitalize(word: Column) -> Column:
    """Capitalize a word, lowercasing it before slicing so a final sigma is handled correctly."""
    first_char = left(word, lit(1))
    return concat(upper(first_char), substr(lower(word), length(lower(first_char)) + 1))


def spaces_to_underscores(text: Column | str) -> Column:
    """Replace each ASCII space with an underscore."""
    return replace(text, lit(" "), lit("_"))


def canonicalize(
    text: Column, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map known variants to their canonical label, matching trimmed text case-insensitively.

    Unmatched values become ``default``, or are left unchanged if no default is given.
    """
    entries = [
        lit(item) for key, label in labels.items() for item in (key.lower(), label)
    ]
    label = try_element_at(create_map(*entries), lower(trim(text)))
    return coalesce(label, text if default is None else lit(default))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space, which is kept even if either is null."""
    return concat(coalesce(first_name, lit("")), lit(" "), coalesce(last_name, lit("")))


def split_list(text: Column | str, separator: str = ",") -> Column:
    """Split on a literal ``separator``, preserving whitespace and empty items."""
    return split(text, "".join(c if c.isalnum() else "\\" + c for c in separator))


def collate_ignore_case_and_accents(text: Column | str) -> Column:
    """Apply a collation in which ``Léma`` equals ``LEMA``; spaces remain significant."""
    return collate(text, "UNICODE_CI_AI")


def to_boolean(text: Column | str) -> Column:
    """Parse stripped ``true`` or ``false``, ignoring case; anything else, even ``yes``, is null."""
    boolean_map = create_map(lit("true"), lit(True), lit("false"), lit(False))
    return try_element_at(boolean_map, lower(strip(text)))
