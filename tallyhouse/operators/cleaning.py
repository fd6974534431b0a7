"""Header normalization and column cleaning for files without a strict schema."""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

Rule = Callable[[str], Column]


def normalize_headers(
    df: DataFrame,
    *,
    title: bool = False,
    strip: bool = False,
    underscore: bool = False,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Normalize column names with the enabled options, then apply any matching ``renames``.

    Raises ``ValueError`` if two resulting names are equal ignoring case, since Spark resolves
    column names case-insensitively.
    """

    def normalize_name(name: str) -> str:
        name = name.title() if title else name
        name = name.strip() if strip else name
        name = name.replace(" ", "_") if underscore else name
        return (renames or {}).get(name, name)

    names = [normalize_name(name) for name in df.columns]
    name_counts = Counter(name.lower() for name in names)
    colliding = [
        old for old, new in zip(df.columns, names) if name_counts[new.lower()] > 1
    ]
    if colliding:
        raise ValueError(f"Headers collide once normalized: {colliding}")
    return df.toDF(*names)


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply each cleaning rule to its column in a single projection.

    Rules are keyed by lowercase column name. Rules for missing columns are skipped.
    """
    matched_cols = [name for name in df.columns if name.lower() in rules]
    return df.withColumns({name: rules[name.lower()](name) for name in matched_cols})
