"""Audit of the outcome of every raw order under both cleaning policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.plans.orders import cleaning
from tallyhouse.plans.orders.reports import total_amount
from tallyhouse.sources.scratch import materialize

KEPT = "kept"


def compute_cleaning_outcomes(raw: DataFrame) -> DataFrame:
    """Return each row once per ``policy`` with ``outcome``, ``amount`` and, if dropped, ``raw``."""
    string_cols = [
        name
        for name, data_type in cleaning.CLEANED_ORDERS.columns.items()
        if data_type == "string"
    ]
    strict_values = struct(
        *[cleaning.strict_text(name).alias(name) for name in string_cols]
    )
    strict_reasons = {
        f"strictly.{name}" if name in string_cols else name: reason
        for name, reason in cleaning.STRICT_REJECT_REASONS.items()
    }
    validated = cleaning.validate_lenient(
        raw.withColumn("strictly", strict_values)
    ).withColumns(
        {
            "strict": cleaning.first_reject_reason(strict_reasons),
            "line": monotonically_increasing_id(),
        }
    )
    # The generated line ids only distinguish duplicates, and are stable once materialized.
    validated = materialize(validated.drop("strictly"))

    valid_groups = validated.filter("fault IS NULL").groupBy(raw.columns)
    group_counts = valid_groups.agg(
        F.min("line").alias("original"), count("*").alias("copies")
    )
    joined = join_null_safe(
        validated, group_counts.filter("copies > 1"), raw.columns, "left"
    )
    duplicate_reason = when(col("line") != col("original"), "duplicate")
    outcomes = joined.withColumn("lenient", coalesce("fault", duplicate_reason))
    unpivoted = outcomes.unpivot(
        ["amount", "raw"], ["strict", "lenient"], "policy", "outcome"
    )
    raw_if_dropped = when(col("outcome").isNotNull(), col("raw"))
    return unpivoted.withColumn("raw", raw_if_dropped).fillna({"outcome": KEPT})


def get_dropped_rows(outcomes: DataFrame) -> DataFrame:
    """Return the raw rows dropped by each policy, with the reject reason."""
    return outcomes.filter(col("outcome") != KEPT).select("policy", "outcome", "raw.*")


def summary(outcomes: DataFrame) -> DataFrame:
    """Return the row count and total amount per policy and outcome."""
    return outcomes.groupBy("policy", "outcome").agg(
        count("*").alias("row_count"), total_amount().alias("amount")
    )
