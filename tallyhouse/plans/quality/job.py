"""CSV import with schema inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.joins import union_with_source_label
from tallyhouse.operators.profiling import infer_types, cast_to_inferred_types
from tallyhouse.sources.csv_files import read_lines
from tallyhouse.sources.outputs import publishing


def run_csv_import(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    output: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Publish named CSV inputs as typed tables, and return the inferred types.

    Rows with the wrong number of fields are written under ``quarantine``.
    """

    def read_and_quarantine(name: str) -> DataFrame:
        lines = read_lines(spark, csv_paths[name], multiline=multiline)
        return run.set_aside_malformed(lines, f"quarantine/{name}")

    with publishing(spark, output) as run:
        raw_tables = dict(
            zip(csv_paths, run_concurrently(spark, read_and_quarantine, csv_paths))
        )
        types_by_table = {name: infer_types(df) for name, df in raw_tables.items()}
        inferred_types = run.write_table(
            "inferred_types", union_with_source_label("table_name", types_by_table)
        )
        run.write_tables(
            {
                f"{name}.parquet": cast_to_inferred_types(
                    df, inferred_types.filter(col("table_name") == name)
                )
                for name, df in raw_tables.items()
            }
        )
    return inferred_types
