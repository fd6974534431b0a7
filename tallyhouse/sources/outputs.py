"""Publish all outputs of a job atomically.

Each run writes to its own subdirectory of the output directory and is published on completion.
A rerun replaces the visible output without duplicating it, and a failed run leaves it unchanged.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.commits import CommitLog, generate_folder_name
from tallyhouse.sources.csv_files import (
    filter_malformed_lines,
    read_typed_csv,
    filter_valid_lines,
    write_csv,
)
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import write_table


@dataclass(frozen=True)
class Run:
    """The output directory of one run. Write methods return DataFrames backed by stored data."""

    spark: SparkSession
    folder: str

    @property
    def output(self) -> str:
        """The parent directory containing all runs of this job."""
        return self.folder.rpartition("/")[0]

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write one output as Parquet."""
        return write_table(df, self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write one output as CSV with a header."""
        write_csv(df, self.path(name))
        return read_typed_csv(self.spark, self.path(name), df.schema)

    def set_aside_malformed(self, df: DataFrame, name: str = "quarantine") -> DataFrame:
        """Parse CSV lines once, quarantine the malformed ones, and return the valid rows."""
        df = materialize(df)
        self.write_table(name, filter_malformed_lines(df))
        return filter_valid_lines(df)

    def write_tables(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent outputs concurrently as Parquet."""
        return self._write_each(self.write_table, outputs)

    def write_csvs(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent outputs concurrently as CSV."""
        return self._write_each(self.write_csv, outputs)

    def _write_each(
        self,
        write: Callable[[str, DataFrame], DataFrame],
        outputs: Mapping[str, DataFrame],
    ) -> dict[str, DataFrame]:
        written_dfs = run_concurrently(
            self.spark, lambda name: write(name, outputs[name]), outputs
        )
        return dict(zip(outputs, written_dfs))


@contextmanager
def publishing(spark: SparkSession, output: str | None) -> Iterator[Run]:
    """Start a run in ``output``, or in scratch space if None; publish it if the block succeeds."""
    output = output or new_scratch_path(spark, "output")
    commit_log = CommitLog(spark, output)
    version = commit_log.latest()[0] + 1
    folder_name = generate_folder_name(version)
    yield Run(spark, f"{output}/{folder_name}")
    commit_log.commit(version, {"live": [folder_name]})


def get_latest_published_run(spark: SparkSession, output: str) -> Run:
    """Return the most recently published run in ``output``."""
    _, commit = CommitLog(spark, output).latest()
    if not commit:
        raise FileNotFoundError(f"No run has been published in {output}")
    return Run(spark, f"{output}/{commit['live'][0]}")
