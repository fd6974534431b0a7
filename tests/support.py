"""Helpers for comparing Spark results with SQL definitions and with plain Python."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.outputs import get_latest_published_run

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local SparkSession with its warehouse directory under ``base_dir``."""
    spark = build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected_rows = connection.execute(sql).fetchall()
        columns = [
            (name, str(data_type).lower())
            for name, data_type, *_ in connection.description
        ]
    columns = [
        (name, _SPARK_TYPE_NAMES.get(data_type, data_type))
        for name, data_type in columns
    ]
    assert actual_df.dtypes == columns, (actual_df.dtypes, columns)
    assert_same_rows(actual_df, expected_rows)


def assert_same_rows(
    actual_df: DataFrame, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    expected = expected.collect() if isinstance(expected, DataFrame) else expected
    expected_counts = Counter(map(tuple, expected))
    actual_counts = Counter(map(tuple, actual_df.collect()))
    extra, missing = (
        sorted(c.elements(), key=_row_sort_key)
        for c in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra rows {extra[:3]}, {len(missing)} missing rows {missing[:3]}"


def assert_same_rows_in_order(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match exactly, including their order."""
    assert list(map(tuple, actual_df.collect())) == list(expected)


def _row_sort_key(row: tuple) -> list:
    floats = [value for value in row if isinstance(value, float)]
    return [repr([value for value in row if not isinstance(value, float)]), floats]


def _rows_approx_equal(first: tuple, second: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(first, second, strict=True)
    )


def stored(spark: SparkSession, output_dir: Path | str, name: str) -> DataFrame:
    """Read the named Parquet output of the latest run published in ``output_dir``."""
    return spark.read.parquet(
        get_latest_published_run(spark, str(output_dir)).path(name)
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final AQE physical plan, without the initial plan sections."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    plan = plan.partition("\n+- == Initial Plan ==")[0]
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return its file scan's row count. The query must not shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def stop_before_commit(folder_name: str) -> Iterator[None]:
    """Inject a failure after data is written to the named table or output, before its commit."""
    original_commit = CommitLog.commit

    def failing_commit(log: CommitLog, commit_number: int, record: dict) -> None:
        if Path(log.path).name == folder_name:
            raise InterruptedError("stopped by the test")
        original_commit(log, commit_number, record)

    with mock.patch.object(CommitLog, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
