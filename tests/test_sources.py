"""Test file round trips and the consistency of stored results across failures and reruns."""

import datetime
import os
import random
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tallyhouse.sources import csv_files
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.clustered import partition_filter, write_clustered
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.outputs import get_latest_published_run, publishing
from tallyhouse.sources.scratch import CHECKPOINT_DIR_CONFIG_KEY, new_scratch_path
from tallyhouse.sources.tables import Table
from tests.support import assert_same_rows

COUNTS = Table("counts", {"id": "int", "n": "int"})


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "夜",
        "a",
        "N/A",
    ]
    strings = [None, *["".join(rng.choices(tokens, k=n % 6 + 1)) for n in range(2000)]]
    timestamp = datetime.datetime(1, 2, 3, 4, 5, 6)
    rows = [(value, Decimal("-0.50"), timestamp, value) for value in strings] + [
        (None,) * 4
    ]
    df = spark.createDataFrame(
        rows, "a string, b decimal(9,2), c timestamp_ntz, d string"
    )
    with publishing(spark, str(tmp_path)) as run:
        assert_same_rows(run.write_csv("cells", df), rows)


def test_csv_headers_are_preserved(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ' order ID,a.b\n1,"x\ny"\n order ID,a.b\n', "utf-8-sig"
    )
    df = csv_files.read_csv(spark, str(tmp_path))
    assert df.columns == [" order ID", "a.b"]
    assert_same_rows(df, [("1", "x\ny"), (" order ID", "a.b")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_in_lf_and_crlf_files(spark, tmp_path, line_end):
    values = ["a\r\nb", "a\nb", "a\rb", "\r\n", "ends\r", "plain"]
    lines = ["x,y", *[f'"{value}","{value}"' for value in values], "bare,bare", "none,"]
    (tmp_path / "a.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    expected = [(value, value) for value in [*values, "bare"]] + [("none", None)]
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_rows_are_detected_despite_column_pruning(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text("id,amount,note\n1,5,web\n2,1,350.00,web\n3,7")
    lines_df = csv_files.read_lines(spark, str(tmp_path), multiline=multiline)
    assert_same_rows(csv_files.filter_valid_lines(lines_df).select("amount"), [("5",)])
    malformed_df = csv_files.filter_malformed_lines(lines_df).select("raw_row")
    assert_same_rows(malformed_df, [("2,1,350.00,web",), ("3,7",)])
    with pytest.raises(Exception, match="Wrong number of fields"):
        csv_files.read_csv(spark, str(tmp_path), multiline=multiline).count()


def test_duplicate_header_names_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("amount,Amount\n1,2\n")
    with pytest.raises(ValueError, match="repeated"):
        csv_files.read_csv(spark, str(tmp_path))


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="header"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


def test_failed_run_leaves_published_output_unchanged(spark, tmp_path):
    def publish(row_count, fail=False):
        with publishing(spark, str(tmp_path)) as run:
            run.write_table("rows", spark.range(row_count))
            if fail:
                raise InterruptedError

    def count_published_rows():
        return spark.read.parquet(
            get_latest_published_run(spark, str(tmp_path)).path("rows")
        ).count()

    with pytest.raises(FileNotFoundError):
        count_published_rows()
    publish(1)
    with pytest.raises(InterruptedError):
        publish(2, fail=True)
    assert count_published_rows() == 1
    publish(3)
    assert count_published_rows() == 3

    with publishing(spark, str(tmp_path)) as uncommitted_run:
        uncommitted_run.write_table("rows", spark.range(4))
        obsolete_paths = CommitLog(spark, str(tmp_path)).obsolete()
    assert sorted(
        spark.read.parquet(f"{path}/rows").count() for path in obsolete_paths
    ) == [1, 2]


def test_concurrent_writer_fails_on_commit_conflict(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another writer"):
        with publishing(spark, str(tmp_path)), publishing(spark, str(tmp_path)):
            pass


def test_write_clustered_supports_arbitrary_partition_values(spark, tmp_path):
    regions = ["Léma", "LÉMA", "Lèma", "a/b=c", "007", "é" * 255]
    regions += ["__HIVE_DEFAULT_PARTITION__", None]
    rows = [(region, n) for region in regions for n in (3, 1, 2)]
    df = spark.createDataFrame(rows, "region string, n int")
    clustered_df = write_clustered(df, str(tmp_path / "rows"), "region", ["n"])
    assert_same_rows(clustered_df.select("region", "n"), rows)
    assert len(list(tmp_path.glob("rows/folder=*"))) == len(regions)
    for region in ("LÉMA", None):
        assert_same_rows(
            clustered_df.filter(partition_filter(region)).select("region"),
            [(region,)] * 3,
        )


def test_catalog_resolves_relative_table_path(spark, tmp_path):
    with publishing(spark, os.path.relpath(tmp_path / "with space")) as run:
        run.write_table("counts", spark.sql("SELECT 1 AS id, 2 AS n"))
    database = Database.create(spark, "nearby", run.folder)
    database.recreate_table(COUNTS, run.path("counts"))
    assert_same_rows(database.read(COUNTS), [(1, 2)])


def test_recreate_table_does_not_drop_managed_table(spark, tmp_path):
    database = Database.create(spark, "guarded", str(tmp_path))
    spark.range(3).write.saveAsTable("guarded.counts")
    with pytest.raises(ValueError, match="external"):
        database.recreate_table(COUNTS, str(tmp_path / "elsewhere"))
    assert database.read(COUNTS).count() == 3


def test_scratch_path_requires_shared_storage_on_cluster():
    def make_stub_session(conf):
        spark_context = SimpleNamespace(
            master="yarn", applicationId="a1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    path = new_scratch_path(
        make_stub_session({CHECKPOINT_DIR_CONFIG_KEY: "hdfs:///shared/"}), "step"
    )
    assert path.startswith("hdfs:///shared/tallyhouse-a1/step-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        new_scratch_path(make_stub_session({}), "step")
