"""Tests for CLI argument parsing and job dispatch."""

import inspect

import pytest

from tallyhouse import cli
from tallyhouse.definitions import load_definition
from tallyhouse.plans.supply.extract import EXTRACT
from tests.made_up import generate_edge_case_tables, write_csv_file
from tests.support import assert_matches_sql, assert_same_rows, stored


@pytest.mark.parametrize(
    "command",
    [
        "sales --input i --database d --year 2024 --status Pending --threshold 9.5",
        "supply-stage --input i",
        "supply-warehouse --input i --database d",
        "supply-merge --input i --delivery monday",
        "supply-upsert --input i --delivery monday",
        "logistics --input i --year 2024",
        "orders-strict --input i --top 3",
        "orders-dedup --input i",
        "orders-dedup-reports",
        "orders-combine --input a=i b=j",
        "orders-register --input i",
        "charts --input i --countries US DE --artist A --export-cleaned --stop-on-unreadable",
        "import-csv --input a=i",
        "obsolete",
        "report sales.top_products --input i",
        "stream products --input i --every 1m --files-per-batch 2",
    ],
)
def test_parsed_options_match_job_signature(command):
    reads_csv = (
        command.startswith(("supply", "orders", "charts", "import"))
        and "input" in command
    )
    common_args = ["--output", "o", *["--no-line-breaks"] * reads_csv]
    options = vars(cli.build_parser().parse_args([*command.split(), *common_args]))
    inspect.signature(options.pop("job")).bind("session", **options)


def test_job_publishes_outputs_and_prints_result(spark, awkward_data, tmp_path, capsys):
    cli.main(["logistics", "--input", awkward_data, "--output", str(tmp_path)])
    assert "on_time_percent" in capsys.readouterr().out
    for name in ("warehouse_kpis", "driver_scorecard", "promise_kpis", "daily_backlog"):
        assert_matches_sql(
            stored(spark, tmp_path, name), awkward_data, load_definition(name)
        )


def test_report_runs_by_name(spark, awkward_data, tmp_path):
    path_args = ["--input", awkward_data, "--output", str(tmp_path)]
    cli.main(["report", "quality.foreign_key_faults", *path_args])
    result_df = stored(spark, tmp_path, "result")
    assert_matches_sql(result_df, awkward_data, load_definition("foreign_key_faults"))
    assert not stored(spark, tmp_path / "details", "routes.shipment_id").isEmpty()


def test_report_accepts_only_supported_parameters(spark, awkward_data, tmp_path):
    path_args = ["--input", awkward_data, "--output", str(tmp_path)]
    cli.main(
        [
            "report",
            "charts.top_songs_by_country",
            *path_args,
            "--countries",
            "DE",
            "--top",
            "2",
        ]
    )
    assert_same_rows(stored(spark, tmp_path, "result").select("country"), [("DE",)] * 2)
    cli.main(["report", "sales.category_share", *path_args, "--year", "2024"])
    previous_year_sql = load_definition("category_share").replace("2025", "2024")
    assert_matches_sql(
        stored(spark, tmp_path, "result"), awkward_data, previous_year_sql
    )
    with pytest.raises(ValueError, match="does not take year"):
        cli.main(["report", "sales.missing_email", *path_args, "--year", "2024"])


def test_supply_merge_runs_quality_checks(spark, tmp_path):
    csv_path = write_csv_file(
        tmp_path / "in.csv", ["h"], generate_edge_case_tables()[EXTRACT.name], "latin-1"
    )
    path_args = ["--input", csv_path, "--output", f"{tmp_path}/out"]
    cli.main(["supply-merge", *path_args, "--delivery", "one"])
    assert stored(spark, tmp_path / "out/checks", "items_without_order").isEmpty()


def test_import_csv_infers_schema(spark, tmp_path):
    csv_path = write_csv_file(
        tmp_path / "in.csv", ["unit price", "n"], [("1.5", "N/A"), ("2", "3")]
    )
    cli.main(
        ["import-csv", "--input", f"prices={csv_path}", "--output", f"{tmp_path}/out"]
    )
    assert_same_rows(
        stored(spark, tmp_path / "out", "prices.parquet"), [(1.5, None), (2.0, 3)]
    )
