"""Command-line interface: ``tallyhouse <job> --input ... --output ...``.

Each command's options are passed to its job function as keyword arguments, keyed by ``dest``.
Unspecified options are omitted so that the function's own defaults apply.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.charts import queries as charts
from tallyhouse.plans.charts.job import run_chart_reports
from tallyhouse.plans.logistics import queries as logistics
from tallyhouse.plans.logistics.job import run_logistics_reports
from tallyhouse.plans.orders import jobs as order_jobs
from tallyhouse.plans.orders import queries as orders
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.quality.job import run_csv_import
from tallyhouse.plans.sales import queries as sales
from tallyhouse.plans.sales.job import run_sales_reports
from tallyhouse.plans.supply import jobs as supply_jobs
from tallyhouse.plans.supply import queries as supply
from tallyhouse.session import build_session
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.outputs import publishing
from tallyhouse.streaming.jobs import STREAMS, run_stream

REPORTS = {
    f"{module.__package__.rpartition('.')[2]}.{name}": query
    for module in (sales, supply, logistics, orders, charts, quality)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_report(
    spark: SparkSession, name: str, data_dir: str, output: str, **options
) -> DataFrame:
    """Publish one report as ``result``, with any additional outputs under ``details``.

    Options that the report does not support raise an error.
    """
    query = REPORTS[name]
    query_params = inspect.signature(query).parameters
    if unknown_options := sorted(options.keys() - query_params.keys()):
        raise ValueError(
            f"The report {name} does not take {', '.join(unknown_options)}"
        )
    if "output" in query_params:
        options["output"] = f"{output}/details"
    result_df = query(spark, data_dir, **options)
    with publishing(spark, output) as run:
        return run.write_table("result", result_df)


def list_obsolete(spark: SparkSession, output: str) -> None:
    """Print the directories that an output or stored table no longer references."""
    for path in CommitLog(spark, output).obsolete():
        print(path)


class _NamedPaths(argparse.Action):
    """Collects ``NAME=PATH`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=PATH")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    parquet_input = {"dest": "data_dir", "help": "folder of Parquet tables"}
    csv_input = {"dest": "csv_path", "help": "CSV file or folder"}
    named_csv_input = {
        "dest": "csv_paths",
        "nargs": "+",
        "metavar": "NAME=PATH",
        "action": _NamedPaths,
    }

    def add_command(
        name: str, job: Callable, input_spec: dict | None
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        if input_spec:
            subparser.add_argument("--input", required=True, **input_spec)
        if input_spec in (csv_input, named_csv_input):
            subparser.add_argument(
                "--no-line-breaks",
                dest="multiline",
                action="store_false",
                help="no cell holds a line break, so large files can be split over tasks",
            )
        subparser.add_argument("--output", required=True, help="folder to publish in")
        return subparser

    subparser = add_command("sales", run_sales_reports, parquet_input)
    subparser.add_argument("--database")
    subparser.add_argument("--ignore-case", action="store_true")
    subparser.add_argument("--year", type=int)
    subparser.add_argument("--status")
    subparser.add_argument("--threshold", type=Decimal)

    add_command("supply-stage", supply_jobs.run_stage_load, csv_input)
    add_command(
        "supply-warehouse", supply_jobs.run_warehouse_load, csv_input
    ).add_argument("--database")
    add_command("supply-merge", supply_jobs.run_merge, csv_input).add_argument(
        "--delivery", required=True
    )
    add_command("supply-upsert", supply_jobs.run_upsert, csv_input).add_argument(
        "--delivery", required=True
    )

    subparser = add_command("logistics", run_logistics_reports, parquet_input)
    subparser.add_argument("--year", type=int)
    subparser.add_argument("--ignore-case", action="store_true")

    add_command("orders-strict", order_jobs.run_strict, csv_input).add_argument(
        "--top", type=int
    )
    add_command("orders-dedup", order_jobs.run_dedup, csv_input)
    add_command("orders-dedup-reports", order_jobs.run_dedup_reports, None)
    add_command("orders-combine", order_jobs.run_combine, named_csv_input)
    add_command("orders-register", order_jobs.run_register, csv_input)

    subparser = add_command("charts", run_chart_reports, csv_input)
    subparser.add_argument("--countries", nargs="+")
    subparser.add_argument("--artist")
    subparser.add_argument("--export-cleaned", action="store_true")
    subparser.add_argument("--stop-on-unreadable", action="store_true")

    add_command("import-csv", run_csv_import, named_csv_input)

    subparser = add_command("report", run_report, parquet_input)
    subparser.add_argument("name", choices=sorted(REPORTS))
    subparser.add_argument("--year", type=int)
    subparser.add_argument("--status")
    subparser.add_argument("--threshold", type=Decimal)
    subparser.add_argument("--min-orders", type=int)
    subparser.add_argument("--top", dest="k", type=int)
    subparser.add_argument("--countries", nargs="+")
    subparser.add_argument("--artist")

    subparser = add_command("stream", run_stream, parquet_input)
    subparser.add_argument("name", choices=sorted(STREAMS))
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--csv-encoding", help="read CSV files, in UTF-8 or ISO-8859-1"
    )

    add_command("obsolete", list_obsolete, None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_df = job(build_session(f"tallyhouse {job.__name__}"), **options)
    if result_df is not None:
        result_df.show(truncate=40)
