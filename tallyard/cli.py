"""Command-line interface with one subcommand per job, from source files to published output."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.constraints import count_rows
from tallyard.plans.incremental.employees import upsert_employees
from tallyard.plans.incremental.history import load_client_files
from tallyard.plans.incremental.warehouse import append_workbooks
from tallyard.plans.indicators.build import REPORT_TABLES, build_reports, export_reports
from tallyard.plans.indicators.dictionaries import load_dictionaries
from tallyard.plans.indicators.facts import read_fact_dataset
from tallyard.plans.indicators.queries import read_roads
from tallyard.plans.indicators.reports import ReportSettings
from tallyard.plans.landing.conversions import avro_to_json, parquet_to_csv
from tallyard.plans.landing.job import land_sources
from tallyard.plans.warehouse.build import build_warehouse
from tallyard.plans.warehouse.queries import read_shop_records
from tallyard.session import build_session
from tallyard.sinks.datasets import write_parquet
from tallyard.sinks.store import TableStore
from tallyard.streaming import indicators, shops
from tallyard.streaming.runner import run_available_now, read_file_inbox, read_inbox

_PATH_ARG_HELP = {
    "clients": "folder or glob of fixed-width client files",
    "staff": "folder or glob of JSON staff files",
    "workbooks": "folder or glob of XLSX task workbooks",
    "facts": "Parquet dataset of indicator facts",
    "roads": "folder or glob of Avro road dictionaries",
    "indicators": "folder or glob of XML indicator dictionaries",
    "periods": "folder or glob of CSV period dictionaries",
    "source": "dataset to convert",
    "tables": "folder of standing Parquet tables",
    "inbox": "folder that XLSX files, or for other streams Parquet files, are moved into",
    "output": "where to write, on storage that the executors share",
}

# Stream name -> (job, table that defines its input schema, or None for raw files).
_STREAMS = {
    "workbooks": (shops.take_in_workbooks, None),
    "clients": (shops.land_clients, "client_lines"),
    "dim-client": (shops.maintain_dim_client, "client_lines"),
    "orders": (shops.append_order_facts, "task_rows"),
    "revenue": (indicators.maintain_revenue_report, "indicator_facts"),
    "running-totals": (indicators.append_running_totals, "indicator_facts"),
    "monthly-totals": (indicators.maintain_monthly_totals, "indicator_facts"),
}


def _run_land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land the repair shops' source files as Parquet with string columns."""
    return land_sources(spark, args.clients, args.workbooks, args.staff, args.output)


def _run_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from the source files."""
    sources = args.clients, args.staff, args.workbooks
    return count_rows(
        build_warehouse(spark, *sources, args.output, args.xlsx).read_all()
    )


def _run_append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append new workbooks to a published warehouse, loading any new staff and clients first."""
    store = TableStore(spark, args.output)
    return count_rows(append_workbooks(store, args.workbooks, args.staff, args.clients))


def _run_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load client files into the versioned history of names and licences."""
    store = TableStore(spark, args.output)
    load_client_files(store, args.clients)
    return count_rows(store.read_all())


def _run_upsert_staff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert staff files into the employee dimension of a published warehouse."""
    return (
        upsert_employees(TableStore(spark, args.output), args.staff)
        .groupBy("action")
        .count()
    )


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the four indicator reports."""
    settings = ReportSettings(
        **{f.name: getattr(args, f.name) for f in fields(ReportSettings)}
    )
    raw_facts = read_fact_dataset(spark, args.facts, args.date_pattern)
    facts = raw_facts.quarantine(f"{args.output}/quarantine_fact_files")
    store = build_reports(
        spark, facts, args.roads, args.indicators, args.output, settings
    )
    if args.xlsx:
        export_reports(store.read_all(REPORT_TABLES), args.xlsx)
    return count_rows(store.read_all())


def _run_dictionaries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the road, indicator and period lookup tables."""
    sources = args.roads, args.indicators, args.periods
    return count_rows(
        load_dictionaries(spark, *sources, args.output, args.road_format).read_all()
    )


def _run_parquet_to_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a Parquet dataset to CSV."""
    return count_rows({"records": parquet_to_csv(spark, args.source, args.output)})


def _run_avro_to_json(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert Avro to JSON Lines in OUTPUT/records. Unreadable files go to OUTPUT/quarantine."""
    output_paths = f"{args.output}/records", f"{args.output}/quarantine"
    return count_rows({"records": avro_to_json(spark, args.source, *output_paths)})


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process the files added to an inbox directory since the last run."""
    job, table = _STREAMS[args.name]
    static_dfs = []
    if args.name in ("orders", "revenue"):
        if not args.tables:
            raise SystemExit(f"The {args.name} stream needs --tables")
        if args.name == "orders":
            _, *static_dfs = read_shop_records(spark, args.tables)
        else:
            static_dfs = [read_roads(spark, args.tables)]
    if table:
        stream_df = read_inbox(spark, args.inbox, table, args.files_per_batch)
    else:
        stream_df = read_file_inbox(spark, args.inbox, args.files_per_batch)
    writer = job(stream_df, *static_dfs, args.output)
    if args.keep_running:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)
    return count_rows(
        TableStore(spark, args.output).read_all() or {"nothing yet": spark.range(0)}
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query on existing tables and write its result as Parquet."""
    return count_rows(
        {"result": write_parquet(args.name(spark, args.tables), args.output)}
    )


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    prefix, _, function_name = name.rpartition(".")
    module = prefix if prefix.startswith("steps.") else f"{prefix}.queries"
    try:
        return getattr(import_module(f"tallyard.plans.{module}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyard")
    parser.add_argument(
        "--master", help="Spark master; by default the one Spark is set up with"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_arg in (*path_args, "output"):
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    source_args = ("clients", "staff", "workbooks")
    add_command("land", _run_land, *source_args)
    warehouse = add_command("warehouse", _run_warehouse, *source_args)
    warehouse.add_argument("--xlsx", help="folder for a workbook per business date")
    append = add_command("append", _run_append, "workbooks")
    for optional_arg in ("clients", "staff"):
        append.add_argument(f"--{optional_arg}", help=_PATH_ARG_HELP[optional_arg])
    add_command("history", _run_history, "clients")
    add_command("upsert-staff", _run_upsert_staff, "staff")

    reports = add_command("reports", _run_reports, "facts", "roads", "indicators")
    reports.add_argument("--xlsx", help="folder for a workbook per road")
    reports.add_argument(
        "--date-pattern", help="pattern of dates that are text but not ISO"
    )
    for setting in fields(ReportSettings):
        is_multi_valued = isinstance(setting.default, tuple)
        reports.add_argument(
            f"--{setting.name.replace('_', '-')}",
            default=setting.default,
            type=str if is_multi_valued else type(setting.default),
            nargs="+" if is_multi_valued else None,
            help="default: %(default)s",
        )

    dictionaries = add_command(
        "dictionaries", _run_dictionaries, "roads", "indicators", "periods"
    )
    dictionaries.add_argument(
        "--road-format", choices=("avro", "json", "json-lines"), default="avro"
    )
    add_command("parquet-to-csv", _run_parquet_to_csv, "source")
    add_command("avro-to-json", _run_avro_to_json, "source")

    stream = add_command("stream", _run_stream, "inbox")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--tables", help=_PATH_ARG_HELP["tables"])
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--keep-running", action="store_true", help="wait for further files"
    )

    query = add_command("query", _run_query, "tables")
    examples = "such as quality.unmapped_codes or steps.values.zero_pad"
    query.add_argument("name", type=_resolve_query, help=examples)
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """Run a command in an existing session and return one row per table or dataset written."""
    args = _build_parser().parse_args(argv)
    return args.job(spark, args)


def main() -> None:
    args = _build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    with build_session(master=args.master) as spark:
        args.job(spark, args).show(truncate=False)
