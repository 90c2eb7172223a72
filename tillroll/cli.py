"""Command-line interface: ``python -m tillroll``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import discover_batch_jobs
from tillroll.maintenance.bucketing import bucket_tables
from tillroll.maintenance.extract import diff_extracts, extract_table
from tillroll.reports.dialect import DialectError
from tillroll.session import build_session
from tillroll.sinks.report import Report
from tillroll.sinks.table import Table, store
from tillroll.sources.csv_files import stage_csv_files
from tillroll.sources.database import Database
from tillroll.sources.feeds import read_feed
from tillroll.sources.schemas import REPORT_SCHEMAS, SCHEMAS, SchemaError
from tillroll.sources.shop import Shop
from tillroll.streaming.orders import HourlyChanges, OverdueOrders, TransitTimes
from tillroll.streaming.payments import OrderBalances, PaymentImport
from tillroll.streaming.sales import StateSales
from tillroll.streaming.status import StatusCounts

STREAMS = {
    "status_counts": StatusCounts,
    "hourly_changes": HourlyChanges,
    "transit_times": TransitTimes,
    "overdue_orders": OverdueOrders,
    "state_sales": StateSales,
    "order_balances": OrderBalances,
    "import_payments": PaymentImport,
}


class UsageError(ValueError):
    """Raised when a command receives invalid arguments."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments or input tables exit with an error message instead of a traceback."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (UsageError, SchemaError, DialectError, FileNotFoundError) as error:
        parser.exit(2, f"tillroll: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Order analytics for an online marketplace."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _run_list)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job")
    run_parser.add_argument("parameters", nargs="*", metavar="NAME=VALUE")
    _add_source_options(run_parser)
    run_parser.add_argument(
        "--output", help="folder for the results; an analysis is only shown without it"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default 20)",
    )

    extract_parser = add_command("extract", _run_extract)
    extract_parser.add_argument(
        "--tables",
        nargs="+",
        choices=SCHEMAS,
        default=list(REPORT_SCHEMAS),
        metavar="TABLE",
    )
    _add_read_options(extract_parser)
    extract_parser.add_argument("--output", required=True)

    diff_parser = add_command("diff", _run_diff)
    diff_parser.add_argument("old", help="folder of the earlier extract")
    diff_parser.add_argument("new", help="folder of the later extract")
    diff_parser.add_argument("--output", required=True)

    stage_parser = add_command("stage", _run_stage)
    stage_parser.add_argument(
        "inbox", help="folder of files named <table>_<number>.csv"
    )
    stage_parser.add_argument("--output", required=True)

    bucket_parser = add_command("bucket", _run_bucket)
    bucket_parser.add_argument("namespace", help="catalog namespace for the new tables")
    _add_source_options(bucket_parser)
    bucket_parser.add_argument(
        "--buckets",
        type=int,
        required=True,
        help="aim at about 1 GB of items per bucket",
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files arrive under <table>/",
    )
    _add_source_options(stream_parser)
    stream_parser.add_argument("--output", required=True)
    stream_parser.add_argument(
        "--interval", help='such as "5 minutes"; without it the job catches up and ends'
    )
    stream_parser.add_argument(
        "--text-ids",
        action="store_true",
        help="the arriving ids are text, not integers",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: shuffle partitions)",
    )

    add_command("superseded", _run_superseded).add_argument(
        "folder", help="a table's or a report's folder"
    )
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--parquet", metavar="FOLDER", help="read <table>.parquet from this folder"
    )
    source_group.add_argument(
        "--stored",
        metavar="FOLDER",
        help="read what extract, stage or an import stored there",
    )
    source_group.add_argument(
        "--catalog", metavar="NAMESPACE", help="read tables of the session's catalog"
    )
    source_group.add_argument(
        "--database",
        action="store_true",
        help="read the database that the DB_* variables name",
    )
    _add_read_options(parser)


def _add_read_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--names",
        type=Path,
        metavar="FILE",
        help="JSON map from declared names to the source's own",
    )
    parser.add_argument(
        "--slices",
        type=int,
        default=4,
        help="database connections per table (default 4)",
    )


def _run_list(arguments: argparse.Namespace) -> None:
    """List the batch jobs with their parameters."""
    for name, job in discover_batch_jobs().items():
        defaults = " ".join(
            f"{key}={value.default}" for key, value in _get_cli_parameters(job).items()
        )
        print(
            f"{name} {defaults}".rstrip(),
            inspect.getdoc(job).partition("\n")[0].replace("``", ""),
            sep="\n    ",
        )


def _run(arguments: argparse.Namespace) -> None:
    """Run a batch job."""
    job = discover_batch_jobs().get(arguments.job)
    if job is None:
        raise UsageError(f"there is no job {arguments.job}; 'tillroll list' names them")
    parameters = _parse_parameters(arguments.parameters, _get_cli_parameters(job))
    output_parameter = inspect.signature(job).parameters.get("output")
    if output_parameter:
        if output_parameter.default is output_parameter.empty and not arguments.output:
            raise UsageError(f"{arguments.job} needs --output")
        parameters["output"] = arguments.output
    spark = build_session()
    result_df = job(spark, _open_source(spark, arguments), **parameters)
    if arguments.output and not output_parameter:
        result_df = store(result_df, f"{arguments.output}/{arguments.job}")
    if arguments.show:
        result_df.show(arguments.show, truncate=60)


def _run_extract(arguments: argparse.Namespace) -> None:
    """Extract tables from the database configured by the DB_* variables."""
    spark = build_session()
    database = Database.from_settings()
    for table in arguments.tables:
        extracted_df = extract_table(
            spark,
            database,
            table,
            arguments.output,
            arguments.slices,
            _load_name_mapping(arguments),
        )
        print(f"{table}: {extracted_df.count()} rows")


def _run_diff(arguments: argparse.Namespace) -> None:
    """Find the orders that were added, removed or changed between two extracts."""
    spark = build_session()
    old_df, new_df = (
        Shop.from_tables(spark, folder).orders
        for folder in (arguments.old, arguments.new)
    )
    diff_extracts(old_df, new_df, arguments.output).groupBy("op").count().orderBy(
        "op"
    ).show()


def _run_stage(arguments: argparse.Namespace) -> None:
    """Stage new CSV files with line numbers for the import jobs."""
    print(
        f"{stage_csv_files(build_session(), arguments.inbox, arguments.output).count()} new lines"
    )


def _run_bucket(arguments: argparse.Namespace) -> None:
    """Copy the report tables into the catalog, bucketed by their keys."""
    spark = build_session()
    bucket_tables(
        spark, _open_source(spark, arguments), arguments.namespace, arguments.buckets
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    spark = build_session()
    output_path = f"{arguments.output}/{arguments.job}"
    job = STREAMS[arguments.job](
        spark, output_path, arguments.interval, arguments.state_partitions
    )

    def read_stream(table: str) -> DataFrame:
        return read_feed(
            spark, f"{arguments.inbox}/{table}", table, text_ids=arguments.text_ids
        )

    # Open only the inputs that the job's ``start`` method declares as parameters.
    input_factories = {
        "changes": lambda: read_stream("shop_order_changes"),
        "items": lambda: read_stream("shop_items"),
        "payments": lambda: read_stream("shop_payments"),
        "lines": lambda: read_stream("shop_import_lines"),
        "shop": lambda: _open_source(spark, arguments),
        "orders": lambda: _open_source(spark, arguments).orders,
        "text_ids": lambda: arguments.text_ids,
    }
    required_inputs = (
        inspect.signature(job.start).parameters.keys() & input_factories.keys()
    )
    job.start(
        **{name: input_factories[name]() for name in required_inputs}
    ).awaitTermination()
    job.read().show(truncate=60)


def _run_superseded(arguments: argparse.Namespace) -> None:
    """Print the data folders that are no longer in use, for a retention job to remove."""
    spark = build_session()
    table = Table(spark, arguments.folder)
    for folder in (
        table if table.current() else Report(spark, arguments.folder)
    ).superseded():
        print(folder)


def _open_source(spark: SparkSession, arguments: argparse.Namespace) -> Shop:
    if arguments.parquet:
        return Shop.from_folder(spark, arguments.parquet, _load_name_mapping(arguments))
    if arguments.stored:
        return Shop.from_tables(spark, arguments.stored)
    if arguments.catalog:
        return Shop.from_catalog(
            spark, arguments.catalog, _load_name_mapping(arguments)
        )
    if arguments.database:
        return Shop.from_database(
            spark,
            Database.from_settings(),
            _load_name_mapping(arguments),
            arguments.slices,
        )
    raise UsageError(
        "name the source with --parquet, --stored, --catalog or --database"
    )


def _load_name_mapping(arguments: argparse.Namespace) -> dict[str, str]:
    return (
        json.loads(arguments.names.read_text(encoding="utf-8"))
        if arguments.names
        else {}
    )


def _get_cli_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job parameters that can be set from the command line.

    Keyword-only parameters are excluded because they take another job's output.
    """
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in ("spark", "source", "output")
        and parameter.kind is not parameter.KEYWORD_ONLY
    }


def _parse_parameters(
    pairs: Sequence[str], cli_parameters: Mapping[str, inspect.Parameter]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs using each parameter's type annotation. Sequences are comma-separated."""
    converters = {
        "int": int,
        "float": float,
        "bool": lambda text: bool(["false", "true"].index(text.lower())),
        "Sequence[str]": lambda text: [part for part in text.split(",") if part],
    }
    parameters = {}
    for name, has_value, text in (pair.partition("=") for pair in pairs):
        if not has_value or name not in cli_parameters:
            raise UsageError(
                f"expected NAME=VALUE with a name among: {', '.join(cli_parameters) or '(none)'}"
            )
        try:
            parameters[name] = converters.get(cli_parameters[name].annotation, str)(
                text
            )
        except ValueError as error:
            raise UsageError(
                f"{name} must be of type {cli_parameters[name].annotation}"
            ) from error
    return parameters
