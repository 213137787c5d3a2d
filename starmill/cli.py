"""Run the warehouse from the command line."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.jobs import JOBS
from starmill.plans.refresh import rebuild_from_bronze, refresh_warehouse
from starmill.quality.suites import check_bronze, check_gold, check_silver
from starmill.session import build_session
from starmill.sources.layers import LoadRefused
from starmill.sources.warehouse import Warehouse

QUALITY_SUITES = {"bronze": check_bronze, "silver": check_silver, "gold": check_gold}
PREFIX_HELP = (
    "what goes before the schema names bronze, silver and gold in Spark's catalog"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if the load is rejected."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "run":
        try:
            inspect.signature(JOBS[arguments.job]).bind(
                None, arguments.source, **dict(arguments.options)
            )
        except TypeError as error:
            parser.error(f"{arguments.job} {error}")
    if arguments.command == "jobs":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return 0

    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        result_df = arguments.action(spark, arguments)
    except LoadRefused as error:
        print(f"Refused: {error}", file=sys.stderr)
        return 1
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=False)
    return 0


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into all three layers, and show the gold quality counts."""
    options = {
        "as_of": arguments.as_of,
        "catalog_prefix": arguments.catalog,
        "multi_line": arguments.multi_line,
    }
    return refresh_warehouse(
        spark, arguments.source_folder, arguments.warehouse, **options
    )


def _rebuild(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Reload silver and gold from the stored bronze layer."""
    return rebuild_from_bronze(_load_warehouse(spark, arguments), arguments.as_of)


def _check(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the quality suite of a stored layer."""
    return QUALITY_SUITES[arguments.layer](_load_warehouse(spark, arguments))


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Query the tables by their names, such as bronze.crm_cust_info or gold.fact_sales."""
    _load_warehouse(spark, arguments).register(arguments.catalog)
    return spark.sql(arguments.query)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show the row counts, timings and errors of past loads, newest first."""
    return (
        Warehouse(spark, arguments.warehouse)
        .audit.read()
        .orderBy("ended", ascending=False)
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run one job on a warehouse or on a folder of raw Parquet tables."""
    return JOBS[arguments.job](spark, arguments.source, **dict(arguments.options))


def _load_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.exists():
        raise SystemExit(f"Nothing has been loaded at {arguments.warehouse}.")
    return warehouse


def _parse_option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    for parse in (int, float, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")

    def add_cmd(name: str, action, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--master", help="Spark master; by default the one configured"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to show (default: 20)",
        )
        return subparser

    refresh = add_cmd("refresh", _refresh, "source_folder", "warehouse")
    refresh.add_argument("--catalog", metavar="PREFIX", help=PREFIX_HELP)
    refresh.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    for load in (refresh, add_cmd("rebuild", _rebuild, "warehouse")):
        load.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="later birthdates are cleared (default: today)",
        )
    add_cmd("check", _check, "warehouse").add_argument("layer", choices=QUALITY_SUITES)
    add_cmd("sql", _sql, "warehouse", "query").add_argument(
        "--catalog", default="", metavar="PREFIX", help=PREFIX_HELP
    )
    add_cmd("audit", _audit, "warehouse")
    run = add_cmd("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("source")
    run.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="further arguments of the job",
    )
    return parser
