"""Load feeds, publish marts, run streams and answer lookups from the command line."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from saverscope.jobs import backfills, loads, publishing, runs
from saverscope.operators.merge import Precedence
from saverscope.plans.lookups.routes import (
    CATALOG_ROUTE,
    NOT_FOUND,
    PARAMETER_TYPES,
    ROUTES,
)
from saverscope.plans.lookups.serving import RequestError, lookup
from saverscope.queries import READ_ONLY_QUERIES
from saverscope.session import build_session, build_local_settings
from saverscope.sources.inputs import InputFolder, Tables, read_gold_csv_files
from saverscope.sources.responses import FEEDS, GOLD_CSV
from saverscope.sources.warehouse import MissingTable, Warehouse
from saverscope.streaming import boards, ingest, ledgers
from saverscope.streaming.runner import Pace

logger = logging.getLogger(__name__)

EXIT_USAGE = 2
EXIT_RULES_FAILED = 3
EXIT_REQUEST_REFUSED = 4

STREAMS = {
    "refresh": ingest.start_refresh,
    "fx-upsert": ingest.start_fx_upsert,
    "latest-rates": boards.start_latest_rates,
    "monthly-averages": boards.start_monthly_averages,
    "index-monitor": boards.start_index_monitor,
    "gold-pricing": ledgers.start_gold_pricing,
    "feed-health": ledgers.start_feed_health,
}

_PARSERS = {"string": str, "date": date.fromisoformat, "bigint": int}

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def initial_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the five stored tables and fill them from the landed history."""
    backfills.initial_backfill(warehouse, backfills.between(args.start, args.end))


def backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the landed history of all daily series from one date through another."""
    backfills.backfill(warehouse, backfills.between(args.start, args.end))


def fill_gaps(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the landed history for date ranges per series: by default, the gaps that they have."""
    if args.ranges:
        ranges = warehouse.spark.read.schema(backfills.RANGES_SCHEMA).parquet(
            args.ranges
        )
        backfills.backfill(warehouse, backfills.within(ranges))
    else:
        backfills.backfill(warehouse, backfills.plan_gap_backfill(warehouse))


def daily_run(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Load new daily and annual responses, sparing newer corrections, and refresh the marts."""
    return EXIT_RULES_FAILED if runs.incremental_daily_run(warehouse) else 0


def daily_refresh(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Load all daily and annual responses, rebuild the marts and check their quality."""
    return EXIT_RULES_FAILED if runs.daily_refresh(warehouse, args.precedence) else 0


def rerun_day(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load one day of FX, gold and index responses and rebuild the marts."""
    runs.rerun_single_day(warehouse, args.run_date, args.days_back, args.precedence)


def load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the landed responses of some feeds."""
    feeds = [feed for feed in FEEDS if feed.name in args.feeds]
    dates = backfills.between(args.start, args.end)
    loads.load_responses(
        warehouse, warehouse.read("feed_responses"), feeds, args.precedence, dates
    )


def load_gold_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load downloaded CSV files of gold history."""
    files = read_gold_csv_files(warehouse.spark, args.path)
    loads.load_responses(warehouse, files, [GOLD_CSV], args.precedence)


def load_quotes(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the flattened FX quotes into the exchange rates."""
    loads.load_quotes(warehouse, warehouse.read("fx_quotes"), args.precedence)


def screen_responses(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Validate every landed response and quarantine the bad ones, without loading any."""
    loads.publish_response_outcomes(warehouse, warehouse.read("feed_responses"))


def build_marts(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild and publish the nine marts."""
    publishing.publish_marts(warehouse)


def check(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the quality rules on the cleaned series and the published marts."""
    return EXIT_RULES_FAILED if publishing.run_quality_checks(warehouse) else 0


def stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Start or resume a stream."""
    STREAMS[args.name](
        warehouse, Pace(args.files_per_batch, args.interval)
    ).awaitTermination()


def ask(tables: Tables, args: argparse.Namespace) -> int:
    """Answer one read request, as JSON lines."""
    parameters = {name: getattr(args, name) for name in PARAMETER_TYPES}
    try:
        rows = lookup(tables, args.route, **parameters).collect()
        if not rows:
            raise RequestError(NOT_FOUND)
    except RequestError as refusal:
        logger.error("Request refused: %s", refusal)
        return EXIT_REQUEST_REFUSED
    for row in rows:
        print(json.dumps(row.asDict(), default=str))
    return 0


def query(tables: Tables, args: argparse.Namespace) -> None:
    """Run a ready-made query on the current tables."""
    _write_or_show(READ_ONLY_QUERIES[args.name](tables.spark, tables), args)


def table(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export the current version of a table."""
    _write_or_show(warehouse.read(args.name), args)


def unused_folders(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the folders of a table that a retention job may remove."""
    for folder in warehouse.unused_folders(args.name):
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="saverscope", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, needs_warehouse: bool = True) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument(
            "--input", required=True, help="folder of <table>.parquet inputs"
        )
        command.add_argument(
            "--warehouse", required=needs_warehouse, help="folder to write to"
        )
        command.add_argument(
            "--local-cores", type=int, help="run on this machine, not a cluster"
        )
        if run in (initial_backfill, backfill, load):
            command.add_argument(
                "--start", type=date.fromisoformat, help="first day to load"
            )
            command.add_argument(
                "--end", type=date.fromisoformat, help="last day to load"
            )
        if run in (daily_refresh, rerun_day, load, load_gold_files, load_quotes):
            command.add_argument(
                "--keep-newer",
                dest="precedence",
                action="store_const",
                const=Precedence.FETCHED_LATER,
                default=Precedence.ALWAYS,
                help="replace a stored value only with one that was fetched later",
            )
        return command

    for run in (initial_backfill, backfill, daily_run, daily_refresh):
        add(run)
    for run in (load_quotes, screen_responses, build_marts, check):
        add(run)

    add(fill_gaps).add_argument(
        "--ranges", help="Parquet rows like those of backfill_gap_plan"
    )

    command = add(rerun_day)
    command.add_argument(
        "--run-date", type=date.fromisoformat, help="default: the last fetch day"
    )
    command.add_argument("--days-back", type=int, default=1)

    add(load).add_argument("feeds", nargs="+", choices=[feed.name for feed in FEEDS])
    add(load_gold_files).add_argument("path", help="a file, folder or glob")
    add(unused_folders).add_argument("name")

    command = add(stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--interval", help='keep polling, e.g. "1 minute", instead of stopping'
    )
    command.add_argument("--files-per-batch", type=int)

    command = add(ask, needs_warehouse=False)
    routes = [*ROUTES, CATALOG_ROUTE]
    command.add_argument(
        "route", choices=routes, metavar="route", help=", ".join(routes)
    )
    for name, kind in PARAMETER_TYPES.items():
        command.add_argument(f"--{name.replace('_', '-')}", type=_PARSERS[kind])

    for run, names in ((query, READ_ONLY_QUERIES), (table, None)):
        command = add(run, needs_warehouse=run is table)
        command.add_argument(
            "name", choices=names, metavar="name", help=", ".join(names or ())
        )
        command.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "start" in args and args.start and args.end and args.start > args.end:
        parser.error("--start is after --end")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("saverscope").setLevel(logging.INFO)
    spark = build_session(
        build_local_settings(args.local_cores) if args.local_cores else None
    )
    inputs = InputFolder(spark, args.input)
    try:
        return (
            args.run(
                Warehouse(inputs, args.warehouse) if args.warehouse else inputs, args
            )
            or 0
        )
    except MissingTable as missing:
        logger.error("%s", missing)
        return EXIT_USAGE


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)
