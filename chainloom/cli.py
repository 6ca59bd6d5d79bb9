"""Run chainloom's jobs from a shell or a scheduler. The exit status is 1 if a check failed."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from chainloom.catalog import discover_queries
from chainloom.performance.leaderboard import leaderboard
from chainloom.plans.backfill import PriceBackfill
from chainloom.plans.daily import run_and_publish
from chainloom.plans.label_run import RunRequest
from chainloom.plans.models import SIGNER_OPTIONS, ModelOptions, Models
from chainloom.plans.warehouse import MODEL_TABLES, STAGES, Warehouse
from chainloom.quality import timeliness
from chainloom.quality.queries import dq_freshness
from chainloom.session import build_session
from chainloom.settings import FLOOR, LOOKBACK_DAYS
from chainloom.sources.extract import Extract, Inputs
from chainloom.sources.scratch import scratch_scope
from chainloom.sources.window import DateWindow
from chainloom.streaming.job import read_source_stream
from chainloom.streaming.landing import RawLogStream
from chainloom.streaming.swaps import (
    MinuteBarStream,
    SwapStream,
    union_logs_and_transactions,
)
from chainloom.streaming.totals import BalanceStream, BookFeatureStream

Command = Callable[[SparkSession, Namespace], bool]

PREVIEW_ROWS = 50


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Build, test and publish the label tables: daily run, backfill, full refresh or restart."""
    warehouse = Warehouse(spark, args.store, args.floor)
    request = RunRequest(
        **{option.name: getattr(args, option.name) for option in fields(RunRequest)}
    )
    options = SIGNER_OPTIONS if args.signers else ModelOptions()
    extract = Extract(spark, args.source, seeds=args.seeds)
    return run_and_publish(extract, warehouse, request, options, args.serving).ok


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the data tests on the stored tables."""
    results = Warehouse(spark, args.store).check().collect()
    for table, column, check, n_failures, passed in sorted(results):
        print("pass" if passed else "FAIL", f"{table}.{column}", check, n_failures)
    return all(result.passed for result in results)


def _freshness(spark: SparkSession, args: Namespace) -> bool:
    """Tell whether the sources have recent blocks."""
    report = dq_freshness(
        spark, args.source, [args.at], args.warn_after, args.error_after
    )
    results = report.collect()
    for result in results:
        print(result.status, result.source_name, result.age_seconds)
    return all(result.status != "error" for result in results)


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Fill the price tables a few days at a time, continuing where the same backfill stopped."""
    extract = Extract(spark, args.source, seeds=args.seeds)
    backfill = PriceBackfill(
        extract, Warehouse(spark, args.store, args.floor), args.name
    )
    backfill.run(
        DateWindow(args.start, args.end), args.days_per_batch, args.max_batches
    )
    return True


def _write_or_show(result: DataFrame, output: str | None) -> bool:
    if output:
        result.write.parquet(output)
    else:
        result.show(PREVIEW_ROWS)
    return True


def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run one query, and write its result as Parquet or show its first rows."""
    tables = (
        args.store if args.store and Warehouse(spark, args.store).is_built else None
    )
    inputs = Inputs(args.source, args.start, args.end, args.floor, args.seeds, tables)
    query = discover_queries()[args.name]
    keeps = {"store": args.store} if "store" in signature(query).parameters else {}
    return _write_or_show(query(spark, inputs, **keeps), args.output)


def _leaderboard(spark: SparkSession, args: Namespace) -> bool:
    """Rank traders by realised profit over a period, from the stored swaps."""
    ranked = leaderboard(Warehouse(spark, args.store, args.floor), args.start, args.end)
    return _write_or_show(ranked.orderBy("pnl_rank", "trader"), args.output)


def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Keep a table current from Parquet files that appear under FEED/<raw table>."""
    models = Models(Extract(spark, args.source, seeds=args.seeds))

    def feed(table: str) -> DataFrame:
        return read_source_stream(
            spark, table, f"{args.feed}/{table}", args.files_per_batch
        )

    match args.job:
        case "logs":
            job = RawLogStream(spark, args.store)
            stream = feed("chain_logs")
        case "swaps":
            job = SwapStream(spark, args.store, models.pools, args.floor)
            stream = union_logs_and_transactions(
                feed("chain_logs"), feed("chain_transactions")
            )
        case "bars":
            transactions = models.extract.read("chain_transactions")
            job = MinuteBarStream(
                spark, args.store, transactions, models.pools, args.floor
            )
            stream = feed("chain_logs")
        case "balances":
            job = BalanceStream(spark, args.store, models.tokens)
            stream = feed("token_transfers")
        case _:
            job = BookFeatureStream(spark, args.store)
            stream = feed("book_events")
    job.start(stream, args.every).awaitTermination()
    return True


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _first_day(text: str) -> date:
    return _instant(text).astimezone(UTC).date()


def _end_day(text: str) -> date:
    """Whole days are replaced, so a bound within a day takes in all of that day."""
    last_moment = _instant(text).astimezone(UTC) - timedelta.resolution
    return last_moment.date() + timedelta(days=1)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_SHARED_OPTIONS = {
    "--source": {"required": True, "help": "folder with the raw tables"},
    "--store": {"required": True, "help": "folder of the tables that the job keeps"},
    "--seeds": {
        "help": "folder with the whitelists as CSV, in place of those in the source"
    },
    "--floor": {
        "type": date.fromisoformat,
        "default": FLOOR,
        "help": "first day that counts",
    },
    "--output": {"help": "new folder for the result"},
}


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="chainloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def command(action: Command, *shared: str) -> Callable:
        name = action.__name__.lstrip("_")
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in shared:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser.add_argument

    now = datetime.now(UTC)
    add = command(_run, "--source", "--store", "--seeds", "--floor")
    add("--stages", nargs="+", choices=STAGES, default=STAGES)
    add(
        "--select",
        nargs="+",
        default=list(MODEL_TABLES),
        metavar="MODEL",
        help="rebuild only these; +MODEL adds its upstream, MODEL+ its downstream",
    )
    add("--full-refresh", action="store_true", help="replace the tables as a whole")
    add(
        "--start", type=_first_day, help="first day to rebuild, instead of the lookback"
    )
    add("--end", type=_end_day, help="day after the last one to rebuild")
    add(
        "--run-at",
        type=_instant,
        default=now,
        help="ISO time of the run, UTC unless it says",
    )
    add("--lookback-days", type=int, default=LOOKBACK_DAYS)
    add(
        "--signers",
        action="store_true",
        help="label signers, with hourly flows and carried prices",
    )
    add("--serving", help="folder that the labels are exported to if all tests pass")

    command(_check, "--store")

    add = command(_freshness, "--source")
    add("--at", type=_instant, default=now, help="ISO time of the check")
    add("--warn-after", type=_hours, default=timeliness.WARN_AFTER, metavar="HOURS")
    add("--error-after", type=_hours, default=timeliness.ERROR_AFTER, metavar="HOURS")

    add = command(_backfill, "--source", "--store", "--seeds", "--floor")
    add("--start", type=_first_day, required=True)
    add("--end", type=_end_day, required=True)
    add("--days-per-batch", type=int, default=3)
    add("--max-batches", type=int, help="stop after this many batches")
    add("--name", default="prices", help="name under which progress is recorded")

    add = command(_query, "--source", "--seeds", "--output")
    add(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    add(
        "--store",
        help="folder for what the query keeps; models that runs built there are read",
    )
    add("--start", type=_first_day, help="first day to read")
    add("--end", type=_end_day, help="day after the last one to read")
    add(
        "--floor",
        type=date.fromisoformat,
        help="first day of the models, if not the usual one",
    )

    add = command(_leaderboard, "--store", "--floor", "--output")
    add("--start", type=_instant, required=True)
    add(
        "--end",
        type=_instant,
        required=True,
        help="ISO time that is no longer included",
    )

    add = command(_stream, "--source", "--store", "--seeds", "--floor")
    add("job", choices=["logs", "swaps", "bars", "balances", "book-features"])
    add("--feed", required=True, help="folder with one subfolder per streamed table")
    add(
        "--every",
        help="interval, such as '30 seconds'; without it, stop when caught up",
    )
    add("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chainloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope():
        return 0 if args.action(spark, args) else 1
