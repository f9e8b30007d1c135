"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spreadloom.learning.direction import train_shape_model
from spreadloom.learning.features import HOLDOUT_START
from spreadloom.menu import QUERIES
from spreadloom.plans import ingest, public_feed, terminal
from spreadloom.ranges import DEFAULT_CHUNK_DAYS, TimeRange, as_utc
from spreadloom.session import build_session
from spreadloom.sources.downloads import DOWNLOAD_FEEDS, Downloads, read_download_cache
from spreadloom.sources.feeds import TERMINAL_TICKS
from spreadloom.sources.landing import LandingZone, instrument_table
from spreadloom.store import datasets, spread_store
from spreadloom.store.export import export_history
from spreadloom.streaming import bars as live_bars
from spreadloom.streaming import ticks as live_ticks
from spreadloom.streaming.arrivals import read_landing_stream
from spreadloom.streaming.jobs import StreamingJob
from spreadloom.streaming.scoring import DirectionScoring

Command = Callable[[SparkSession, Namespace], DataFrame | None]

LIVE_JOBS: dict[str, Callable[[SparkSession, Namespace], StreamingJob]] = {
    "minute-summary": lambda spark, args: live_ticks.MinuteSummary(spark, args.output),
    "tick-archive": lambda spark, args: live_ticks.TickArchive(spark, args.output),
    "quote-board": lambda spark, args: live_ticks.QuoteBoard(spark, args.output),
    "spread-alerts": lambda spark, args: live_ticks.SpreadAlerts(spark, args.output),
    "quote-sessions": lambda spark, args: live_ticks.QuoteSessions(spark, args.output),
    "hourly-bars": lambda spark, args: live_bars.HourlyBars(spark, args.output),
    "averages": lambda spark, args: live_bars.LiveAverages(spark, args.output),
    "spread-bars": lambda spark, args: live_bars.LiveSpreadBars(
        spark, args.output, _load_instruments(spark, args)
    ),
    "direction-scores": lambda spark, args: DirectionScoring(
        spark, args.output, _get_shape_model_path(args), args.since
    ),
    "store-load": lambda spark, args: live_bars.StoreLoad(
        spark,
        args.output,
        public_feed.open_store(spark, args.output),
        lambda time_range: LandingZone(spark, args.data).rows(
            TERMINAL_TICKS, time_range
        ),
        _load_instruments(spark, args),
    ),
}


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load the public feed's new spread bars into the store and refresh their symbols' exports."""
    instruments = _load_instruments(spark, args)
    return public_feed.incremental_load(
        spark, args.data, args.output, _get_time_range(args), instruments, args.table
    ).new_rows


def restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace stored spread bars with those from the public feed."""
    return (
        public_feed.restate(
            spark,
            args.data,
            args.output,
            _get_time_range(args),
            _load_instruments(spark, args),
        )
        .groupBy("action")
        .count()
    )


def run_terminal(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite each symbol's dataset with the terminal's spread bars."""
    job_args = (
        _get_time_range(args),
        _load_instruments(spark, args),
        args.chunk_days,
        args.table,
        args.zone,
    )
    return terminal.run_terminal_job(spark, args.data, args.output, *job_args).dataset


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the terminal's spread bars in chunks, resuming where the previous run stopped."""
    job = terminal.Backfill(spark, args.output, _get_time_range(args), args.chunk_days)
    job.run(args.data, _load_instruments(spark, args), args.max_chunks)
    return job.summary()


def ingest_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest one feed's downloaded files into a typed table."""
    time_range = (
        TimeRange(args.start or datetime.min, args.end or datetime.max)
        if args.start or args.end
        else None
    )
    return ingest.ingest_downloads(
        _load_downloads(spark, args), args.feed, args.output, time_range
    ).read()


def land(spark: SparkSession, args: Namespace) -> None:
    """Create a landing directory, usable by any job, from each month's latest valid download."""
    ingest.land_downloads(_load_downloads(spark, args), args.output)


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the three tick feeds to one UTC archive."""
    return ingest.archive_ticks(spark, args.data, args.output).read()


def append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a Parquet batch of any schema to a dataset, creating the dataset if it is missing."""
    sink = datasets.write_if_absent if args.if_absent else datasets.append_or_create
    return sink(spark, datasets.read_dataset(spark, args.batch), args.dataset)


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Import an external store by inserting the rows of the landed stored_bars whose keys are new."""
    bars = spread_store.deduplicate_bars(LandingZone(spark, args.data).stored_bars())
    exporter = public_feed.open_export(spark, args.output)
    exporter.mark_due(bars)
    exporter.store.load(bars)
    exporter.store.sync_catalog()


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the store's null and duplicate keys."""
    return spread_store.check_keys(
        public_feed.open_store(spark, args.output).read(), args.strict
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the store with one row per key."""
    public_feed.open_store(spark, args.output).compact()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export each symbol's stored history in time order."""
    store = public_feed.open_store(spark, args.output)
    store.recover()
    export_history(store.read(), f"{args.output}/export")


def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the store's first rows."""
    return spread_store.preview(public_feed.open_store(spark, args.output).read())


def train(spark: SparkSession, args: Namespace) -> None:
    """Save a new version of the model that "live direction-scores" loads when it starts."""
    train_shape_model(
        LandingZone(spark, args.data).bars(), _get_shape_model_path(args), args.before
    )


def live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in the landing directory."""
    job = LIVE_JOBS[args.job](spark, args)
    streams = [
        read_landing_stream(LandingZone(spark, args.data), feed) for feed in job.feeds
    ]
    if args.every:
        job.start(*streams, every=args.every).awaitTermination()
        return job.read()
    return job.catch_up(*streams)


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query."""
    query_fn = QUERIES[args.name]
    use_output = args.output and "output" in inspect.signature(query_fn).parameters
    result = (
        query_fn(spark, args.data, output=args.output)
        if use_output
        else query_fn(spark, args.data)
    )
    if args.save:
        result.write.parquet(args.save)
        return None
    return result


def build_parser() -> ArgumentParser:
    (
        data_opts,
        output_opts,
        range_opts,
        instrument_opts,
        chunk_opts,
        table_opts,
        cache_opts,
    ) = (ArgumentParser(add_help=False) for _ in range(7))
    data_opts.add_argument("--data", required=True, help="the landing folder")
    output_opts.add_argument(
        "--output",
        required=True,
        help="the folder that holds the job's tables and reports",
    )
    range_opts.add_argument(
        "--start",
        type=as_utc,
        required=True,
        help="ISO time, UTC unless it has an offset",
    )
    range_opts.add_argument(
        "--end", type=as_utc, required=True, help="the last instant that is included"
    )
    instrument_opts.add_argument(
        "--instrument",
        type=_parse_instrument,
        action="append",
        metavar="SYMBOL=CONTRACT",
        help="repeatable; default: the instruments table",
    )
    chunk_opts.add_argument("--chunk-days", type=int, default=DEFAULT_CHUNK_DAYS)
    table_opts.add_argument("--table", help="the name of the catalog table")
    cache_opts.add_argument(
        "--cache",
        action="store_true",
        help="--data holds downloaded files, not a downloads table",
    )

    parser = ArgumentParser(prog="spreadloom", description="Market-data jobs on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(parents),
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "load", load, data_opts, output_opts, range_opts, instrument_opts, table_opts
    )
    add_command("restate", restate, data_opts, output_opts, range_opts, instrument_opts)
    add_command(
        "terminal",
        run_terminal,
        data_opts,
        output_opts,
        range_opts,
        instrument_opts,
        chunk_opts,
        table_opts,
    ).add_argument(
        "--zone",
        help="write the bars in the local time of a zone such as Europe/Berlin",
    )
    add_command(
        "backfill",
        backfill,
        data_opts,
        output_opts,
        range_opts,
        instrument_opts,
        chunk_opts,
    ).add_argument("--max-chunks", type=int, help="stop after so many")
    ingest_parser = add_command(
        "ingest", ingest_files, data_opts, output_opts, cache_opts
    )
    ingest_parser.add_argument("feed", choices=DOWNLOAD_FEEDS)
    ingest_parser.add_argument(
        "--start",
        type=as_utc,
        help="skip the files of earlier months; default: skip none",
    )
    ingest_parser.add_argument(
        "--end", type=as_utc, help="skip the files of later months; default: skip none"
    )
    add_command("land", land, data_opts, output_opts, cache_opts)
    add_command("archive", archive, data_opts, output_opts)
    append_parser = add_command("append", append)
    append_parser.add_argument("batch")
    append_parser.add_argument("dataset")
    append_parser.add_argument(
        "--if-absent", action="store_true", help="leave an existing dataset as it is"
    )
    add_command("adopt", adopt, data_opts, output_opts)
    add_command("check", check, output_opts).add_argument(
        "--strict", action="store_true", help="fail if there is a broken key"
    )
    add_command("compact", compact, output_opts)
    add_command("export", export, output_opts)
    add_command("preview", preview, output_opts)
    train_parser = add_command("train", train, data_opts, output_opts)
    train_parser.add_argument(
        "--before",
        type=as_utc,
        default=HOLDOUT_START,
        help="learn from the bars before this time",
    )
    live_parser = add_command("live", live, data_opts, output_opts, instrument_opts)
    live_parser.add_argument("job", choices=LIVE_JOBS)
    live_parser.add_argument(
        "--every",
        help="keep running with this interval, such as '10 seconds'; default: catch up and stop",
    )
    live_parser.add_argument(
        "--since",
        type=as_utc,
        default=HOLDOUT_START,
        help="direction-scores skips earlier bars",
    )
    query_parser = add_command("query", query, data_opts)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--output", help="the folder for the tables and models that the query keeps"
    )
    query_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:30} {query_fn.__doc__.splitlines()[0]}")
        return
    result = args.run(spark or build_session(args.master), args)
    if result is not None:
        result.show(truncate=False)


def _get_time_range(args: Namespace) -> TimeRange:
    return TimeRange(args.start, args.end)


def _get_shape_model_path(args: Namespace) -> str:
    return f"{args.output}/shape_model"


def _load_downloads(spark: SparkSession, args: Namespace) -> Downloads:
    return (
        read_download_cache(spark, args.data)
        if args.cache
        else Downloads(LandingZone(spark, args.data).downloads())
    )


def _load_instruments(spark: SparkSession, args: Namespace) -> DataFrame:
    return instrument_table(
        spark, args.instrument or LandingZone(spark, args.data).instruments()
    )


def _parse_instrument(text: str) -> tuple[str, float]:
    symbol, separator, contract = text.rpartition("=")
    if not separator:
        raise ArgumentTypeError(f"expected SYMBOL=CONTRACT, not {text!r}")
    return symbol, float(contract)
