"""The batch jobs with their default settings, as functions of a session and a landing directory.

Each call writes to a new scratch directory under ``spark.checkpoint.dir`` and never modifies a real store.
Use them as dry runs to preview the result of a load, a rerun or a compaction.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spreadloom.plans import ingest, public_feed, requests, terminal
from spreadloom.ranges import DEFAULT_RANGE, TimeRange
from spreadloom.session import new_scratch_path
from spreadloom.sources.downloads import Downloads
from spreadloom.sources.feeds import (
    PRIMARY_TICKS,
    PUBLIC_BARS,
    SECONDARY_TICKS,
    TERMINAL_BARS,
    TERMINAL_TICKS,
)
from spreadloom.sources.landing import LandingZone
from spreadloom.store.datasets import quarantine_rows, write_report
from spreadloom.store.spread_store import deduplicate_bars

RERUN_DAY = TimeRange(datetime(2024, 12, 30), datetime(2024, 12, 31))


def public_spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public one-minute bars of listed symbols with their contract-scaled spread and volume."""
    instruments = LandingZone(spark, data_dir).instruments()
    return public_feed.build_spread_bars(
        spark, data_dir, new_scratch_path(spark, "public"), DEFAULT_RANGE, instruments
    )


def public_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the public spread bars into a copy of the store and return the sorted export."""
    landing = LandingZone(spark, data_dir)
    output = new_scratch_path(spark, "load")
    public_feed.open_store(spark, output).append(landing.stored_bars())
    return public_feed.incremental_load(
        spark, data_dir, output, DEFAULT_RANGE, landing.instruments()
    ).export


def public_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tick source a load would use and the rows it would add for each listed symbol."""
    landing = LandingZone(spark, data_dir)
    instruments = landing.instruments()
    batch = public_feed.landed_spread_bars(landing, DEFAULT_RANGE, instruments)
    return public_feed.build_load_report(batch, landing.stored_bars(), instruments)


def upsert_restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the public spread bars into a compacted copy of the store and return the result."""
    landing = LandingZone(spark, data_dir)
    output = new_scratch_path(spark, "restate")
    public_feed.open_store(spark, output).append(
        deduplicate_bars(landing.stored_bars())
    )
    return public_feed.restate(
        spark, data_dir, output, DEFAULT_RANGE, landing.instruments()
    )


def best_available_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's spread from primary ticks, falling back to secondary ticks, then its high-low range."""
    landing = LandingZone(spark, data_dir)
    feeds = [
        landing.rows(feed) for feed in (PUBLIC_BARS, PRIMARY_TICKS, SECONDARY_TICKS)
    ]
    return public_feed.best_available_spread(*feeds, landing.instruments())


def primary_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the primary feed into mean quotes, spread, tick count and volume per symbol and minute."""
    return public_feed.tick_summary(
        LandingZone(spark, data_dir), "primary", DEFAULT_RANGE
    )


def secondary_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback feed's spread and tick count per symbol and UTC minute, quarantining malformed rows."""
    ticks = public_feed.scan_ticks(
        LandingZone(spark, data_dir), DEFAULT_RANGE, sources=["secondary"]
    )
    quarantine_rows(ticks.unreadable, new_scratch_path(spark, "unreadable"))
    # The feed has no volume, so use the tick count as a proxy.
    return ticks.minutes.drop("tick_source").selectExpr(
        "*", "double(tick_count) AS tick_vol_sum"
    )


def terminal_spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the terminal job in an empty output directory and return its dataset."""
    instruments = LandingZone(spark, data_dir).instruments()
    output = new_scratch_path(spark, "terminal")
    return terminal.run_terminal_job(
        spark, data_dir, output, DEFAULT_RANGE, instruments
    ).dataset


def terminal_local_time_bars(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return the terminal job's dataset in local time, with each bar's UTC offset."""
    instruments = LandingZone(spark, data_dir).instruments()
    output = new_scratch_path(spark, "terminal")
    return terminal.run_terminal_job(
        spark, data_dir, output, DEFAULT_RANGE, instruments, zone=zone
    ).dataset


def terminal_day_rerun(
    spark: SparkSession, data_dir: str, day: TimeRange = RERUN_DAY
) -> DataFrame:
    """Rerun one day on a copy of the store and return the dataset and table rows, labeled by ``origin``."""
    landing = LandingZone(spark, data_dir)
    output = new_scratch_path(spark, "rerun")
    dataset = terminal.open_dataset(spark, output)
    dataset.append(landing.stored_bars())
    terminal.ensure_snapshot(dataset)
    result = terminal.run_terminal_job(
        spark, data_dir, output, day, landing.instruments()
    )
    return result.dataset.selectExpr("'dataset' AS origin", "*").union(
        result.table.selectExpr("'table'", "*")
    )


def terminal_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill halfway, resume it, and summarize its output per symbol and chunk."""
    instruments = LandingZone(spark, data_dir).instruments()
    output = new_scratch_path(spark, "backfill")
    initial = terminal.Backfill(spark, output, DEFAULT_RANGE)
    initial.run(data_dir, instruments, max_chunks=len(initial.chunks) // 2)
    resumed = terminal.Backfill(spark, output, DEFAULT_RANGE)
    resumed.run(data_dir, instruments)
    return resumed.summary()


def backfill_chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan non-overlapping 30-day chunks that cover all backfill requests."""
    return requests.plan_chunks(LandingZone(spark, data_dir).backfill_requests())


def backfill_chunk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terminal bars and ticks per request chunk, and report requests with an invalid chunk length."""
    landing = LandingZone(spark, data_dir)
    backfill_requests = landing.backfill_requests()
    write_report(
        requests.find_invalid_requests(backfill_requests),
        new_scratch_path(spark, "rejected-requests"),
    )
    return requests.chunk_coverage(
        backfill_requests, landing.rows(TERMINAL_BARS), landing.rows(TERMINAL_TICKS)
    )


def ingest_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded bar files into typed bars."""
    return _ingest(spark, data_dir, "bars", DEFAULT_RANGE)


def ingest_primary_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the primary vendor's monthly files into typed ticks."""
    return _ingest(spark, data_dir, "primary", DEFAULT_RANGE)


def ingest_secondary_tick_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all of the fallback vendor's files into typed UTC ticks."""
    return _ingest(spark, data_dir, "secondary", None)


def download_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which download to use for each feed, symbol and month, and which months to download again."""
    return ingest.audit_downloads(LandingZone(spark, data_dir).downloads())


def downloaded_spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build spread bars directly from the vendor files, using each month's latest usable download."""
    landing = LandingZone(spark, data_dir)
    output = new_scratch_path(spark, "downloaded")
    ingest.land_downloads(Downloads(landing.downloads()), f"{output}/landing")
    return public_feed.build_spread_bars(
        spark, f"{output}/landing", output, DEFAULT_RANGE, landing.instruments()
    )


def unify_tick_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all three tick feeds into a single UTC archive."""
    return ingest.archive_ticks(
        spark, data_dir, new_scratch_path(spark, "archive")
    ).read()


def _ingest(
    spark: SparkSession, data_dir: str, feed_name: str, span: TimeRange | None
) -> DataFrame:
    downloads = Downloads(LandingZone(spark, data_dir).downloads())
    return ingest.ingest_downloads(
        downloads, feed_name, new_scratch_path(spark, "ingest"), span
    ).read()
