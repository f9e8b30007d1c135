"""The individual steps of the two spread-bar jobs, as functions of a session and a landing directory.

Use them to inspect each stage's output when debugging a stored bar. Only the scans, the filters and the
load steps are restricted to the jobs' time range; the others process every row. Steps that write output
use a new scratch directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from spreadloom.functions import numbers, spreads, times
from spreadloom.operators import chunks, joins
from spreadloom.operators.dedupe import latest_per_minute
from spreadloom.operators.minutes import minute_summary
from spreadloom.plans import public_feed, terminal
from spreadloom.ranges import DEFAULT_CHUNK_DAYS, DEFAULT_RANGE
from spreadloom.schemas import MINUTE_KEY, SPREAD_BAR_KEY, SPREAD_BARS
from spreadloom.session import materialize, new_scratch_path
from spreadloom.sources.feeds import (
    PRIMARY_TICKS,
    PUBLIC_BARS,
    SECONDARY_TICKS,
    TERMINAL_BARS,
    TERMINAL_TICKS,
    Feed,
)
from spreadloom.sources.landing import LandingZone
from spreadloom.store import catalog, spread_store
from spreadloom.store.datasets import read_dataset

# Reading


def scan_public_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardize the public bars in the time range, inclusive of both ends."""
    return LandingZone(spark, data_dir).rows(PUBLIC_BARS, DEFAULT_RANGE)


def scan_primary_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the primary ticks for the months that overlap the time range."""
    return LandingZone(spark, data_dir).rows(
        PRIMARY_TICKS, DEFAULT_RANGE.whole_months()
    )


def scan_secondary_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fallback ticks for the minutes that overlap the time range."""
    return LandingZone(spark, data_dir).rows(
        SECONDARY_TICKS, DEFAULT_RANGE.whole_minutes()
    )


def scan_terminal_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the terminal bars in the time range."""
    return LandingZone(spark, data_dir).rows(TERMINAL_BARS, DEFAULT_RANGE)


def scan_terminal_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the terminal ticks for the minutes that overlap the time range."""
    return LandingZone(spark, data_dir).rows(
        TERMINAL_TICKS, DEFAULT_RANGE.whole_minutes()
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store with the schema inferred from its files."""
    return read_dataset(spark, f"{data_dir}/stored_bars.parquet")


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows in the time range, which are the only ones a load can conflict with."""
    # The time string sorts chronologically and, unlike the parsed value, allows Parquet predicate pushdown.
    candidates = (
        LandingZone(spark, data_dir)
        .stored_bars()
        .where(col("time").between(*DEFAULT_RANGE.store_bounds()))
    )
    return candidates.where(DEFAULT_RANGE.contains(times.parse_store_time("time")))


def filter_symbol_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the primary ticks to listed symbols and the months that overlap the time range."""
    return joins.filter_listed_symbols(
        scan_primary_ticks(spark, data_dir), LandingZone(spark, data_dir).instruments()
    )


def time_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each backfill request into chunks."""
    chunk_days = coalesce("interval_days", lit(DEFAULT_CHUNK_DAYS))
    request_chunks = chunks.time_chunks(
        LandingZone(spark, data_dir).backfill_requests(),
        "start_at",
        "end_at",
        chunk_days,
    )
    return request_chunks.select(
        "request_id", "symbol", "chunk_no", "chunk_start", "chunk_end"
    )


# Timestamps


def time_from_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary tick's raw epoch milliseconds and parsed timestamp."""
    return _read_times(spark, data_dir, PRIMARY_TICKS)


def time_from_epoch_s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal tick's raw epoch seconds and parsed timestamp."""
    return _read_times(spark, data_dir, TERMINAL_TICKS)


def parse_time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fallback tick's raw time string and parsed timestamp, which is null if parsing fails."""
    return _read_times(spark, data_dir, SECONDARY_TICKS)


def floor_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each primary tick's timestamp to the minute."""
    ticks = LandingZone(spark, data_dir).rows(PRIMARY_TICKS)
    return ticks.select("seq", "time", times.floor_minute("time").alias("minute"))


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each public bar's store key: its symbol and formatted time."""
    return (
        LandingZone(spark, data_dir)
        .rows(PUBLIC_BARS)
        .select("seq", "symbol", times.format_time("time").alias("time"))
    )


# Building spread bars from ticks and bars


def minute_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the terminal ticks into mean quotes, spread, tick count and volume per minute."""
    return minute_summary(LandingZone(spark, data_dir).rows(TERMINAL_TICKS))


def symbols_with_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that have public ticks and the tick source selected for each."""
    return joins.select_tick_sources(
        public_feed.scan_ticks(LandingZone(spark, data_dir), DEFAULT_RANGE).minutes
    )


def tick_source_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary feed's minute summaries, failing over to the secondary feed for symbols with none."""
    summaries = public_feed.scan_ticks(
        LandingZone(spark, data_dir), DEFAULT_RANGE
    ).minutes
    return joins.tick_source_failover(
        summaries, joins.broadcast_if_small(joins.select_tick_sources(summaries))
    )


def skip_without_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols that have no public bars in the time range."""
    return joins.symbols_without_bars(
        LandingZone(spark, data_dir).instruments(), scan_public_bars(spark, data_dir)
    )


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the public bars, keeping the latest per symbol and minute."""
    return latest_per_minute(LandingZone(spark, data_dir).rows(PUBLIC_BARS))


def join_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the public bars of listed symbols to their contract sizes."""
    landing = LandingZone(spark, data_dir)
    return joins.join_contracts(landing.rows(PUBLIC_BARS), landing.instruments())


def join_bars_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each minute's public bar to its primary tick summary, validating at most a one-to-one match."""
    summary = public_feed.tick_summary(LandingZone(spark, data_dir), "primary")
    return joins.join_bars_ticks(
        dedupe_keep_last(spark, data_dir), summary, one_to_one=True
    )


def lookup_minute_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every terminal bar, including duplicates, to the tick spread for its minute."""
    landing = LandingZone(spark, data_dir)
    return joins.join_bars_ticks(
        landing.rows(TERMINAL_BARS),
        terminal.minute_spreads(landing.rows(TERMINAL_TICKS)),
    )


def spread_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled tick spread, high-low proxy and final spread for each terminal bar of a listed symbol."""
    enriched = joins.join_contracts(
        lookup_minute_spread(spark, data_dir),
        LandingZone(spark, data_dir).instruments(),
    )
    return enriched.select(
        "seq",
        "symbol",
        spreads.scale_by_contract("spread_tick").alias("tick_spread"),
        spreads.spread_proxy().alias("proxy"),
        spreads.spread_with_fallback().alias("spread"),
    )


def volume_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public bar volume, the selected feed's tick count and the final volume for each minute.

    The final volume is the first non-null of the other two, or 0 for a symbol with no ticks in either feed.
    """
    landing = LandingZone(spark, data_dir)
    joined = public_feed.join_tick_summaries(
        landing.rows(PUBLIC_BARS), public_feed.scan_ticks(landing).minutes
    )
    return joined.select(*MINUTE_KEY, "tick_volume", "tick_count", "volume")


def safe_long_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary tick's raw volume and the long value it would be stored as."""
    return (
        LandingZone(spark, data_dir)
        .landed(PRIMARY_TICKS)
        .select("seq", "vol", numbers.safe_long("vol").alias("volume"))
    )


def project_spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the public batch to the store's eight columns without writing any reports."""
    landing = LandingZone(spark, data_dir)
    return public_feed.landed_spread_bars(
        landing, DEFAULT_RANGE, landing.instruments()
    ).select(*SPREAD_BARS.names)


# Storage


def anti_join_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public spread bars whose keys are not yet in the store."""
    return joins.new_rows(
        project_spread_bars(spark, data_dir),
        LandingZone(spark, data_dir).stored_bars(),
        SPREAD_BAR_KEY,
    )


def count_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the public spread bars not yet in the store for each symbol in the batch."""
    batch = materialize(project_spread_bars(spark, data_dir).select(*SPREAD_BAR_KEY))
    return joins.count_new_rows(
        batch,
        joins.new_rows(
            batch, LandingZone(spark, data_dir).stored_bars(), SPREAD_BAR_KEY
        ),
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the store and the public batch, keeping duplicates as a plain append would."""
    return joins.union_all(
        [
            LandingZone(spark, data_dir).stored_bars(),
            project_spread_bars(spark, data_dir),
        ]
    )


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored rows by key, as a compaction would."""
    return spread_store.deduplicate_bars(LandingZone(spark, data_dir).stored_bars())


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rows in export order."""
    return spread_store.sort_by_time(LandingZone(spark, data_dir).stored_bars())


def insert_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the public batch's rows with new keys into a copy of the store and return it uncompacted."""
    store = _copy_store(spark, data_dir)
    store.load(materialize(project_spread_bars(spark, data_dir)))
    return store.read()


def overwrite_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the terminal spread bars to a copy of the store, overwriting only their symbols, and return it."""
    landing = LandingZone(spark, data_dir)
    dataset = terminal.open_dataset(spark, new_scratch_path(spark, "store"))
    dataset.append(landing.stored_bars())
    dataset.overwrite(
        terminal.landed_spread_bars(landing, DEFAULT_RANGE, landing.instruments())
    )
    return dataset.read()


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a copy of the store as a catalog table and read it back through the catalog."""
    store = _copy_store(spark, data_dir)
    table_name = catalog.table_name_for("spread_bars", store.path)
    catalog.register_table(store, table_name)
    return spark.table(table_name).select(*SPREAD_BARS.names)


def create_table_from_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the terminal job's snapshot table from a copy of the store."""
    return terminal.ensure_snapshot(_copy_store(spark, data_dir))


def concat_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the terminal spread bars chunk by chunk and read them back as one table."""
    backfill = terminal.Backfill(
        spark, new_scratch_path(spark, "backfill"), DEFAULT_RANGE
    )
    backfill.run(data_dir, LandingZone(spark, data_dir).instruments())
    return backfill.read()


def _read_times(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    raw_rows = LandingZone(spark, data_dir).landed(feed)
    return raw_rows.select(
        "seq", col(feed.time_column).alias("landed_time"), feed.time().alias("time")
    )


def _copy_store(spark: SparkSession, data_dir: str) -> spread_store.SpreadStore:
    store = public_feed.open_store(spark, new_scratch_path(spark, "store"))
    store.append(LandingZone(spark, data_dir).stored_bars())
    return store
