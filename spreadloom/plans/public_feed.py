"""The public-feed job: build spread bars from vendor bars and ticks, and load them into the store.

Ticks are aggregated per minute as they are read, and all downstream steps work at minute grain. The join
key is symbol and minute, so a high-volume symbol is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spreadloom.functions.spreads import scale_by_contract, volume_with_fallback
from spreadloom.operators import joins
from spreadloom.operators.dedupe import latest_per_minute
from spreadloom.operators.minutes import minute_summary, minute_totals, with_mean_quotes
from spreadloom.ranges import TimeRange
from spreadloom.schemas import MINUTE_KEY, SPREAD_BAR_KEY, SPREAD_BARS
from spreadloom.session import materialize, run_concurrently
from spreadloom.sources.feeds import PUBLIC_BARS, SECONDARY_TICKS, TICK_FEEDS
from spreadloom.sources.landing import (
    STORE_FOLDER,
    Instruments,
    LandingZone,
    instrument_table,
)
from spreadloom.store.catalog import register_table, table_name_for
from spreadloom.store.datasets import quarantine_rows, write_report
from spreadloom.store.export import Export
from spreadloom.store.spread_store import SpreadStore

PUBLIC_SOURCES = ("primary", "secondary")


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: the ``new_rows`` count per batch symbol, and the full ``export`` after the load."""

    new_rows: DataFrame
    export: DataFrame


@dataclass(frozen=True)
class TickScanResult:
    """Result of one tick scan: summaries by ``tick_source`` in ``minutes``, and the ``unreadable`` rows."""

    minutes: DataFrame
    unreadable: DataFrame


def tick_span(source: str, span: TimeRange | None) -> TimeRange | None:
    """Return the time range of ticks to read for a range of bars. The primary vendor publishes whole months."""
    return span and (
        span.whole_months() if source == "primary" else span.whole_minutes()
    )


def tick_summary(
    landing: LandingZone, source: str, span: TimeRange | None = None
) -> DataFrame:
    """Summarize one feed's ticks per symbol and minute. Volume defaults to 1 per tick for files without it."""
    feed = TICK_FEEDS[source]
    return minute_summary(
        feed.standardize(
            landing.landed(feed, absent_volume=1.0), tick_span(source, span)
        )
    )


def summarize_tick_feeds(landing: LandingZone, output_dir: str) -> DataFrame:
    """Return minute summaries for both public tick feeds, tagged by ``feed``, regardless of each file's schema."""
    report_discarded_symbols(landing, output_dir)
    summaries = (
        tick_summary(landing, source).withColumn("feed", lit(source))
        for source in PUBLIC_SOURCES
    )
    return joins.union_all(summaries).select(
        "feed", *MINUTE_KEY, "spread_tick", "tick_count", "tick_vol_sum"
    )


def report_discarded_symbols(landing: LandingZone, output_dir: str) -> None:
    """List in ``<output>/reports/discarded_symbols`` the symbols of fallback files that have no quote columns."""
    if (symbols := landing.discarded_symbols(SECONDARY_TICKS)) is not None:
        write_report(symbols, f"{output_dir}/reports/discarded_symbols")


def report_skipped_symbols(
    instruments: DataFrame, bars: DataFrame, output_dir: str
) -> None:
    """List in ``<output>/reports/skipped_symbols`` the instruments that have no row in ``bars``."""
    write_report(
        joins.symbols_without_bars(instruments, bars),
        f"{output_dir}/reports/skipped_symbols",
    )


def scan_ticks(
    landing: LandingZone,
    span: TimeRange | None = None,
    sources: Sequence[str] = PUBLIC_SOURCES,
) -> TickScanResult:
    """Aggregate ticks, by far the largest input, in one scan. Each distinct unparseable row forms its own group."""

    def summarize_source(source: str) -> DataFrame:
        feed = TICK_FEEDS[source]
        totals = minute_totals(
            landing.rows(feed, tick_span(source, span), keep_unreadable=True),
            "landed_row",
        )
        labels = (
            f"'{source}' AS tick_source",
            f"if(minute IS NULL, '{feed.name}', NULL) AS feed",
        )
        return with_mean_quotes(totals).selectExpr(
            *MINUTE_KEY, "spread_tick", "tick_count", *labels, "landed_row"
        )

    summaries = materialize(joins.union_all(map(summarize_source, sources)))
    return TickScanResult(
        minutes=summaries.where("minute IS NOT NULL").drop("feed", "landed_row"),
        unreadable=summaries.where("minute IS NULL").selectExpr(
            "feed", "symbol", "landed_row", "tick_count AS copies"
        ),
    )


def join_tick_summaries(bars: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join the latest bar per minute to the summary from its symbol's selected ``tick_source``, and add ``volume``.

    Each symbol uses a single tick feed so that its spreads stay comparable: gaps in the primary fall back to
    the bar's high-low range, never to the secondary. ``summaries`` is read more than once.
    """
    sources = joins.broadcast_if_small(joins.select_tick_sources(summaries))
    selected = joins.tick_source_failover(summaries, sources).drop("tick_source")
    joined = joins.join_bars_ticks(
        latest_per_minute(bars), selected, one_to_one=True
    ).join(sources, "symbol", "left")
    return joined.withColumn(
        "volume", volume_with_fallback(has_ticks=F.expr("tick_source IS NOT NULL"))
    )


def spread_bars(
    bars: DataFrame, summaries: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Build one spread bar per listed symbol and minute, with ``tick_source`` and ``is_proxy`` appended."""
    joined = joins.join_contracts(join_tick_summaries(bars, summaries), instruments)
    return joins.project_spread_bars(
        joined, col("volume"), "tick_source", F.expr("spread_tick IS NULL AS is_proxy")
    )


def landed_spread_bars(
    landing: LandingZone, span: TimeRange, instruments: DataFrame
) -> DataFrame:
    """Apply :func:`spread_bars` to the landed feeds without writing any reports."""
    return spread_bars(
        landing.rows(PUBLIC_BARS, span), scan_ticks(landing, span).minutes, instruments
    )


def build_spread_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    span: TimeRange,
    instruments: Instruments,
    skipped: bool = True,
) -> DataFrame:
    """Compute the spread bars for ``span`` without storing them.

    Rows with unparseable timestamps are quarantined in ``<output_dir>/unreadable``, and listed symbols without bars
    are reported in ``<output_dir>/reports/skipped_symbols``. That report costs an extra scan of the bars; callers
    that write it from the result can avoid the scan with ``skipped=False``.
    """
    landing = LandingZone(spark, data_dir)
    listed_df = instrument_table(spark, instruments)
    bars = landing.rows(PUBLIC_BARS, span)

    def read_ticks() -> DataFrame:
        scan_result = scan_ticks(landing, span)
        quarantine_rows(scan_result.unreadable, f"{output_dir}/unreadable/ticks")
        report_discarded_symbols(landing, output_dir)
        return scan_result.minutes

    scans = [
        read_ticks,
        lambda: quarantine_rows(
            landing.unreadable(PUBLIC_BARS), f"{output_dir}/unreadable/bars"
        ),
    ]
    if skipped:
        scans.append(lambda: report_skipped_symbols(listed_df, bars, output_dir))
    summaries, *_ = run_concurrently(spark, *scans)
    return spread_bars(bars, summaries, listed_df).select(*SPREAD_BARS.names)


def open_store(spark: SparkSession, output_dir: str) -> SpreadStore:
    """Open the spread bar store under ``output_dir``."""
    return SpreadStore(spark, f"{output_dir}/{STORE_FOLDER}")


def open_export(spark: SparkSession, output_dir: str) -> Export:
    """Open the sorted export under ``output_dir``."""
    return Export(open_store(spark, output_dir), f"{output_dir}/export")


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    span: TimeRange,
    instruments: Instruments,
    table: str | None = None,
) -> LoadResult:
    """Insert new spread bars for ``span`` into the store and refresh their symbols in ``<output_dir>/export``.

    Existing rows are never overwritten. Every step is idempotent, so an interrupted load can simply be rerun.
    The store is created if it is missing, and is registered in the catalog as ``table``. The first export includes all
    symbols; later runs do not rewrite the files of symbols outside their batch.
    """
    export = open_export(spark, output_dir)
    store = export.store
    batch, _ = run_concurrently(
        spark,
        lambda: _prepare_batch(export, data_dir, output_dir, span, instruments),
        store.repair,
    )
    new_row_counts = store.load(batch)
    run_concurrently(
        spark,
        export.refresh,
        lambda: write_report(new_row_counts, f"{output_dir}/reports/new_rows"),
        lambda: register_table(
            store, table or table_name_for("spread_bars", store.path)
        ),
    )
    return LoadResult(new_row_counts, export.read())


def restate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    span: TimeRange,
    instruments: Instruments,
) -> DataFrame:
    """Upsert the spread bars for ``span`` to apply corrections or late-arriving ticks.

    The export and catalog table reflect the changes. Returns all rows with their ``action``: replaced, inserted or kept.
    """
    export = open_export(spark, output_dir)
    actions = export.store.upsert(
        _prepare_batch(export, data_dir, output_dir, span, instruments)
    )
    export.refresh()
    return (
        export.store.bars()
        .join(actions, list(SPREAD_BAR_KEY), "left")
        .fillna("kept", "action")
    )


def _prepare_batch(
    export: Export,
    data_dir: str,
    output_dir: str,
    span: TimeRange,
    instruments: Instruments,
) -> DataFrame:
    """Build the spread bars for ``span``, mark their symbols for export and report other listed symbols as skipped."""
    spark = export.store.spark
    listed_df = instrument_table(spark, instruments)
    batch = materialize(
        build_spread_bars(spark, data_dir, output_dir, span, listed_df, skipped=False)
    )
    symbols = materialize(joins.distinct_symbols(batch))
    run_concurrently(
        spark,
        lambda: export.mark_due(symbols),
        lambda: report_skipped_symbols(listed_df, symbols, output_dir),
    )
    return batch


def build_load_report(
    batch: DataFrame, existing_df: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Build a dry-run report per listed symbol for loading ``batch``, a result of :func:`spread_bars`."""
    existing_keys = (
        existing_df.select(*SPREAD_BAR_KEY)
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    counts = (
        batch.join(existing_keys, list(SPREAD_BAR_KEY), "left")
        .groupBy("symbol", F.expr("coalesce(tick_source, 'none') AS tick_source"))
        .agg(
            F.expr("count(*) AS bars"),
            F.expr("count_if(is_proxy) AS proxy_bars"),
            F.expr("count_if(is_stored IS NULL) AS new_rows"),
        )
    )
    return (
        instruments.select("symbol")
        .join(counts, "symbol", "left")
        .fillna("skipped", "tick_source")
        .fillna(0)
    )


def best_available_spread(
    bars: DataFrame,
    primary_ticks: DataFrame,
    secondary_ticks: DataFrame,
    instruments: DataFrame,
) -> DataFrame:
    """Return each bar's spread and its source, falling back per minute from primary to secondary to high-low range."""
    spread_exprs = {
        "primary": "primary_spread",
        "secondary": "secondary_spread",
        "range": "nanvl(high - low, NULL)",
    }
    joined = latest_per_minute(bars.select("seq", "symbol", "time", "high", "low"))
    for source, ticks in (("primary", primary_ticks), ("secondary", secondary_ticks)):
        spreads = minute_summary(ticks).selectExpr(
            *MINUTE_KEY, f"spread_tick AS {source}_spread"
        )
        joined = joins.join_bars_ticks(joined, spreads)
    when_clauses = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{source}'"
        for source, expr in spread_exprs.items()
    )
    return joins.join_contracts(joined, instruments).select(
        *MINUTE_KEY,
        scale_by_contract(
            F.expr(f"coalesce({', '.join(spread_exprs.values())})")
        ).alias("spread"),
        F.expr(f"CASE {when_clauses} ELSE 'none' END AS spread_source"),
    )
