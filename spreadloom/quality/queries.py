"""Data quality queries with default settings, each taking a SparkSession and a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spreadloom.operators.joins import union_all
from spreadloom.quality import agreement, bars, ticks
from spreadloom.session import new_scratch_path
from spreadloom.sources.feeds import (
    PRIMARY_TICKS,
    PUBLIC_BARS,
    SECONDARY_TICKS,
    TERMINAL_BARS,
    TICK_FEEDS,
)
from spreadloom.sources.landing import LandingZone
from spreadloom.store.tables import by_symbol, publish


def validate_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each public bar's validation result, writing valid bars to a clean table and quarantining the rest."""
    landing = LandingZone(spark, data_dir)
    return bars.validate_bars(
        landing.landed(PUBLIC_BARS),
        landing.instruments(),
        output or new_scratch_path(spark, "validate"),
    )


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each public bar and the delivery that superseded it."""
    return bars.build_version_history(LandingZone(spark, data_dir).rows(PUBLIC_BARS))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the public bars and count the missing minutes recoverable from primary ticks."""
    landing = LandingZone(spark, data_dir)
    return bars.find_gaps(landing.rows(PUBLIC_BARS), landing.rows(PRIMARY_TICKS))


def fill_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public bars as a regular series, forward-filling the last close across gaps of up to an hour."""
    return bars.fill_gaps(LandingZone(spark, data_dir).bars())


def quote_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, one-sided, crossed, locked and good quotes per tick feed, symbol and day."""
    landing = LandingZone(spark, data_dir)
    graded_dfs = (
        ticks.grade_ticks(landing.landed(feed), feed).withColumn("feed", lit(name))
        for name, feed in TICK_FEEDS.items()
    )
    return ticks.daily_quote_quality(union_all(graded_dfs))


def tick_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary quotes whose mid price deviates from the rolling median by more than 1%."""
    return ticks.find_spikes(LandingZone(spark, data_dir).quotes())


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive identical quotes in the primary feed."""
    return ticks.find_stale_runs(LandingZone(spark, data_dir).quotes())


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order primary ticks per symbol and day."""
    return ticks.lateness_report(LandingZone(spark, data_dir).rows(PRIMARY_TICKS))


def consolidate_bar_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge public and terminal bars, flag mismatches and write the result partitioned by symbol."""
    landing = LandingZone(spark, data_dir)
    merged_df = agreement.consolidate_bars(landing.bars(), landing.bars(TERMINAL_BARS))
    path = f"{output or new_scratch_path(spark, 'consolidate')}/consolidated_bars"
    return publish(merged_df, path, by_symbol("minute")).read()


def terminal_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clock offset in hours between the terminal and public feeds for each symbol."""
    landing = LandingZone(spark, data_dir)
    return agreement.estimate_clock_offsets(landing.bars(), landing.bars(TERMINAL_BARS))


def proxy_spread_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of using high minus low as a proxy for each symbol's spread."""
    landing = LandingZone(spark, data_dir)
    return agreement.compute_proxy_error(
        landing.bars(), landing.quotes(), landing.instruments()
    )


def compare_tick_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely the fallback feed tracks the primary feed per symbol and day."""
    landing = LandingZone(spark, data_dir)
    return agreement.compare_quotes(landing.quotes(), landing.quotes(SECONDARY_TICKS))
