"""Deduplicated and validated bar and spread-bar series used by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spreadloom.functions.numbers import all_positive, is_finite
from spreadloom.functions.spreads import is_valid_bar
from spreadloom.functions.times import floor_minute, parse_store_time
from spreadloom.operators.dedupe import keep_max_per_key, latest_per_minute
from spreadloom.schemas import (
    MINUTE_GROUP_COLUMNS,
    MINUTE_KEY,
    PRICE_COLUMNS,
    SPREAD_BAR_VALUE_COLUMNS,
)
from spreadloom.sources.columns import with_column_once


def latest_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and minute, if valid. An invalid correction still supersedes earlier bars."""
    return (
        latest_per_minute(bars)
        .where(is_valid_bar())
        .select(*MINUTE_KEY, *PRICE_COLUMNS, "tick_volume")
    )


def latest_valid_spread_bars(stored_df: DataFrame) -> DataFrame:
    """Return the latest row per symbol and minute among those with a valid time, positive prices and finite spread."""
    valid_df = stored_df.where(all_positive(*PRICE_COLUMNS) & is_finite("spread"))
    parsed_df = with_column_once(valid_df, "time", parse_store_time("time")).where(
        "time IS NOT NULL"
    )
    bars = parsed_df.withColumn("minute", floor_minute("time"))
    return keep_max_per_key(
        bars, MINUTE_GROUP_COLUMNS, ("time", *SPREAD_BAR_VALUE_COLUMNS)
    ).select(*MINUTE_KEY, *SPREAD_BAR_VALUE_COLUMNS)
