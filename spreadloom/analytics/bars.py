"""Build time bars and tick-count bars from deduplicated quotes, and resample bars to longer periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_utc_timestamp,
    lag,
    lit,
    struct,
    when,
)

from spreadloom.functions.numbers import all_positive
from spreadloom.functions.spreads import scale_by_contract
from spreadloom.functions.times import DAY, HOUR, MINUTE, shift, utc_date
from spreadloom.operators.blocks import deduplicate_in_blocks, tick_series
from spreadloom.operators.joins import join_contracts, filter_listed_symbols
from spreadloom.operators.minutes import aggregate_distinct_by_minute
from spreadloom.operators.ordered import with_position
from spreadloom.schemas import MINUTE_GROUP_COLUMNS, MINUTE_KEY, PRICE_COLUMNS

FRAME_MINUTES = (5, 15, 60, 240, 1440)


def merge_ohlc_aggs(order_by: str = "minute") -> list[Column]:
    """Return aggregate expressions that merge a group of bars into one OHLC bar."""
    return _build_ohlc_aggs(order_by, "open", "high", "low", "close")


def build_bars_from_quotes(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build one-minute spread bars from bid prices, with the volume-weighted mid price as ``vwap``."""
    volume = when(all_positive("vol"), col("vol"))
    minute_bars = aggregate_distinct_by_minute(
        quotes,
        *_build_ohlc_aggs("struct(time, seq)", "bid", "bid", "bid", "bid"),
        expr("count(*) AS tick_volume"),
        expr("avg(ask - bid) AS spread"),
        (F.sum(expr("(bid + ask) / 2") * volume) / F.sum(volume)).alias("vwap"),
    )
    return (
        join_contracts(minute_bars, instruments)
        .withColumn("spread", scale_by_contract("spread"))
        .drop("contract")
    )


def repair_bars(
    bars: DataFrame, quotes: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return valid bars for listed symbols, backfilling gaps left by missing or invalid bars from quotes.

    ``source`` is 'vendor' or 'ticks'. Unlike a forward-filled close, a rebuilt bar contains observed prices.
    """
    value_cols = [*PRICE_COLUMNS, "tick_volume"]
    sources = {
        "vendor": filter_listed_symbols(bars, instruments),
        "ticks": build_bars_from_quotes(quotes, instruments),
    }
    vendor, ticks = (
        df.select(*MINUTE_GROUP_COLUMNS, struct(*value_cols).alias(name))
        for name, df in sources.items()
    )
    merged = vendor.join(ticks, MINUTE_GROUP_COLUMNS, "full").withColumn(
        "bar", coalesce("vendor", "ticks")
    )
    return merged.selectExpr(
        *MINUTE_KEY, "bar.*", "if(vendor IS NULL, 'ticks', 'vendor') AS source"
    )


def tick_count_bars(quotes: DataFrame, ticks_per_bar: int = 100) -> DataFrame:
    """Build bars of ``ticks_per_bar`` consecutive quotes over each symbol's full history. The last may be partial."""
    indexed = with_position(*deduplicate_in_blocks(quotes.drop("vol"), tick_series()))
    return indexed.groupBy(
        "symbol", expr(f"position div {ticks_per_bar} + 1 AS bar_no")
    ).agg(
        expr("min(time) AS start_time"),
        expr("max(time) AS end_time"),
        *_build_ohlc_aggs("position", "bid", "bid", "bid", "bid"),
        expr("count(*) AS quotes"),
        expr("avg(ask - bid) AS mean_spread"),
    )


def resample(
    spread_bars: DataFrame, timeframes: Sequence[int] = FRAME_MINUTES
) -> DataFrame:
    """Resample spread bars to each of ``timeframes`` (in minutes), aligned to UTC midnight.

    No period crosses midnight, so all timeframes share one shuffle by symbol and day.
    """
    if any(timeframe <= 0 or DAY % (timeframe * MINUTE) for timeframe in timeframes):
        raise ValueError(
            f"every frame must divide a day, unlike some of {list(timeframes)}"
        )
    partitioned = spread_bars.withColumn("day", utc_date("minute")).repartition(
        "symbol", "day"
    )
    exploded = partitioned.withColumn(
        "frame_minutes", explode(lit(sorted(set(timeframes))))
    )
    period_start = expr(
        "timestamp_seconds(unix_seconds(minute) - pmod(unix_seconds(minute), 60 * frame_minutes)) AS period_start"
    )
    resampled = exploded.groupBy("symbol", "day", "frame_minutes", period_start).agg(
        *merge_ohlc_aggs(),
        expr("count(*) AS bars"),
        expr("coalesce(sum(tick_volume), 0) AS tick_volume"),
        expr("avg(spread) AS spread"),
    )
    return resampled.drop("day")


def trading_day_bars(
    bars: DataFrame, timezone: str = "America/New_York", closing_hour: int = 17
) -> DataFrame:
    """Build daily bars ending at ``closing_hour`` local time, with the opening gap from the previous close."""
    trade_date = utc_date(
        shift(from_utc_timestamp("minute", timezone), HOUR, 24 - closing_hour)
    )
    daily = bars.groupBy("symbol", trade_date.alias("trade_date")).agg(
        *merge_ohlc_aggs(), expr("count(*) AS bars")
    )
    # Each window partition has one row per day, regardless of the symbol's bar or tick count.
    previous_close = lag("close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return daily.withColumn("opening_gap", col("open") - previous_close)


def _build_ohlc_aggs(
    order_by: str, open_col: str, high_col: str, low_col: str, close_col: str
) -> list[Column]:
    return [
        expr(f"min_by({open_col}, {order_by}) AS open"),
        expr(f"max({high_col}) AS high"),
        expr(f"min({low_col}) AS low"),
        expr(f"max_by({close_col}, {order_by}) AS close"),
    ]
