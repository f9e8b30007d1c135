"""Aggregate ticks to one row per symbol and minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import collect_set, expr, inline, struct

from spreadloom.functions.times import floor_minute
from spreadloom.schemas import MINUTE_GROUP_COLUMNS

TICK_TOTALS = ("bid_sum", "bid_count", "ask_sum", "ask_count", "tick_count")
_TICKS_PER_BUCKET = 1 << 18


def group_by_minute(ticks: DataFrame, *extra_keys: str) -> GroupedData:
    return ticks.withColumn("minute", floor_minute("time")).groupBy(
        *MINUTE_GROUP_COLUMNS, *extra_keys
    )


def minute_totals(ticks: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute sums and counts per symbol and minute. Unlike means, these are additive across batches.

    All rows are counted, including duplicates and rows without prices. For feeds without ``vol``,
    ``tick_vol_sum`` falls back to the tick count.
    """
    volume_expr = (
        "coalesce(sum(vol), 0D)" if "vol" in ticks.columns else "double(count(*))"
    )
    return group_by_minute(ticks, *extra_keys).agg(
        expr("sum(bid) AS bid_sum"),
        expr("count(bid) AS bid_count"),
        expr("sum(ask) AS ask_sum"),
        expr("count(ask) AS ask_count"),
        expr("count(*) AS tick_count"),
        expr(f"{volume_expr} AS tick_vol_sum"),
    )


def with_mean_quotes(totals: DataFrame) -> DataFrame:
    """Add ``avg_bid``, ``avg_ask`` and their difference ``spread_tick``.

    Each mean ignores nulls independently, so a one-sided tick still contributes to the side it quotes.
    """
    means = totals.selectExpr(
        "*",
        "try_divide(bid_sum, bid_count) AS avg_bid",
        "try_divide(ask_sum, ask_count) AS avg_ask",
    )
    return means.selectExpr("*", "nanvl(avg_ask - avg_bid, NULL) AS spread_tick")


def minute_summary(ticks: DataFrame) -> DataFrame:
    """Compute mean quotes, spread, tick count and volume for each symbol and minute that has ticks."""
    summary = with_mean_quotes(minute_totals(ticks))
    return summary.select(
        "symbol",
        "minute",
        "avg_bid",
        "avg_ask",
        "spread_tick",
        "tick_count",
        "tick_vol_sum",
    )


def aggregate_distinct_by_minute(ticks: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Deduplicate ticks, then aggregate them per symbol and minute.

    Ticks are bucketed by ``seq`` and collected into sets, which drops duplicates before the shuffle. Each ``seq``
    identifies one tick, so set size is bounded even for a heavily skewed minute, with no extra scan to detect skew.
    """
    tick_struct = struct(*[name for name in ticks.columns if name != "symbol"])
    buckets = group_by_minute(
        ticks.withColumn("_bundle", expr(f"seq div {_TICKS_PER_BUCKET}")), "_bundle"
    )
    deduped = buckets.agg(collect_set(tick_struct).alias("_ticks")).select(
        *MINUTE_GROUP_COLUMNS, inline("_ticks")
    )
    return deduped.groupBy(MINUTE_GROUP_COLUMNS).agg(*agg_exprs)


def minute_quote_width(quotes: DataFrame) -> DataFrame:
    """Compute ``quote_width``, the mean of ask minus bid over the distinct quotes of each symbol and minute."""
    widths = quotes.selectExpr("symbol", "time", "seq", "ask - bid AS width")
    return aggregate_distinct_by_minute(widths, expr("avg(width) AS quote_width"))
