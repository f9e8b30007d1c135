"""Tick feed quality checks: invalid quotes, price spikes, stale quotes and late arrivals.

Duplicate deliveries of a tick are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, lag, when

from spreadloom.functions.numbers import is_finite
from spreadloom.functions.times import MILLISECOND, MINUTE, utc_date
from spreadloom.operators.blocks import (
    arrival_series,
    deduplicate_in_blocks,
    tick_series,
)
from spreadloom.operators.neighbours import filter_by_neighbours
from spreadloom.operators.ordered import with_preceding_max
from spreadloom.operators.runs import merge_runs
from spreadloom.sources.feeds import Feed

QUOTE_GRADES = ("missing_side", "non_positive", "crossed", "locked", "good")


def grade_ticks(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each landed tick's date and ``grade``, the index of the first matching entry in ``QUOTE_GRADES``."""
    is_two_sided = is_finite("bid") & is_finite("ask")
    price_grade = expr(
        "CASE WHEN least(bid, ask) <= 0 THEN 1 WHEN ask < bid THEN 2 WHEN ask = bid THEN 3 ELSE 4 END"
    )
    grade = when(is_two_sided, price_grade).otherwise(0)
    return landed_df.select(
        "seq", "symbol", utc_date(feed.time()).alias("tick_date"), grade.alias("grade")
    )


def daily_quote_quality(graded_df: DataFrame) -> DataFrame:
    """Count duplicates and each grade per ``feed``, symbol and day. Invalid timestamps fall under a null date."""
    group_cols = ("feed", "symbol", "tick_date")
    deduped_df = graded_df.groupBy(*group_cols, "seq", "grade").agg(
        expr("count(*) AS copies")
    )
    return deduped_df.groupBy(*group_cols).agg(
        expr("sum(copies) AS row_count"),
        expr("sum(copies - 1) AS repeats"),
        *[
            expr(f"count_if(grade = {index}) AS {name}")
            for index, name in enumerate(QUOTE_GRADES)
        ],
    )


def find_spikes(
    quotes: DataFrame, radius: int = 5, threshold: float = 0.01
) -> DataFrame:
    """Find quotes whose mid deviates by more than ``threshold`` from the rolling median over +/- ``radius`` quotes."""
    mids_df = quotes.selectExpr("seq", "symbol", "time", "(bid + ask) / 2 AS mid")
    # The median lies between the window's min and max, so only the few quotes far from either need a sort.
    is_candidate = expr(
        f"mid / array_min(nearby) - 1 > {threshold} OR 1 - mid / array_max(nearby) > {threshold}"
    )
    candidates_df = filter_by_neighbours(
        *deduplicate_in_blocks(mids_df, tick_series()), "mid", radius, is_candidate
    )
    sorted_df = candidates_df.withColumn(
        "nearby", expr("sort_array(array_compact(nearby))")
    )
    median = "(nearby[(size(nearby) - 1) div 2] + nearby[size(nearby) div 2]) / 2"
    scored_df = sorted_df.selectExpr(
        *mids_df.columns,
        f"{median} AS local_median",
        f"mid / ({median}) - 1 AS deviation",
    )
    return scored_df.where(f"abs(deviation) > {threshold}")


def find_stale_runs(quotes: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive quotes with an unchanged bid and ask."""

    def is_unchanged(window: WindowSpec) -> Column:
        return (lag("bid").over(window) == col("bid")) & (
            lag("ask").over(window) == col("ask")
        )

    unit_runs_df = quotes.selectExpr(
        "symbol", "seq", "time", "time AS end_time", "1L AS quotes", "bid", "ask"
    )
    agg_exprs = [expr(f"max({name}) AS {name}") for name in ("end_time", "bid", "ask")]
    agg_exprs.append(expr("sum(quotes) AS quotes"))
    runs_df = merge_runs(
        *deduplicate_in_blocks(unit_runs_df, tick_series()),
        is_unchanged,
        agg_exprs,
        keep=col("quotes") >= min_length,
    )
    return runs_df.selectExpr(
        "symbol",
        "seq AS first_seq",
        "time AS start_time",
        "end_time",
        "quotes",
        "bid",
        "ask",
    )


def lateness_report(ticks: DataFrame) -> DataFrame:
    """Report tick lateness per symbol and day, relative to the latest event time already seen for the symbol."""
    deduped_df, arrivals = deduplicate_in_blocks(
        ticks.select("seq", "symbol", "time"), arrival_series(ticks)
    )
    delays_df = with_preceding_max(deduped_df, arrivals, newest=col("time")).select(
        "symbol",
        utc_date("time").alias("tick_date"),
        expr("greatest(unix_millis(newest) - unix_millis(time), 0) AS late_ms"),
    )
    return delays_df.groupBy("symbol", "tick_date").agg(
        expr("count(*) AS ticks"),
        expr("count_if(late_ms > 0) AS late_ticks"),
        expr(f"count_if(late_ms > {MINUTE // MILLISECOND}) AS over_minute"),
        expr("max(late_ms) AS max_late_ms"),
    )
