"""Chunk planning and terminal data coverage for backfill requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, stack, unix_seconds, when

from spreadloom.functions.times import DAY, MICROSECOND, SECOND, shift
from spreadloom.operators.blocks import SeriesSpec
from spreadloom.operators.chunks import time_chunks
from spreadloom.operators.joins import union_all
from spreadloom.operators.ordered import with_preceding_sum
from spreadloom.operators.runs import merge_intervals
from spreadloom.ranges import DEFAULT_CHUNK_DAYS
from spreadloom.session import materialize


def plan_chunks(requests: DataFrame, chunk_days: int = DEFAULT_CHUNK_DAYS) -> DataFrame:
    """Merge overlapping requests and return chunks that cover each symbol's requested time exactly once."""
    if chunk_days <= 0:
        raise ValueError(f"the chunk length must be at least one day, not {chunk_days}")
    intervals = requests.where("start_at < end_at").selectExpr(
        "symbol", "start_at", "end_at", "1L AS requests"
    )
    merged_intervals = merge_intervals(intervals, "start_at", "end_at", "requests")
    chunks = time_chunks(merged_intervals, "start_at", "end_at", lit(chunk_days))
    return chunks.selectExpr(
        "symbol", "chunk_start", "chunk_end", "start_at AS range_start", "requests"
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose chunk length is zero or negative."""
    return requests.where("interval_days <= 0")


def chunk_coverage(requests: DataFrame, bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count the terminal bars and ticks in each chunk of each request.

    A chunk without bars is marked ``skipped``, and its ticks are not counted. A range join would duplicate
    each row for every overlapping request. Instead, cumulative counts are computed once at each chunk
    boundary, and a chunk's count is the difference between those at its end and its start.
    """
    chunks = time_chunks(
        requests,
        "start_at",
        "end_at",
        expr(f"coalesce(interval_days, {DEFAULT_CHUNK_DAYS})"),
    )
    # The last chunk of a request is end-inclusive.
    exclusive_end = when(
        expr("chunk_end = end_at"), shift("chunk_end", MICROSECOND)
    ).otherwise(col("chunk_end"))
    key_columns = ["request_id", "chunk_no", "symbol", "chunk_start", "chunk_end"]
    signed_bounds = stack(
        lit(2),
        lit(-1),
        _ceil_to_second("chunk_start"),
        lit(1),
        _ceil_to_second(exclusive_end),
    )
    boundaries = chunks.select(*key_columns, signed_bounds.alias("sign", "second"))

    # Prevent a broadcast join: Spark estimates the size of the boundaries from the requests before expansion.
    totals = (
        boundaries.join(
            _count_rows_before(boundaries, bars, ticks).hint("shuffle_hash"),
            ["symbol", "second"],
        )
        .groupBy(*key_columns)
        .agg(
            expr("sum(sign * bars_before) AS bars"),
            expr("sum(sign * ticks_before) AS ticks"),
        )
    )
    return totals.selectExpr(
        *key_columns, "bars", "if(bars = 0, 0L, ticks) AS ticks", "bars = 0 AS skipped"
    )


def _ceil_to_second(time: Column | str) -> Column:
    """Round a boundary up to epoch seconds. Terminal timestamps are whole seconds, so counts are unaffected."""
    return unix_seconds(shift(time, SECOND - MICROSECOND))


def _count_rows_before(
    boundaries: DataFrame, bars: DataFrame, ticks: DataFrame
) -> DataFrame:
    events = union_all(
        [
            bars.selectExpr("symbol", "unix_seconds(time) AS second", "true AS is_bar"),
            ticks.selectExpr(
                "symbol", "unix_seconds(time) AS second", "true AS is_tick"
            ),
            boundaries.selectExpr("symbol", "second", "true AS is_border"),
        ]
    )
    counts = events.groupBy("symbol", "second").agg(
        expr("count(is_bar) AS bars"),
        expr("count(is_tick) AS ticks"),
        expr("count(is_border) AS borders"),
    )
    series = SeriesSpec(
        ("symbol",), ("second",), expr(f"floor(second / {DAY // SECOND})")
    )
    cumulative = with_preceding_sum(
        materialize(counts), series, bars_before=col("bars"), ticks_before=col("ticks")
    )
    return cumulative.where("borders > 0").select(
        "symbol", "second", "bars_before", "ticks_before"
    )
