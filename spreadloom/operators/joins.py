"""Joins for building spread bars from bars and tick summaries, and for incremental loads.

A join side is broadcast only after a size check: Spark's own for file-backed tables, such as the
instruments, and :func:`broadcast_if_small` for computed ones. Otherwise it is shuffled, and Spark splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from spreadloom.functions.spreads import spread_with_fallback
from spreadloom.functions.times import floor_minute, format_time
from spreadloom.operators.keys import fail_on_duplicate_key
from spreadloom.schemas import MINUTE_GROUP_COLUMNS, PRICE_COLUMNS
from spreadloom.session import materialize

# Roughly tens of megabytes, assuming a few narrow columns per row.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it has at most :data:`MAX_BROADCAST_ROWS` rows.

    Spark estimates an aggregate to be as large as its input, and would otherwise shuffle both sides by the join key.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_listed_symbols(df: DataFrame, instruments: DataFrame) -> DataFrame:
    return df.join(instruments, "symbol", "left_semi")


def join_contracts(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each symbol's ``contract`` size, dropping symbols that are not in ``instruments``."""
    return df.join(instruments, "symbol")


def distinct_symbols(df: DataFrame) -> DataFrame:
    return df.select("symbol").distinct()


def symbols_without_bars(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the listed symbols that have no bars and are therefore skipped by a load."""
    return instruments.select("symbol").join(
        distinct_symbols(bars), "symbol", "left_anti"
    )


def select_tick_sources(summaries: DataFrame) -> DataFrame:
    """Select one tick feed per symbol, using the secondary only if the primary has no ticks for that symbol."""
    return summaries.groupBy("symbol").agg(
        expr(
            "if(bool_or(tick_source = 'primary'), 'primary', 'secondary') AS tick_source"
        )
    )


def tick_source_failover(summaries: DataFrame, sources: DataFrame) -> DataFrame:
    """Filter minute summaries to the ``tick_source`` selected for each symbol."""
    return summaries.join(sources, ["symbol", "tick_source"], "left_semi")


def join_bars_ticks(
    bars: DataFrame, summaries: DataFrame, one_to_one: bool = False
) -> DataFrame:
    """Left join bars to tick summaries on symbol and minute.

    With ``one_to_one``, the job fails if the result has a duplicate join key, whichever side it came from.
    """
    if "minute" not in bars.columns:
        bars = bars.withColumn("minute", floor_minute("time"))
    joined_df = bars.join(summaries, MINUTE_GROUP_COLUMNS, "left")
    return (
        fail_on_duplicate_key(joined_df, MINUTE_GROUP_COLUMNS)
        if one_to_one
        else joined_df
    )


def project_spread_bars(
    joined_df: DataFrame, volume: Column, *extra_cols: Column | str
) -> DataFrame:
    """Select the eight stored columns and ``extra_cols`` from bars joined to contract sizes and tick summaries."""
    return joined_df.select(
        "symbol",
        format_time("time").alias("time"),
        *PRICE_COLUMNS,
        volume.alias("tick_volume"),
        spread_with_fallback().alias("spread"),
        *extra_cols,
    )


def new_rows(
    batch: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not yet stored. The join is null-safe, so null keys are not reinserted."""
    existing_keys = existing_df.selectExpr(
        *[f"`{key}` AS `_stored_{key}`" for key in keys]
    )
    return batch.join(
        existing_keys,
        expr(" AND ".join(f"`{key}` <=> `_stored_{key}`" for key in keys)),
        "left_anti",
    )


def count_new_rows(batch: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count ``new_rows`` per batch symbol, including zeros. ``new_df`` holds the batch rows not yet stored."""
    increments = batch.selectExpr("symbol", "0L AS added").union(
        new_df.selectExpr("symbol", "1L")
    )
    return increments.groupBy("symbol").agg(expr("sum(added) AS new_rows"))
