"""Running totals and row numbers over a series that is too long for one task.

Each block is aggregated to one row, a window over those few rows computes each block's prefix aggregate,
and the prefixes are joined back so that blocks can be processed independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from spreadloom.operators.blocks import SeriesSpec, join_block_summaries


def with_preceding_max(df: DataFrame, series: SeriesSpec, **exprs: Column) -> DataFrame:
    """Add one column per named expression with its maximum over the series' preceding rows, or null if none.

    The maximum of a struct that starts with the series' ordering columns is the latest one, so this also
    works as a forward fill.
    """
    return _with_preceding_aggregate(df, series, exprs, F.max, greatest)


def with_preceding_sum(df: DataFrame, series: SeriesSpec, **exprs: Column) -> DataFrame:
    """Add one column per named expression with its sum over the series' preceding rows, or 0 if none."""
    return _with_preceding_aggregate(
        df,
        series,
        exprs,
        F.sum,
        lambda left, right: zeroifnull(left) + zeroifnull(right),
    )


def with_position(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add ``position``, the zero-based row number within the series."""
    return with_preceding_sum(df, series, position=lit(1))


def with_series_sum(
    df: DataFrame, series: SeriesSpec, output_col: str, value: Column
) -> DataFrame:
    """Add the series total of ``value``. Joins per block, as the series keys would put a series in one partition."""
    blocked_df = series.with_block(df)
    block_totals = blocked_df.groupBy(series.block_key).agg(
        F.sum(value).alias(output_col)
    )
    series_totals = block_totals.withColumn(
        output_col, F.sum(output_col).over(Window.partitionBy(*series.keys))
    )
    return join_block_summaries(blocked_df, series_totals, series.block_key).select(
        *df.columns, output_col
    )


def _with_preceding_aggregate(
    df: DataFrame,
    series: SeriesSpec,
    exprs: dict[str, Column],
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    prefix_cols = {name: f"_carried_{name}" for name in exprs}
    prior_blocks = (
        Window.partitionBy(*series.keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = series.within_block().rowsBetween(Window.unboundedPreceding, -1)

    blocked_df = series.with_block(df)
    totals = blocked_df.groupBy(series.block_key).agg(
        *[agg_fn(exprs[name]).alias(prefix_cols[name]) for name in exprs]
    )
    prefixes = totals.withColumns(
        {name: agg_fn(name).over(prior_blocks) for name in prefix_cols.values()}
    )
    results = [
        merge_fn(col(prefix_cols[name]), agg_fn(exprs[name]).over(prior_rows)).alias(
            name
        )
        for name in exprs
    ]
    return join_block_summaries(blocked_df, prefixes, series.block_key).select(
        *df.columns, *results
    )
