"""Filter for the few rows that differ from their neighbours, shuffling the full series only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, isnull, lag, lead, lit, when

from spreadloom.operators.blocks import SeriesSpec


def filter_by_neighbours(
    df: DataFrame, series: SeriesSpec, value_col: str, radius: int, condition: Column
) -> DataFrame:
    """Filter rows by a ``condition`` on ``nearby``, the values from ``radius`` rows before to ``radius`` rows after.

    ``nearby`` is null-padded at the ends of the series. Most rows are evaluated within their block. Only
    rows near a block boundary, and their neighbours, are regrouped into one window partition per series.
    """

    def collect_neighbours(window: WindowSpec) -> Column:
        return array(
            *[
                lead(value_col, offset).over(window)
                for offset in range(-radius, radius + 1)
            ]
        )

    def is_near_boundary(distance: int) -> Column:
        marker = lit(True)
        window = series.within_block()
        return (
            lag(marker, distance).over(window).isNull()
            | lead(marker, distance).over(window).isNull()
        )

    blocked_df = series.with_block(df).withColumns(
        {
            "nearby": collect_neighbours(series.within_block()),
            "_cut_off": is_near_boundary(radius),
            "_lane": when(~is_near_boundary(2 * radius), col("_block")),
        }
    )
    boundary_window = Window.partitionBy(*series.keys, "_lane").orderBy(*series.order)
    neighbours = when(col("_cut_off"), collect_neighbours(boundary_window)).otherwise(
        col("nearby")
    )
    candidates = blocked_df.where(isnull("_lane") | condition).withColumn(
        "nearby", neighbours
    )
    return candidates.where(condition).select(*df.columns, "nearby")
