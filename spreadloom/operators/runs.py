"""Gaps and islands: merge consecutive rows into runs, and overlapping intervals into ranges, of any length."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lag, lead, lit

from spreadloom.functions.times import DAY, period_index
from spreadloom.operators.blocks import SeriesSpec
from spreadloom.operators.ordered import with_preceding_max
from spreadloom.session import materialize


def merge_runs(
    df: DataFrame,
    series: SeriesSpec,
    continues_run: Callable[[WindowSpec], Column],
    agg_exprs: Sequence[Column],
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run, where ``continues_run`` tests whether a row extends the previous row's run.

    Each run has its first row's ordering columns and the ``agg_exprs``. These must be aliased to their input
    columns so that runs can be re-aggregated: runs are found within each block, then only each block's first
    and last runs are merged across block boundaries. ``keep`` filters completed runs; most single-row runs
    are filtered before aggregation, so the rejected ones use no aggregation memory.
    """
    keep = lit(True) if keep is None else keep

    def merge(
        segments: DataFrame,
        partition_by: Sequence[str],
        can_merge: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by, *series.keys).orderBy(*series.order)
        is_run_start = ~coalesce(can_merge(window), lit(False))
        flagged_df = segments.withColumns(
            {"_opens": is_run_start, "_last": lead(lit(True)).over(window).isNull()}
        )
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        numbered_df = flagged_df.withColumn(
            "_run", count_if("_opens").over(cumulative_window)
        )
        is_interior_singleton = expr("_opens AND _run > 1") & lead(
            "_opens", 1, False
        ).over(window)
        filtered_df = numbered_df.withColumn("_alone", is_interior_singleton).where(
            ~col("_alone") | keep
        )
        return filtered_df.groupBy(*series.keys, *partition_by, "_run").agg(
            *[
                expr(f"max(if(_opens, {name}, NULL)) AS {name}")
                for name in series.order
            ],
            *agg_exprs,
            expr("bool_or(_last) AS _last"),
        )

    def continues_across_blocks(window: WindowSpec) -> Column:
        return continues_run(window) & (lag("_block").over(window) != col("_block"))

    block_runs = merge(series.with_block(df), ["_block"], continues_run)
    # Completed runs stay partitioned by block. Boundary runs get a null _lane, so they share one partition per series.
    runs = block_runs.selectExpr(
        "*", "if(_run = 1 OR _last, NULL, _block) AS _lane"
    ).where(isnull("_lane") | keep)
    return (
        merge(runs, ["_lane"], continues_across_blocks)
        .where(keep)
        .drop("_lane", "_run", "_last")
    )


def merge_intervals(
    intervals: DataFrame, start_col: str, end_col: str, size_col: str
) -> DataFrame:
    """Transitively merge each symbol's overlapping or touching intervals, summing ``size_col``."""
    agg_exprs = F.max(end_col).alias(end_col), F.sum(size_col).alias(size_col)
    series = SeriesSpec(("symbol",), (start_col,), period_index(start_col, DAY))
    by_start_df = materialize(intervals.groupBy("symbol", start_col).agg(*agg_exprs))

    max_end_df = with_preceding_max(by_start_df, series, _reach=col(end_col))
    range_start = expr(f"if(_reach IS NULL OR {start_col} > _reach, {start_col}, NULL)")
    labelled_df = with_preceding_max(max_end_df, series, _opened=range_start)
    return labelled_df.groupBy(
        "symbol", coalesce(range_start, "_opened").alias(start_col)
    ).agg(*agg_exprs)
