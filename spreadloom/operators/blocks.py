"""Partition an ordered series into consecutive blocks that each fit in one task.

``Window.partitionBy("symbol")`` would send all rows of a high-volume symbol to one task. The ordered operators
process blocks instead, and pass only a few rows per block to a second, much smaller stage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from spreadloom.functions.times import HOUR, WEEK, period_index
from spreadloom.schemas import MINUTE_GROUP_COLUMNS
from spreadloom.session import materialize, get_shuffle_partitions

# A block with fewer rows than this is never worth splitting.
_SMALL_BLOCK_ROWS = 2000
# Target number of rows sorted per task, regardless of series length.
_TASK_ROWS = 500_000


@dataclass(frozen=True)
class SeriesSpec:
    """Partitioning and ordering: one series per ``keys``, sorted by ``order``, with ``block`` non-decreasing."""

    keys: Sequence[str]
    order: Sequence[str]
    block: Column

    @property
    def block_key(self) -> list[str]:
        return ["_block", *self.keys]

    def with_block(self, rows: DataFrame) -> DataFrame:
        # A nullable join key would add a filter to only one side of the join, preventing scan reuse.
        return rows.withColumn("_block", coalesce(self.block, lit(0)))

    def within_block(self) -> WindowSpec:
        return Window.partitionBy(self.block_key).orderBy(*self.order)


def bar_series(*more_keys: str) -> SeriesSpec:
    """Return the spec for each symbol's bars in time order, in weekly blocks of at most 10,080 bars."""
    return SeriesSpec(("symbol", *more_keys), ("minute",), period_index("minute", WEEK))


def tick_series(order: Sequence[str] = ("time", "seq")) -> SeriesSpec:
    """Return the time-ordered tick spec per symbol. Hourly blocks are unbounded, so use :func:`deduplicate_in_blocks`."""
    return SeriesSpec(("symbol",), order, period_index("time", HOUR))


def minute_series() -> SeriesSpec:
    """Return a spec with one series per symbol and ``minute``, each a single block unless it is skewed."""
    return SeriesSpec(MINUTE_GROUP_COLUMNS, ("time", "seq"), lit(0))


def arrival_series(rows: DataFrame) -> SeriesSpec:
    """Return the spec for each symbol's rows in arrival order, in equal-width ``seq`` blocks with nulls first."""
    min_seq, max_seq = rows.selectExpr(
        "coalesce(min(seq), 0)", "coalesce(max(seq), 0)"
    ).first()
    width = max(
        (max_seq - min_seq) // (16 * get_shuffle_partitions(rows.sparkSession)) + 1,
        _SMALL_BLOCK_ROWS,
    )
    return SeriesSpec(
        ("symbol",), ("seq",), expr(f"seq div {width} - {min_seq}L div {width}")
    )


def deduplicate_in_blocks(
    rows: DataFrame, series: SeriesSpec
) -> tuple[DataFrame, SeriesSpec]:
    """Return the deduplicated rows and a spec in which no block is much larger than one task's share.

    Duplicates are adjacent once a block is sorted, so they are dropped in the shuffle that the caller needs anyway.
    """
    non_key_cols = [name for name in rows.columns if name not in series.keys]
    rows, series, total = split_skewed_blocks(rows, series, drop_copies=True)
    equals_previous = [
        lag(name).over(series.within_block()).eqNullSafe(col(name))
        for name in non_key_cols
    ]
    flagged = _repartition_by_block(rows, series, total).withColumn(
        "_copy", reduce(and_, equals_previous)
    )
    return flagged.where("NOT _copy").drop("_copy", "_range"), replace(
        series, block=col("_block")
    )


def split_skewed_blocks(
    rows: DataFrame, series: SeriesSpec, drop_copies: bool = False
) -> tuple[DataFrame, SeriesSpec, int]:
    """Split skewed blocks evenly and return the rows, the updated spec and the input row count.

    Rows in the other blocks are neither shuffled nor materialized.
    """
    unskewed, skewed, total = separate_skewed_blocks(rows, series)
    if skewed is None:
        return rows, series, total
    rebalanced, _ = split_evenly(skewed.distinct() if drop_copies else skewed, series)
    block = series.block.cast("long") * _num_range_partitions(rows) + col("_range")
    return (
        unskewed.withColumn("_range", lit(0)).unionByName(rebalanced),
        replace(series, block=block),
        total,
    )


def separate_skewed_blocks(
    rows: DataFrame, series: SeriesSpec
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows of unskewed blocks, the rows of skewed blocks (or None), and the total row count.

    A block is skewed if it exceeds half of one task's share. Detection shuffles only counts. There are fewer than
    two skewed blocks per task, so their keys are broadcast.
    """
    spark = rows.sparkSession
    block_rows = series.with_block(rows)
    max_skewed_blocks = 2 * get_shuffle_partitions(spark)
    block_sizes = block_rows.groupBy(series.block_key).agg(count("*").alias("_size"))
    largest = (
        block_sizes.where(col("_size") > _SMALL_BLOCK_ROWS)
        .orderBy(desc("_size"))
        .limit(max_skewed_blocks)
    )
    # Avoid Observation: after using one, Spark 4.1 cannot serialize the session or any model just fitted in it.
    totals = block_sizes.agg(expr("coalesce(sum(_size), 0) AS _total"))
    skew_stats = totals.join(
        largest, col("_size") > col("_total") / max_skewed_blocks, "left"
    ).toArrow()
    total = skew_stats["_total"][0].as_py()
    if skew_stats["_size"].null_count:
        return rows, None, total
    skewed_keys = broadcast(spark.createDataFrame(skew_stats))
    unskewed, skewed = (
        block_rows.join(skewed_keys, series.block_key, how)
        for how in ("left_anti", "left_semi")
    )
    return unskewed.select(*rows.columns), skewed.select(*rows.columns), total


def split_evenly(rows: DataFrame, series: SeriesSpec) -> tuple[DataFrame, SeriesSpec]:
    """Split rows by range partitioning, which divides even a burst within one millisecond but costs a shuffle.

    The result is materialized because Spark may choose different partition boundaries on each recomputation.
    """
    partitioned = rows.repartitionByRange(
        _num_range_partitions(rows), *series.keys, *series.order
    )
    return materialize(partitioned.withColumn("_range", spark_partition_id())), replace(
        series, block=col("_range")
    )


def join_block_summaries(
    rows: DataFrame, summaries: DataFrame, block_key: list[str]
) -> DataFrame:
    """Join each row to its block's single summary row, leaving the result partitioned by block.

    Spark estimates the summaries to be as large as the rows. Without the join hint it may broadcast the rows,
    which then end up in the few tasks that hold the summaries.
    """
    return rows.join(summaries.hint("shuffle_hash"), block_key)


def _repartition_by_block(rows: DataFrame, series: SeriesSpec, total: int) -> DataFrame:
    """Add the block column and repartition by block, deriving the partition count from the ``total`` row count.

    Spark sizes partitions by compressed bytes, which allows millions of ticks in each. Small inputs are left to Spark.
    """
    spark = rows.sparkSession
    block_rows = series.with_block(rows)
    n_partitions = math.ceil(total / _TASK_ROWS)
    if n_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return block_rows
    # Spark prunes a known-constant key from a window but not from this repartition, which would add a second shuffle.
    opaque_key = inline(array(struct(*series.block_key)))
    keyed = block_rows.select(*block_rows.drop(*series.block_key).columns, opaque_key)
    return keyed.select(*block_rows.columns).repartition(
        n_partitions, *series.block_key
    )


def _num_range_partitions(rows: DataFrame) -> int:
    return 4 * get_shuffle_partitions(rows.sparkSession)
