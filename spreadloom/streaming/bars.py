"""Streaming jobs for bar feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter

from spreadloom.analytics.bars import merge_ohlc_aggs
from spreadloom.functions.numbers import all_positive
from spreadloom.functions.spreads import is_valid_bar, volume_with_fallback
from spreadloom.functions.times import (
    HOUR,
    SECOND,
    WEEK,
    floor_minute,
    floor_time,
    period_index,
)
from spreadloom.operators import joins
from spreadloom.operators.blocks import SeriesSpec, arrival_series
from spreadloom.operators.dedupe import keep_max_per_key, latest_per_minute
from spreadloom.operators.minutes import TICK_TOTALS, minute_totals, with_mean_quotes
from spreadloom.operators.ordered import with_preceding_max, with_position
from spreadloom.operators.smoothing import SmoothingSpec, smoothing_pages, with_smoothed
from spreadloom.plans import terminal
from spreadloom.ranges import EPOCH, TimeRange, coalesce_spans
from spreadloom.schemas import (
    MINUTE_GROUP_COLUMNS,
    MINUTE_KEY,
    PRICE_COLUMNS,
    SPREAD_BAR_KEY,
    SPREAD_BARS,
)
from spreadloom.session import materialize, read_once
from spreadloom.sources.feeds import PRIMARY_TICKS, PUBLIC_BARS, TERMINAL_BARS
from spreadloom.store.datasets import write_if_absent
from spreadloom.store.revisions import RevisedTable
from spreadloom.store.spread_store import SpreadStore
from spreadloom.store.tables import PartitionLayout, Table
from spreadloom.streaming.jobs import StreamingJob
from spreadloom.streaming.ticks import TICK_TOTALS_SCHEMA

# Maximum number of tick time ranges read per micro-batch of bars.
_MAX_TICK_SPANS = 4
_PRICES_SCHEMA = ", ".join(f"{price} double" for price in PRICE_COLUMNS)
_BAR_SCHEMA = f"time timestamp, seq long, {_PRICES_SCHEMA}, tick_volume long"


class LiveSpreadBars(StreamingJob):
    """Publishes each public bar as a spread bar immediately, and updates it when ticks or corrections arrive.

    The table has one row per symbol and minute. Alongside the eight published columns it stores the source
    bar and tick totals, including for minutes that have ticks but no bar yet.
    """

    feeds = (PUBLIC_BARS, PRIMARY_TICKS)

    def __init__(self, spark: SparkSession, output: str, instruments: DataFrame):
        super().__init__(spark, output)
        self.instruments = instruments
        schema = f"{SPREAD_BARS.toDDL()}, minute timestamp, bar struct<{_BAR_SCHEMA}>, {TICK_TOTALS_SCHEMA}"
        self.table = RevisedTable(spark, f"{output}/spread_bars", schema, "minute")

    def writer(self, bars: DataFrame, ticks: DataFrame) -> DataStreamWriter:
        bar = struct("time", "seq", *PRICE_COLUMNS, "tick_volume").alias("bar")
        streams = [
            PUBLIC_BARS.standardize(bars).select("symbol", "time", bar),
            PRIMARY_TICKS.standardize(ticks),
        ]
        return (
            joins.union_all(streams)
            .drop("seq", "vol")
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return

        def merge_by_minute(*dfs: DataFrame) -> DataFrame:
            totals = [expr(f"sum({name}) AS {name}") for name in TICK_TOTALS]
            return (
                joins.union_all(dfs)
                .groupBy(MINUTE_GROUP_COLUMNS)
                .agg(expr("max(bar) AS bar"), *totals)
            )

        listed_rows = joins.filter_listed_symbols(batch, self.instruments).withColumn(
            "minute", floor_minute("time")
        )
        with read_once(listed_rows):
            bars = listed_rows.where("bar IS NOT NULL").select(*MINUTE_KEY, "bar")
            tick_totals = materialize(
                minute_totals(listed_rows.where("bar IS NULL")).select(
                    *MINUTE_KEY, *TICK_TOTALS
                )
            )
            updates = joins.union_all([bars, tick_totals])
            merged = merge_by_minute(
                self.table.before(batch_id, updates).select(*updates.columns), updates
            )
            enriched = joins.join_contracts(
                with_mean_quotes(merged), self.instruments
            ).select("*", "bar.*")
            spread_bars = joins.project_spread_bars(
                enriched, volume_with_fallback(), "minute", "bar", *TICK_TOTALS
            )
            self.table.revise(spread_bars, batch_id)

    def read(self) -> DataFrame:
        return self.table.read(*SPREAD_BARS.names).where("time IS NOT NULL")


class StoreLoad(StreamingJob):
    """Inserts incoming terminal bars into a store. The first bar per key is kept and never updated.

    ``ticks`` is called for every batch and returns standardized terminal ticks for a time range. A minute's ticks must
    land before its bar. Each batch's inserted row counts per symbol are written to ``<output>/reports/new_rows``.
    """

    feeds = (TERMINAL_BARS,)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        store: SpreadStore,
        ticks: Callable[[TimeRange], DataFrame],
        instruments: DataFrame,
    ):
        super().__init__(spark, output)
        self.store = store
        self.ticks = ticks
        self.instruments = instruments

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        return TERMINAL_BARS.standardize(bars).writeStream.foreachBatch(self.apply)

    def apply(self, bars: DataFrame, batch_id: int) -> None:
        bounds = bars.groupBy(period_index("time", HOUR)).agg(
            F.min(unix_seconds("time")), F.max(unix_seconds("time"))
        )
        spans = coalesce_spans([row[1:] for row in bounds.collect()], _MAX_TICK_SPANS)
        if not spans:
            return
        ranges = [
            TimeRange(EPOCH + start * SECOND, EPOCH + end * SECOND).whole_minutes()
            for start, end in spans
        ]
        spreads = terminal.minute_spreads(joins.union_all(map(self.ticks, ranges)))
        earliest_bars = keep_max_per_key(
            bars.withColumn("earliness", -col("seq")), SPREAD_BAR_KEY, ["earliness"]
        )
        batch = materialize(
            terminal.spread_bars(earliest_bars, spreads, self.instruments)
        )
        new_bars = self.store.unseen(batch, SPREAD_BAR_KEY, along="time")
        # Write the report once, before appending: a replay would find the rows already stored and count zero.
        report_path = f"{self.output}/reports/new_rows/batch_id={batch_id}"
        write_if_absent(self.spark, joins.count_new_rows(batch, new_bars), report_path)
        self.store.append(new_bars, checked=True)

    def read(self) -> DataFrame:
        return self.store.read()


class HourlyBars(StreamingJob):
    """Maintains hourly bars, handling duplicate and corrected minute bars.

    A high cannot be retracted from an aggregate, so the latest bar per minute is stored and affected hours are
    recomputed from those. An hour with no valid bars left is soft-deleted with the ``deleted`` flag.
    """

    feeds = (PUBLIC_BARS,)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        key_schema = "symbol string, hour_start timestamp"
        schema = f"{key_schema}, minute timestamp, {_BAR_SCHEMA}"
        self.minutes = RevisedTable(
            spark, f"{output}/latest_bars", schema, "hour_start", more_keys=["minute"]
        )
        schema = f"{key_schema}, {_PRICES_SCHEMA}, bars long, tick_volume long, deleted boolean"
        self.hours = RevisedTable(spark, f"{output}/hourly_bars", schema, "hour_start")

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        return PUBLIC_BARS.standardize(bars).writeStream.foreachBatch(self.apply)

    def apply(self, bars: DataFrame, batch_id: int) -> None:
        if self.hours.has_batch(batch_id):
            return
        incoming = bars.withColumns(
            {"hour_start": floor_time("time", HOUR), "is_new": lit(True)}
        )
        latest = materialize(
            latest_per_minute(
                joins.union_all([self.minutes.before(batch_id, incoming), incoming])
            )
        )
        self.minutes.revise(latest.where("is_new"), batch_id)
        valid_bar = when(is_valid_bar(), struct("time", *PRICE_COLUMNS, "tick_volume"))
        hourly = (
            latest.withColumn("bar", valid_bar)
            .select("symbol", "hour_start", "bar.*")
            .groupBy("symbol", "hour_start")
        )
        totals = expr("count(time) AS bars"), expr(
            "coalesce(sum(tick_volume), 0) AS tick_volume"
        )
        self.hours.revise(
            hourly.agg(*merge_ohlc_aggs("time"), *totals).selectExpr(
                "*", "bars = 0 AS deleted"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.hours.read().where("NOT deleted").drop("deleted")


class LiveAverages(StreamingJob):
    """Appends exponential moving averages (EMAs) of the close for each terminal bar newer than its symbol's latest.

    Duplicates, corrections and late bars are skipped, so output rows never change. ``<output>/state`` holds the latest
    row per symbol. Each batch is processed in blocks, so no single task receives all of a symbol's bars.
    """

    feeds = (TERMINAL_BARS,)

    def __init__(
        self, spark: SparkSession, output: str, periods: Sequence[int] = (12, 26)
    ):
        super().__init__(spark, output)
        self.smoothings = {
            f"ema_{period}": SmoothingSpec.exponential(f"ema_{period}", period)
            for period in periods
        }
        ema_schema = ", ".join(f"{name} double" for name in self.smoothings)
        schema = f"symbol string, time timestamp, seq long, close double, {ema_schema}"
        self.state = Table(
            spark,
            f"{output}/state",
            schema,
            PartitionLayout({"edition": lit("current")}, ("symbol",)),
        )
        by_batch = PartitionLayout({"batch": col("batch_id").cast("string")}, ())
        self.averages = Table(
            spark, f"{output}/averages", f"{schema}, batch_id long", by_batch
        )

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        closes = (
            TERMINAL_BARS.standardize(bars)
            .where(all_positive("close"))
            .select("symbol", "time", "seq", "close")
        )
        return closes.writeStream.foreachBatch(self.apply)

    def apply(self, closes: DataFrame, batch_id: int) -> None:
        if self.state.has_batch(batch_id):
            return
        # A null seq sorts each symbol's state row first. An EMA is seeded by its first value, so it resumes from there.
        state = self.state.read()
        incoming = closes.withColumns(dict.fromkeys(self.smoothings, col("close")))
        seeded = state.withColumn("seq", lit(None).cast("long")).unionByName(incoming)
        with_max_time = with_preceding_max(
            seeded, arrival_series(closes), newest=col("time")
        )
        in_order = materialize(
            with_max_time.where("newest IS NULL OR time > newest").drop("newest")
        )

        pages = smoothing_pages(*self.smoothings.values())
        numbered = with_position(
            in_order, SeriesSpec(("symbol",), ("time",), period_index("time", WEEK))
        )
        smoothed = with_smoothed(
            pages.assign(numbered), pages, **self.smoothings
        ).where("seq IS NOT NULL")
        self.averages.overwrite(
            smoothed.withColumn("batch_id", lit(batch_id).cast("long"))
        )
        batch_averages = self.averages.read(batch=batch_id).drop("batch_id")
        self.state.rewrite(
            keep_max_per_key(state.union(batch_averages), ["symbol"], ["time"]),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.averages.read().drop("batch_id")
