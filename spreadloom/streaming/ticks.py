"""Streaming jobs for tick feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from spreadloom.functions.spreads import is_valid_quote, quote_spread_bps
from spreadloom.functions.times import DAY, MICROSECOND, MINUTE, period_index, shift
from spreadloom.operators.blocks import SeriesSpec
from spreadloom.operators.joins import union_all
from spreadloom.operators.minutes import (
    TICK_TOTALS,
    group_by_minute,
    minute_totals,
    with_mean_quotes,
)
from spreadloom.operators.runs import merge_runs
from spreadloom.schemas import MINUTE_KEY
from spreadloom.session import materialize, read_once, run_concurrently
from spreadloom.sources.feeds import PRIMARY_TICKS, TERMINAL_TICKS, TICK_FEEDS
from spreadloom.store.datasets import write_if_absent
from spreadloom.store.revisions import RevisedTable
from spreadloom.store.tables import PartitionLayout, Table, by_day
from spreadloom.streaming.jobs import StreamingJob, SeenTickLog

TICK_TOTALS_SCHEMA = (
    "bid_sum double, bid_count long, ask_sum double, ask_count long, tick_count long"
)


class MinuteSummary(StreamingJob):
    """Incrementally updates the per-minute tick summary. The table also stores the totals used to compute each mean."""

    feeds = (TERMINAL_TICKS,)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        mean_fields = "avg_bid double, avg_ask double, spread_tick double"
        schema = f"symbol string, minute timestamp, {mean_fields}, {TICK_TOTALS_SCHEMA}"
        self.table = RevisedTable(spark, f"{output}/minute_summary", schema, "minute")

    def writer(self, ticks: DataFrame) -> DataStreamWriter:
        return TERMINAL_TICKS.standardize(ticks).writeStream.foreachBatch(self.apply)

    def apply(self, ticks: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        batch_totals = materialize(minute_totals(ticks))
        partial_totals = union_all(
            [self.table.before(batch_id, batch_totals), batch_totals]
        )
        totals = partial_totals.groupBy(*MINUTE_KEY).agg(
            *[expr(f"sum({name}) AS {name}") for name in TICK_TOTALS]
        )
        self.table.revise(with_mean_quotes(totals), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *MINUTE_KEY, "avg_bid", "avg_ask", "spread_tick", "tick_count"
        )


class TickArchive(StreamingJob):
    """Deduplicates and archives ticks, including duplicates redelivered much later with a new ``seq``.

    Rows with a null timestamp are quarantined in ``<output>/unreadable``, one directory per batch.
    """

    feeds = (PRIMARY_TICKS,)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "symbol string, time timestamp, bid double, ask double, vol double"
        self.table = Table(spark, f"{output}/ticks", schema, by_day("time"))

    def writer(self, ticks: DataFrame) -> DataStreamWriter:
        return ticks.writeStream.foreachBatch(self.apply)

    def apply(self, raw_ticks: DataFrame, batch_id: int) -> None:
        ticks = PRIMARY_TICKS.standardize(raw_ticks).drop("seq").distinct()
        invalid_ticks = raw_ticks.where(PRIMARY_TICKS.time().isNull())
        run_concurrently(
            self.spark,
            lambda: self.table.insert_new(ticks, ticks.columns, along="time"),
            lambda: write_if_absent(
                self.spark,
                invalid_ticks,
                f"{self.output}/unreadable/batch_id={batch_id}",
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class QuoteBoard(StreamingJob):
    """Tracks each symbol's best bid and ask across feeds, ignoring stale quotes.

    A feed's latest quote is stale if it is more than ``max_staleness`` older than the symbol's newest quote.
    The state store holds three quotes per symbol, selected by event time, so a late quote never replaces a newer one.
    """

    feeds = tuple(TICK_FEEDS.values())

    def __init__(
        self, spark: SparkSession, output: str, max_staleness: timedelta = MINUTE
    ):
        super().__init__(spark, output)
        self.fresh = max_staleness
        best_quote_fields = (
            "best_bid double, best_ask double, bid_feed string, ask_feed string"
        )
        schema = f"symbol string, as_of timestamp, live_feeds int, {best_quote_fields}"
        self.table = Table(
            spark,
            f"{output}/board",
            schema,
            PartitionLayout({"edition": lit("current")}, ("symbol",)),
        )

    def writer(
        self, primary: DataFrame, secondary: DataFrame, terminal: DataFrame
    ) -> DataStreamWriter:
        quotes = union_all(
            feed.standardize(raw_ticks)
            .where(is_valid_quote())
            .selectExpr(
                "symbol", f"struct(time, seq, bid, ask, '{name}' AS feed) AS quote"
            )
            for (name, feed), raw_ticks in zip(
                TICK_FEEDS.items(), (primary, secondary, terminal)
            )
        )
        latest_per_feed_sql = ", ".join(
            f"max(if(quote.feed = '{name}', quote, NULL))" for name in TICK_FEEDS
        )
        latest_quotes = quotes.groupBy("symbol").agg(
            expr(f"array({latest_per_feed_sql}) AS quotes")
        )
        return (
            self._board(latest_quotes)
            .writeStream.outputMode("complete")
            .foreachBatch(lambda best_quotes, _: self.table.overwrite(best_quotes))
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _board(self, latest_quotes: DataFrame) -> DataFrame:
        """Select the best fresh bid and ask. Quotes are ordered by feed priority, which breaks ties on price."""
        is_fresh = f"unix_micros(as_of) - unix_micros(quote.time) <= {self.fresh // MICROSECOND}"
        return (
            latest_quotes.selectExpr("*", "array_max(quotes.time) AS as_of")
            .selectExpr("*", f"filter(quotes, quote -> {is_fresh}) AS live")
            .selectExpr(
                "*",
                "size(live) AS live_feeds",
                "array_max(live.bid) AS best_bid",
                "array_min(live.ask) AS best_ask",
            )
            .selectExpr(
                "*",
                *[
                    f"live[array_position(live.{side}, best_{side}) - 1].feed AS {side}_feed"
                    for side in ("bid", "ask")
                ],
            )
        )


class SpreadAlerts(StreamingJob):
    """Raises an alert for each sliding window of ``minutes`` minutes whose mean spread exceeds ``threshold_bps``.

    A late quote can bring the mean back below the threshold. The alert then stays in ``<output>/alerts``, marked
    ``withdrawn``, so that consumers who acted on it can see the retraction. The default threshold is slightly
    above a whole number so that floating-point error cannot affect the comparison.
    """

    feeds = (PRIMARY_TICKS,)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        minutes: int = 5,
        fewest_quotes: int = 5,
        threshold_bps: float = 5.000001,
    ):
        super().__init__(spark, output)
        self.minutes = minutes
        self.is_alarming = (
            f"quotes >= {fewest_quotes} AND sum_bps / quotes > {threshold_bps}D"
        )
        self.seen = SeenTickLog(spark, f"{output}/seen")
        common_fields = "symbol string, period_start timestamp, quotes long"
        total_fields = "sum_bps double, max_bps double, raised boolean"
        alert_fields = "mean_bps double, max_bps double"
        self.periods = RevisedTable(
            spark,
            f"{output}/periods",
            f"{common_fields}, {total_fields}",
            "period_start",
        )
        self.alerts = RevisedTable(
            spark,
            f"{output}/alerts",
            f"{common_fields}, {alert_fields}, withdrawn boolean",
            "period_start",
        )

    def writer(self, ticks: DataFrame) -> DataStreamWriter:
        quotes = PRIMARY_TICKS.standardize(ticks).where(is_valid_quote())
        spreads = quotes.select(
            "seq", "symbol", "time", quote_spread_bps().alias("width")
        )
        return spreads.writeStream.foreachBatch(self.apply)

    def apply(self, quotes: DataFrame, batch_id: int) -> None:
        if self.alerts.has_batch(batch_id):
            return
        agg_exprs = (
            expr("count(*) AS quotes"),
            expr("sum(width) AS sum_bps"),
            expr("max(width) AS max_bps"),
        )
        with read_once(quotes):
            minute_stats = materialize(
                group_by_minute(self.seen.admit(quotes, batch_id)).agg(*agg_exprs)
            )
        # Compute window starts before the explode, or they are recomputed for every bound of the lookup's time filter.
        window_starts = sequence(
            shift("minute", -MINUTE, self.minutes - 1), "minute", lit(MINUTE)
        )
        batch_totals = minute_stats.select(
            "*",
            explode(window_starts).alias("period_start"),
            lit(False).alias("raised"),
        )
        window_totals = materialize(
            self._totals(
                union_all([self.periods.before(batch_id, batch_totals), batch_totals])
            )
        )
        self.periods.revise(window_totals, batch_id)
        alerted_windows = window_totals.where("raised")
        alerts = alerted_windows.selectExpr(
            "*",
            "sum_bps / quotes AS mean_bps",
            f"NOT ({self.is_alarming}) AS withdrawn",
        )
        self.alerts.revise(alerts, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().where("NOT withdrawn").drop("withdrawn")

    def _totals(self, partial_totals: DataFrame) -> DataFrame:
        """Aggregate to one row per symbol and window. ``raised`` stays true once any batch has triggered an alert."""
        totals = partial_totals.groupBy("symbol", "period_start").agg(
            expr("sum(quotes) AS quotes"),
            expr("sum(sum_bps) AS sum_bps"),
            expr("max(max_bps) AS max_bps"),
            expr("bool_or(raised) AS raised"),
        )
        return totals.withColumn("raised", expr(f"raised OR {self.is_alarming}"))


class QuoteSessions(StreamingJob):
    """Sessionizes each symbol's ticks, splitting on inactivity longer than ``gap``. A late tick can merge two sessions.

    The table has one row per session and day, so a batch rewrites only its own daily partitions regardless of
    session length. :meth:`read` merges the rows of a session that spans midnight.
    """

    feeds = (PRIMARY_TICKS,)

    def __init__(self, spark: SparkSession, output: str, gap: timedelta = 2 * MINUTE):
        super().__init__(spark, output)
        self.gap = gap
        self.seen = SeenTickLog(spark, f"{output}/seen")
        schema = "symbol string, start_time timestamp, end_time timestamp, ticks long"
        self.table = Table(spark, f"{output}/sessions", schema, by_day("start_time"))
        self.days = SeriesSpec(
            ("symbol",), ("start_time",), period_index("start_time", DAY)
        )
        self.measures = F.max("end_time").alias("end_time"), F.sum("ticks").alias(
            "ticks"
        )

    def writer(self, ticks: DataFrame) -> DataStreamWriter:
        return (
            PRIMARY_TICKS.standardize(ticks)
            .select("seq", "symbol", "time")
            .writeStream.foreachBatch(self.apply)
        )

    def apply(self, ticks: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        # Ticks in the same gap-sized time bucket always share a session, so they can be pre-aggregated.
        partial_sessions = (
            self.seen.admit(ticks, batch_id)
            .groupBy(
                "symbol",
                period_index("time", DAY).alias("day"),
                period_index("time", self.gap).alias("period"),
            )
            .agg(
                F.min("time").alias("start_time"),
                F.max("time").alias("end_time"),
                count("*").alias("ticks"),
            )
        )
        stored_sessions = self.table.read_near(
            ticks.withColumnRenamed("time", "start_time")
        )
        self.table.rewrite(
            self._united_by_day(union_all([stored_sessions, partial_sessions])),
            batch_id,
        )

    def read(self) -> DataFrame:
        def continues_session(window: WindowSpec) -> Column:
            return col("start_time") <= lag(shift("end_time", self.gap)).over(window)

        return merge_runs(
            self.table.read(), self.days, continues_session, self.measures
        )

    def _united_by_day(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions within each day.

        A new interval may be contained in a stored session, so each is compared with the running maximum end time.
        """
        day_window = self.days.within_block()
        session_cutoff = F.max(shift("end_time", self.gap)).over(
            day_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_start_flags = self.days.with_block(partial_sessions).withColumn(
            "opens", col("start_time") > session_cutoff
        )
        with_session_ids = with_start_flags.withColumn(
            "session", count_if("opens").over(day_window)
        )
        sessions = with_session_ids.groupBy(*self.days.block_key, "session")
        return sessions.agg(F.min("start_time").alias("start_time"), *self.measures)
