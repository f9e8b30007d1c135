"""Streaming jobs run on historical data, exposed as functions of a Spark session and a landing directory.

Each query replays the landed feeds as several micro-batches, in a new directory under ``spark.checkpoint.dir``,
and returns the job's final output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spreadloom.learning.direction import train_shape_model
from spreadloom.learning.features import HOLDOUT_START
from spreadloom.plans.public_feed import open_store
from spreadloom.session import run_concurrently, new_scratch_path
from spreadloom.sources.feeds import TERMINAL_TICKS
from spreadloom.sources.landing import LandingZone
from spreadloom.streaming.arrivals import replay
from spreadloom.streaming.bars import (
    HourlyBars,
    LiveAverages,
    LiveSpreadBars,
    StoreLoad,
)
from spreadloom.streaming.jobs import StreamingJob
from spreadloom.streaming.scoring import DirectionScoring
from spreadloom.streaming.ticks import (
    MinuteSummary,
    QuoteBoard,
    QuoteSessions,
    SpreadAlerts,
    TickArchive,
)


def stream_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute summary of terminal ticks, updated incrementally in each micro-batch."""
    return _replay_history(
        MinuteSummary(spark, new_scratch_path(spark, "live-summary")), data_dir
    )


def stream_spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spread bars from the public bar and tick streams, updated as ticks and corrections arrive."""
    job = LiveSpreadBars(
        spark,
        new_scratch_path(spark, "live-bars"),
        LandingZone(spark, data_dir).instruments(),
    )
    return _replay_history(job, data_dir)


def stream_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the terminal bar stream inserts into a copy of the store."""
    landing = LandingZone(spark, data_dir)
    output = new_scratch_path(spark, "live-load")
    store = open_store(spark, output)
    store.append(landing.stored_bars())
    job = StoreLoad(
        spark,
        output,
        store,
        partial(landing.rows, TERMINAL_TICKS),
        landing.instruments(),
    )
    return _replay_history(job, data_dir).exceptAll(landing.stored_bars())


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars from the public bar stream, accounting for redeliveries and corrections."""
    return _replay_history(
        HourlyBars(spark, new_scratch_path(spark, "live-hours")), data_dir
    )


def stream_dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated archive of the primary tick stream."""
    return _replay_history(
        TickArchive(spark, new_scratch_path(spark, "live-archive")), data_dir
    )


def stream_best_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's best bid and ask across the three tick streams."""
    return _replay_history(
        QuoteBoard(spark, new_scratch_path(spark, "live-board")), data_dir
    )


def stream_spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which a symbol's mean spread exceeded five basis points."""
    return _replay_history(
        SpreadAlerts(spark, new_scratch_path(spark, "live-alerts")), data_dir
    )


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's sessions of continuous quoting on the primary stream."""
    return _replay_history(
        QuoteSessions(spark, new_scratch_path(spark, "live-sessions")), data_dir
    )


def stream_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponential moving averages, updated for each bar on the terminal stream."""
    return _replay_history(
        LiveAverages(spark, new_scratch_path(spark, "live-averages")), data_dir
    )


def stream_direction_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direction predictions for the terminal stream, using a model trained on earlier public bars."""
    output = new_scratch_path(spark, "live-scores")
    train_shape_model(
        LandingZone(spark, data_dir).bars(), f"{output}/model", HOLDOUT_START
    )
    return _replay_history(
        DirectionScoring(spark, output, f"{output}/model", HOLDOUT_START), data_dir
    )


def _replay_history(job: StreamingJob, data_dir: str) -> DataFrame:
    landing = LandingZone(job.spark, data_dir)
    replay_tasks = [
        partial(replay, landing, feed, f"{job.output}/inbox/{feed.name}")
        for feed in job.feeds
    ]
    return job.catch_up(*run_concurrently(job.spark, *replay_tasks))
