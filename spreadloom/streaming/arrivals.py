"""Streaming sources for raw feed data, read from a landing directory or replayed from history."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession

from spreadloom.files import Folder
from spreadloom.sources.feeds import Feed
from spreadloom.sources.landing import LandingZone

_SMALLEST_FILE, _LARGEST_FILE = 2**19, 2**27
_MAX_FILES_PER_BATCH = 1000


def read_feed_stream(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's raw rows from the Parquet files in ``folder``, oldest file first.

    ``files_per_batch`` prevents the first micro-batch after long downtime from consuming the entire backlog.
    """
    return (
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_landing_stream(landing: LandingZone, feed: Feed) -> DataFrame:
    """Stream a feed's existing and future Parquet files from the landing zone."""
    # A glob pattern allows the path to be a single file or to not exist yet.
    return read_feed_stream(
        landing.spark, feed, f"{landing.folder.path}/{{{feed.name}}}.parquet"
    )


def replay(
    landing: LandingZone, feed: Feed, folder: str, batches: int = 3
) -> DataFrame:
    """Replay a landed feed, unchanged and in arrival order, in at least ``batches`` micro-batches.

    Use this to backfill a streaming job's tables or to inspect its output on historical data.
    ``folder`` must not exist yet.
    """
    source = landing.location(feed)
    batch_bytes = (source.size() if source else 0) / batches
    parallelism = min(
        landing.spark.sparkContext.defaultParallelism,
        math.ceil(batch_bytes / _SMALLEST_FILE),
    )
    files_per_batch = max(1, parallelism, math.ceil(batch_bytes / _LARGEST_FILE))
    landing.landed(feed).repartitionByRange(
        batches * files_per_batch, "seq"
    ).write.parquet(folder)

    # The file source orders by modification time, but write tasks finish in arbitrary order, so reset the times.
    replay_dir = Folder(landing.spark, folder)
    file_names = sorted(
        replay_dir.data_names(), key=lambda name: int(name.split("-")[1])
    )
    for mtime_seconds, name in enumerate(
        file_names, start=int(time.time()) - len(file_names)
    ):
        replay_dir.set_modified(name, 1000 * mtime_seconds)
    return read_feed_stream(
        landing.spark, feed, folder, min(files_per_batch, _MAX_FILES_PER_BATCH)
    )
