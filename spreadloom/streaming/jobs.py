"""Shared support for streaming jobs: query startup, checkpointing and tick deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spreadloom.sources.feeds import Feed
from spreadloom.store.tables import Table, by_day


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``output``.

    Restarting a job on the same directory resumes from its checkpoint. A batch that was written but not yet
    committed is then replayed, which every job handles without losing or duplicating rows.
    """

    # The job's input feeds, in the order their streams are passed.
    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from its raw input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str = "10 seconds") -> StreamingQuery:
        """Run the query in the background on a processing-time trigger until it is stopped."""
        return self._resumable(streams).trigger(processingTime=every).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input in micro-batches, then stop and return the job's output."""
        self._resumable(streams).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def _resumable(self, streams: tuple[DataFrame, ...]) -> DataStreamWriter:
        return self.writer(*streams).option(
            "checkpointLocation", f"{self.output}/progress"
        )


class SeenTickLog:
    """A deduplication log recording the ``seq`` and batch ID of every tick a job has received."""

    def __init__(self, spark: SparkSession, path: str):
        # Skip sorting: ticks already arrive roughly in seq order, which is the best order for the log.
        unsorted_layout = replace(by_day("time"), order=())
        self.log = Table(
            spark, path, "seq long, time timestamp, batch_id long", unsorted_layout
        )

    def admit(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch and return its distinct ticks not seen in earlier batches. A replay returns the same result."""
        seen_ticks = self.log.read_near(ticks, along="seq").where(
            col("batch_id") < batch_id
        )
        self.log.append(ticks.withColumn("batch_id", lit(batch_id).cast("long")))
        return ticks.distinct().join(seen_ticks, "seq", "left_anti")
