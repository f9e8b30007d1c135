"""Streaming inference on bars using a saved model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from spreadloom.functions.numbers import all_positive
from spreadloom.learning.direction import with_prob_up
from spreadloom.learning.features import with_shape_inputs
from spreadloom.learning.registry import load_pipeline
from spreadloom.ranges import as_utc
from spreadloom.schemas import PRICE_COLUMNS
from spreadloom.sources.feeds import TERMINAL_BARS
from spreadloom.streaming.jobs import StreamingJob


class DirectionScoring(StreamingJob):
    """Appends ``prob_up``, the probability that the next minute closes higher, for each terminal bar from ``since`` on.

    Uses the latest model that ``learning.direction.train_shape_model`` saved in ``model_dir``. Features depend
    only on the current bar, so the job is stateless and identical bars get identical scores.
    """

    feeds = (TERMINAL_BARS,)

    def __init__(
        self, spark: SparkSession, output: str, model_dir: str, since: datetime
    ):
        super().__init__(spark, output)
        self.model = load_pipeline(spark, model_dir)
        self.since = as_utc(since)

    def writer(self, bars: DataFrame) -> DataStreamWriter:
        return (
            self.score(bars)
            .writeStream.format("parquet")
            .option("path", f"{self.output}/predictions")
        )

    def score(self, raw_bars: DataFrame) -> DataFrame:
        """Return predictions for a streaming or batch DataFrame of raw terminal bars."""
        bars = TERMINAL_BARS.standardize(raw_bars).where(
            all_positive(*PRICE_COLUMNS) & (col("time") >= self.since)
        )
        return with_prob_up(self.model, with_shape_inputs(bars)).select(
            "seq", "symbol", "time", "close", "prob_up"
        )

    def read(self) -> DataFrame:
        schema = "seq long, symbol string, time timestamp, close double, prob_up double"
        return self.spark.read.schema(schema).parquet(f"{self.output}/predictions")
