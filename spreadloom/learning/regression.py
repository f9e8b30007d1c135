"""Regression models that estimate a bar's spread without tick data and forecast the next minute's range."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    lead,
    lit,
    log1p,
    struct,
)

from spreadloom.functions.spreads import (
    BASIS_POINTS,
    log_return_bps,
    scale_by_contract,
    spread_proxy,
)
from spreadloom.functions.times import utc_hour
from spreadloom.learning.features import (
    HOLDOUT_START,
    split_train_holdout,
    with_expressions,
)
from spreadloom.learning.registry import get_latest_version, new_version, save_pipeline
from spreadloom.operators.blocks import bar_series
from spreadloom.operators.joins import broadcast_if_small, join_contracts
from spreadloom.operators.minutes import minute_quote_width
from spreadloom.operators.ordered import with_position
from spreadloom.operators.pages import PageSpec
from spreadloom.ranges import as_utc
from spreadloom.schemas import MINUTE_GROUP_COLUMNS, MINUTE_KEY
from spreadloom.session import materialize, run_concurrently
from spreadloom.store.datasets import write_report

# Features that explain a spread's deviation from its symbol's mean: the daily liquidity cycle, the rollover at
# the New York close, and the bar's range relative to the symbol's average.
SPREAD_INPUTS = {
    "day_sine": "sin(hour * pi() / 12)",
    "day_cosine": "cos(hour * pi() / 12)",
    "rollover": "double(hour IN (21, 22))",
    "agitation": "log_range - coalesce(usual_range, log_range)",
}
_DEFAULT_LOG_SPREAD = math.log(1 / BASIS_POINTS)

RANGE_WINDOWS = (3, 10, 30, 100)
RANGE_INPUTS = ("bar_range", "body_size", *[f"mean_{bars}" for bars in RANGE_WINDOWS])


def fit_regression(
    examples: DataFrame, input_cols: Sequence[str], label_col: str, prior_slope: float
) -> PipelineModel:
    """Fit a ridge regression in a single pass over the examples.

    Two examples are added as a prior: the label is 0 when all inputs are 0, and ``prior_slope`` when all
    are 1. Their effect is negligible unless there is very little training data.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *["id"] * len(input_cols), f"id * {prior_slope}D"
    )
    regression = LinearRegression(labelCol=label_col, regParam=0.01, solver="normal")
    stages = [
        VectorAssembler(inputCols=list(input_cols), outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(
        examples.select(*input_cols, label_col).union(prior)
    )


@dataclass(frozen=True)
class SpreadModel:
    """Models ``ln(spread / price)`` as a per-symbol mean plus a predicted deviation.

    ``levels`` has one row per symbol with tick data, plus a market-wide row with a null symbol.
    """

    levels: DataFrame
    deviation: PipelineModel

    @classmethod
    def fit(cls, bars: DataFrame) -> SpreadModel:
        """Fit the model on valid bars with ``contract`` and ``tick_spread`` columns."""
        log_spread = expr("ln(tick_spread / (contract * close))")
        labeled = _with_log_range(bars.where("tick_spread > 0")).withColumn(
            "log_spread", log_spread
        )
        mean_exprs = avg("log_spread").alias("level"), avg("log_range").alias(
            "usual_range"
        )
        levels = broadcast_if_small(labeled.rollup("symbol").agg(*mean_exprs))
        inputs = _with_spread_inputs(labeled.join(levels, "symbol"))
        examples = inputs.selectExpr("*", "log_spread - level AS spread_deviation")
        return cls(
            levels,
            fit_regression(
                examples, list(SPREAD_INPUTS), "spread_deviation", prior_slope=0
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SpreadModel:
        version = get_latest_version(spark, folder)
        return cls(
            spark.read.parquet(f"{version.path}/levels"),
            PipelineModel.load(f"{version.path}/pipeline"),
        )

    def save(self, folder: str) -> None:
        with new_version(self.levels.sparkSession, folder) as version:
            self.levels.write.parquet(f"{version.path}/levels")
            self.deviation.save(f"{version.path}/pipeline")

    def with_estimate(self, bars: DataFrame) -> DataFrame:
        """Add the contract-scaled spread ``estimate`` to valid bars with a ``contract`` column."""
        market_row = self.levels.where("symbol IS NULL").first()
        market_level = market_row.level if market_row else _DEFAULT_LOG_SPREAD
        inputs = _with_spread_inputs(
            _with_log_range(bars).join(self.levels, "symbol", "left")
        )
        estimate = expr("contract * close") * exp(
            coalesce("level", lit(market_level)) + col("prediction")
        )
        return self.deviation.transform(inputs).select(
            *bars.columns, estimate.alias("estimate")
        )


def estimate_spreads(
    bars: DataFrame,
    quotes: DataFrame,
    instruments: DataFrame,
    output: str,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train on the tick spreads before ``holdout_start`` and estimate the holdout spreads from bars alone.

    The model is saved to ``<output>/model``. Error metrics for the model and the high-minus-low baseline are
    written to ``<output>/reports/holdout``.
    """
    joined = join_contracts(
        bars.join(minute_quote_width(quotes), MINUTE_GROUP_COLUMNS, "left"), instruments
    )
    tick_spread = scale_by_contract("quote_width").alias("tick_spread")
    examples = materialize(
        joined.select(*MINUTE_KEY, "high", "low", "close", "contract", tick_spread)
    )
    is_train = col("minute") < as_utc(holdout_start)
    model = SpreadModel.fit(examples.where(is_train))
    estimated = model.with_estimate(examples.where(~is_train))

    estimates_by_method = estimated.withColumn("proxy", spread_proxy()).selectExpr(
        "tick_spread",
        "stack(2, 'model', estimate, 'high_minus_low', proxy) AS (method, guess)",
    )
    metrics = (
        estimates_by_method.where("tick_spread > 0")
        .groupBy("method")
        .agg(
            expr("count(*) AS minutes"),
            expr("avg(abs(guess / tick_spread - 1)) AS mean_relative_error"),
            expr("avg(pow(ln(guess / tick_spread), 2)) AS mean_squared_log_error"),
        )
    )
    run_concurrently(
        bars.sparkSession,
        lambda: model.save(f"{output}/model"),
        lambda: write_report(metrics, f"{output}/reports/holdout"),
    )
    return estimated.select(*MINUTE_KEY, "tick_spread", "estimate")


def range_examples(bars: DataFrame) -> DataFrame:
    """Return each bar's ``RANGE_INPUTS`` and the label ``next_range`` (the next minute's range), in basis points."""
    sizes = bars.select(
        *MINUTE_KEY,
        log_return_bps("high", "low").alias("bar_range"),
        F.abs(log_return_bps("close", "open")).alias("body_size"),
    )
    pages = PageSpec(before=max(RANGE_WINDOWS) - 1, after=1)
    window_exprs = {
        f"mean_{n_bars}": avg("bar_range").over(pages.last_rows(n_bars))
        for n_bars in RANGE_WINDOWS
    }
    window_exprs["next_bar"] = lead(struct("minute", "bar_range")).over(pages.window())
    features_df = pages.own(
        pages.split(with_position(sizes, bar_series())).withColumns(window_exprs)
    )
    label = "if(unix_seconds(next_bar.minute) - unix_seconds(minute) = 60, next_bar.bar_range, NULL) AS next_range"
    return features_df.selectExpr(*MINUTE_KEY, *RANGE_INPUTS, label)


def forecast_ranges(
    bars: DataFrame, output: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast the next minute's range from several moving averages, with the 10-bar average as ``baseline``.

    The model is saved to ``<output>/model``, and the forecast and baseline MSE to ``<output>/reports/holdout``.
    """
    spark = bars.sparkSession
    train_df, holdout_df = split_train_holdout(
        materialize(range_examples(bars).where("next_range IS NOT NULL")), holdout_start
    )
    model = fit_regression(train_df, RANGE_INPUTS, "next_range", prior_slope=1)
    forecasts = model.transform(holdout_df).selectExpr(
        *MINUTE_KEY,
        "next_range",
        "mean_10 AS baseline",
        "greatest(prediction, 0) AS forecast",
    )
    metrics = forecasts.selectExpr(
        "count(*) AS examples",
        *[
            f"avg(pow({name} - next_range, 2)) AS {name}_squared_error"
            for name in ("forecast", "baseline")
        ],
    )
    run_concurrently(
        spark,
        lambda: save_pipeline(spark, model, f"{output}/model"),
        lambda: write_report(metrics, f"{output}/reports/holdout"),
    )
    return forecasts


def _with_log_range(bars: DataFrame) -> DataFrame:
    return bars.withColumn("log_range", log1p(log_return_bps("high", "low")))


def _with_spread_inputs(bars: DataFrame) -> DataFrame:
    return with_expressions(bars.withColumn("hour", utc_hour("minute")), SPREAD_INPUTS)
