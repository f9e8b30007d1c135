"""Entry points that run the ML jobs with default settings, given a Spark session and a landing directory.

Models and reports are written to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.learning import (
    direction,
    drift,
    features,
    policy,
    regimes,
    regression,
    retraining,
    search,
)
from spreadloom.schemas import MINUTE_KEY
from spreadloom.session import new_scratch_path
from spreadloom.sources.landing import LandingZone
from spreadloom.store.tables import by_month, publish


def direction_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the feature table of per-bar returns, volatility and next-minute direction, partitioned by month."""
    features_df = features.with_features(LandingZone(spark, data_dir).bars()).select(
        *MINUTE_KEY, *features.DIRECTION_FEATURES, "up"
    )
    path = f"{output or new_scratch_path(spark, 'features')}/direction_features"
    return publish(features_df, path, by_month("minute")).read()


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly drift of the direction model's features against the previous four weeks."""
    return drift.compute_feature_drift(
        features.with_features(LandingZone(spark, data_dir).bars())
    )


def direction_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that the next minute closes higher for each holdout bar."""
    return direction.train_and_score(
        LandingZone(spark, data_dir).bars(),
        output or new_scratch_path(spark, "direction"),
    )


def weekly_retraining(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict direction with a model that is retrained every week."""
    return retraining.retrain_weekly(
        LandingZone(spark, data_dir).bars(), output or new_scratch_path(spark, "weekly")
    )


def direction_model_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a leaderboard of linear, tree and neural direction models, and save the best one."""
    return search.search_models(
        LandingZone(spark, data_dir).bars(), output or new_scratch_path(spark, "search")
    )


def spread_estimator(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each holdout bar's spread without tick data, and return it with the observed tick spread."""
    landing = LandingZone(spark, data_dir)
    return regression.estimate_spreads(
        landing.bars(),
        landing.quotes(),
        landing.instruments(),
        output or new_scratch_path(spark, "spreads"),
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the next minute's range for each holdout bar."""
    return regression.forecast_ranges(
        LandingZone(spark, data_dir).bars(),
        output or new_scratch_path(spark, "volatility"),
    )


def market_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster each symbol's trading hours into four regimes by volatility and trend strength."""
    return regimes.cluster_market_regimes(
        LandingZone(spark, data_dir).bars(),
        output or new_scratch_path(spark, "regimes"),
    )


def trade_decision_policy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the learned policy's action (buy, sell or stay out) and P&L for each stored bar in the holdout set."""
    landing = LandingZone(spark, data_dir)
    return policy.train_and_backtest_policy(
        landing.spread_bars(),
        landing.instruments(),
        output or new_scratch_path(spark, "policy"),
    )
