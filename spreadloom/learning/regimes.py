"""Market regime detection: cluster trading hours by volatility and trend strength."""

from __future__ import annotations

import json
import warnings
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, expr, stddev_pop

from spreadloom.functions.spreads import log_return_bps
from spreadloom.functions.times import HOUR, floor_time
from spreadloom.learning.registry import get_latest_version, new_version
from spreadloom.session import materialize, run_concurrently

REGIME_FEATURES = ("volatility", "trendiness")


def compute_hourly_features(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Compute ``volatility`` (RMS bar return) and ``trendiness`` (net over total movement) per symbol and hour."""
    returns = bars.select(
        "symbol",
        floor_time("minute", HOUR).alias("hour_start"),
        log_return_bps("close", "open").alias("move"),
    )
    hourly = returns.groupBy("symbol", "hour_start").agg(
        expr("count(*) AS bars"),
        expr("sqrt(avg(move * move)) AS volatility"),
        expr("coalesce(try_divide(abs(sum(move)), sum(abs(move))), 0) AS trendiness"),
    )
    return hourly.where(f"bars >= {min_bars}").drop("bars")


@dataclass(frozen=True)
class RegimeModel:
    """Scaling parameters for ``REGIME_FEATURES`` and standardized centroids, ordered by ascending volatility."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, hourly: DataFrame, n_regimes: int = 4, n_init: int = 3) -> RegimeModel:
        """Run k-means ``n_init`` times and keep the best fit, since one run can converge to a poor local optimum."""
        scaling = hourly.select(
            array(*map(avg, REGIME_FEATURES)), array(*map(stddev_pop, REGIME_FEATURES))
        ).first()
        if scaling[0][0] is None:
            return cls(
                [0.0] * len(REGIME_FEATURES),
                [0.0] * len(REGIME_FEATURES),
                [[0.0] * len(REGIME_FEATURES)],
            )
        scaled = expr(f"array({', '.join(cls(*scaling, [])._standardised())})")
        features_df = hourly.select(array_to_vector(scaled).alias("features"))

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(k=n_regimes, seed=seed, maxIter=1000, tol=0.005).fit(
                features_df
            )

        runs = run_concurrently(
            hourly.sparkSession, *[partial(fit_kmeans, seed) for seed in range(n_init)]
        )
        best = min(runs, key=lambda run: run.summary.trainingCost)
        if best.summary.numIter >= best.getMaxIter():
            warnings.warn(
                "the regimes reached their iteration cap before their tolerance",
                stacklevel=2,
            )
        model = cls(*scaling, [centroid.tolist() for centroid in best.clusterCenters()])
        by_volatility = (
            model.with_regime(hourly)
            .groupBy("regime")
            .avg("volatility")
            .orderBy("avg(volatility)")
        )
        return replace(
            model,
            centres=[
                model.centres[row.regime] for row in by_volatility.take(n_regimes)
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RegimeModel:
        return cls(
            **json.loads(get_latest_version(spark, folder).read_text("regimes.json"))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        with new_version(spark, folder) as version:
            version.write_text("regimes.json", json.dumps(asdict(self)))

    def with_regime(self, hourly: DataFrame) -> DataFrame:
        """Add ``regime``, the index of the nearest centroid."""
        distances = ", ".join(
            " + ".join(
                f"pow({feature} - ({coord!r}D), 2)"
                for feature, coord in zip(self._standardised(), centroid)
            )
            for centroid in self.centres
        )
        scored = hourly.selectExpr("*", f"array({distances}) AS distances")
        return scored.selectExpr(
            *hourly.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS regime",
        )

    def _standardised(self) -> list[str]:
        return [
            f"({feature} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for feature, mean, stddev in zip(
                REGIME_FEATURES, self.means, self.deviations
            )
        ]


def cluster_market_regimes(
    bars: DataFrame, output: str, n_regimes: int = 4
) -> DataFrame:
    """Assign a regime per symbol and hour, and save the scaling parameters and centroids to ``<output>/model``."""
    hourly = materialize(compute_hourly_features(bars))
    model = RegimeModel.fit(hourly, n_regimes)
    model.save(bars.sparkSession, f"{output}/model")
    return model.with_regime(hourly)
