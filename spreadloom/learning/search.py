"""Model selection for the direction classifier, using time-series cross-validation."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pandas_udf, pmod, struct, xxhash64

from spreadloom.functions.times import MINUTE, period_index
from spreadloom.learning.direction import (
    BAR_INPUTS,
    CONVERGENCE_PARAMS,
    fit_classifier,
    has_converged,
    compute_metrics,
    with_prob_up,
)
from spreadloom.learning.features import (
    HOLDOUT_START,
    split_train_holdout,
    with_expressions,
    with_model_inputs,
)
from spreadloom.learning.registry import save_pipeline
from spreadloom.operators.pages import PageSpec
from spreadloom.ranges import EPOCH
from spreadloom.schemas import MINUTE_KEY
from spreadloom.session import materialize, run_concurrently
from spreadloom.store.datasets import write_report

# The sequence models use lagged values of these features, ordered oldest first.
SEQUENCE_MINUTES = 8
SEQUENCE_CHANNELS = ("body_share", "thrust", "is_flat")
SEQUENCE_INPUTS = tuple(
    f"{channel}_{lag}"
    for lag in reversed(range(SEQUENCE_MINUTES))
    for channel in SEQUENCE_CHANNELS
)
RESERVOIR_INPUTS = tuple(f"neuron_{index}" for index in range(16))
_SEED = 7
_INITIAL_ITERATIONS = 4

LEADERBOARD_SCHEMA = (
    "place int, family string, settings string, folds int, log_loss double, accuracy double, converged boolean, "
    "kept boolean, holdout_examples long, holdout_log_loss double, holdout_accuracy double"
)


@dataclass(frozen=True)
class Candidate:
    """A model family with one set of hyperparameters and its feature columns."""

    family: str
    classifier: type[Estimator]
    settings: dict
    inputs: tuple[str, ...] = BAR_INPUTS

    def fit(self, examples: DataFrame) -> tuple[PipelineModel, bool]:
        """Return the fitted model and whether it converged before the iteration limit."""
        model = fit_classifier(examples, self.inputs, self.classifier(**self.settings))
        return model, has_converged(model)


class EarlyStopping(Candidate):
    """A candidate for unregularized models, which would overfit if trained to convergence."""

    def fit(self, examples: DataFrame) -> tuple[PipelineModel, bool]:
        """Double the iterations and refit until the loss on a 20% validation split improves by less than ``tol``."""
        is_validation = pmod(xxhash64(*MINUTE_KEY), lit(5)) == 0
        best_model = None
        best_loss = math.inf
        iterations = _INITIAL_ITERATIONS
        while iterations <= self.settings["maxIter"]:
            classifier = self.classifier(**self.settings | {"maxIter": iterations})
            model = fit_classifier(
                examples.where(~is_validation),
                self.inputs,
                classifier,
                to_convergence=False,
            )
            loss = (
                compute_metrics(with_prob_up(model, examples.where(is_validation)))
                .first()
                .log_loss
                or 0.0
            )
            if loss > best_loss - self.settings["tol"]:
                return best_model, True
            best_model = model
            best_loss = loss
            iterations = 2 * iterations
        return best_model, False


class Trial(NamedTuple):
    """A candidate, its mean cross-validation metrics, and whether all of its fits converged."""

    candidate: Candidate
    log_loss: float
    accuracy: float
    converged: bool


_FOREST_PARAMS = {"numTrees": 16, "minInstancesPerNode": 20, "seed": _SEED}
_MLP_PARAMS = {
    "layers": [len(SEQUENCE_INPUTS), 6, 2],
    "blockSize": 1024,
    "seed": _SEED,
    **CONVERGENCE_PARAMS,
}
CANDIDATES = (
    Candidate(
        "logistic", LogisticRegression, {"regParam": 0.001, **CONVERGENCE_PARAMS}
    ),
    Candidate("logistic", LogisticRegression, {"regParam": 0.1, **CONVERGENCE_PARAMS}),
    Candidate("forest", RandomForestClassifier, {"maxDepth": 3, **_FOREST_PARAMS}),
    Candidate("forest", RandomForestClassifier, {"maxDepth": 5, **_FOREST_PARAMS}),
    EarlyStopping(
        "time_delay_network",
        MultilayerPerceptronClassifier,
        _MLP_PARAMS,
        SEQUENCE_INPUTS,
    ),
    Candidate(
        "echo_state_network",
        LogisticRegression,
        {"regParam": 0.01, **CONVERGENCE_PARAMS},
        RESERVOIR_INPUTS,
    ),
)


def search_inputs(bars: DataFrame) -> DataFrame:
    """Return each bar with its label and all candidates' features, ready for scoring by the selected model."""
    base_cols = [*MINUTE_KEY, *BAR_INPUTS, "up"]
    features = with_model_inputs(bars).select(
        *base_cols, "minute_no", struct(*SEQUENCE_CHANNELS).alias("step")
    )
    page_spec = PageSpec("minute_no", before=SEQUENCE_MINUTES - 1)
    lag_cols = {
        f"step_{lag}": page_spec.value_at("step", -lag)
        for lag in range(SEQUENCE_MINUTES)
    }
    # Fill missing minutes with zeros, treating them as having no activity.
    lag_exprs = [
        f"coalesce(step_{lag}.{channel}, 0) AS {channel}_{lag}"
        for lag in range(SEQUENCE_MINUTES)
        for channel in SEQUENCE_CHANNELS
    ]
    sequences = page_spec.own(
        page_spec.split(features).withColumns(lag_cols)
    ).selectExpr(*base_cols, *lag_exprs)

    state = pandas_udf(_reservoir_state, "array<double>")(struct(*SEQUENCE_INPUTS))
    neuron_exprs = {
        name: f"state[{index}]" for index, name in enumerate(RESERVOIR_INPUTS)
    }
    return with_expressions(sequences.withColumn("state", state), neuron_exprs).drop(
        "state"
    )


def build_time_series_folds(
    examples: DataFrame, folds: int
) -> list[tuple[DataFrame, DataFrame]]:
    """Build expanding-window (train, validation) splits from ``folds + 1`` periods with similar row counts."""
    quantiles = [index / (folds + 1) for index in range(1, folds + 1)]
    minutes = examples.select(
        period_index("minute", MINUTE).alias("minute_no")
    ).approxQuantile("minute_no", quantiles, 0.001)
    cutoffs = [EPOCH + minute * MINUTE for minute in sorted(set(minutes))]
    windows = [examples.where(col("minute") < end) for end in cutoffs[1:]] + [examples]
    return [
        split_train_holdout(window, cutoff) for window, cutoff in zip(windows, cutoffs)
    ]


def search_models(
    bars: DataFrame,
    output_dir: str,
    holdout_start: datetime = HOLDOUT_START,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = 2,
) -> DataFrame:
    """Rank the candidates by mean validation log loss. The result is empty if there is no training data.

    The best candidate is refitted on the full training set and saved to ``<output_dir>/model``. Only that model is
    evaluated on the holdout set, so its ``holdout_`` metrics are free of selection bias.
    """
    spark = bars.sparkSession
    train_df, holdout_df = split_train_holdout(
        materialize(search_inputs(bars).where("up IS NOT NULL")), holdout_start
    )
    splits = build_time_series_folds(train_df, folds)
    if not splits:
        return spark.createDataFrame([], LEADERBOARD_SCHEMA)

    def cross_validate(candidate: Candidate) -> Trial:
        models, converged = zip(
            *[candidate.fit(fold_train_df) for fold_train_df, _ in splits]
        )
        metrics = [
            compute_metrics(with_prob_up(model, val_df)).first()
            for model, (_, val_df) in zip(models, splits)
        ]
        means = fmean(row.log_loss for row in metrics), fmean(
            row.accuracy for row in metrics
        )
        return Trial(candidate, *means, all(converged))

    trials = run_concurrently(
        spark,
        *[partial(cross_validate, candidate) for candidate in candidates],
        at_once=6,
    )
    trials.sort(key=lambda trial: trial.log_loss)

    best_model, converged = trials[0].candidate.fit(train_df)
    trials[0] = trials[0]._replace(converged=trials[0].converged and converged)
    save_pipeline(spark, best_model, f"{output_dir}/model")
    holdout_metrics = compute_metrics(with_prob_up(best_model, holdout_df)).first()

    rows = []
    for rank, (candidate, *cv_results) in enumerate(trials, 1):
        outcome = (True, *holdout_metrics) if rank == 1 else (False, None, None, None)
        rows.append(
            (
                rank,
                candidate.family,
                json.dumps(candidate.settings),
                len(splits),
                *cv_results,
                *outcome,
            )
        )
    leaderboard = spark.createDataFrame(rows, LEADERBOARD_SCHEMA)
    write_report(leaderboard, f"{output_dir}/reports/leaderboard")
    return leaderboard


def _reservoir_state(sequences: pd.DataFrame) -> pd.Series:
    """Return the final state of a recurrent layer with fixed random weights (Jaeger's echo state network).

    Only the readout layer is trained. A spectral radius below 1 makes the influence of older inputs decay.
    """
    n_neurons = len(RESERVOIR_INPUTS)
    rng = np.random.RandomState(_SEED)
    input_weights = rng.uniform(-0.5, 0.5, (len(SEQUENCE_CHANNELS), n_neurons))
    recurrent_weights = rng.standard_normal((n_neurons, n_neurons))
    recurrent_weights *= 0.5 / np.abs(np.linalg.eigvals(recurrent_weights)).max()
    state = np.zeros((len(sequences), n_neurons))
    for step in np.split(sequences.to_numpy(), SEQUENCE_MINUTES, axis=1):
        state = np.tanh(step @ input_weights + state @ recurrent_weights)
    return pd.Series(list(state))
