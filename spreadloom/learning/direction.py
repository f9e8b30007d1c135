"""Binary classifier that predicts whether the next minute closes higher, using one model for all symbols."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least, lit

from spreadloom.learning.features import (
    HOLDOUT_START,
    SHAPE_INPUTS,
    TREND_INPUTS,
    split_train_holdout,
    with_model_inputs,
)
from spreadloom.learning.registry import save_pipeline
from spreadloom.schemas import MINUTE_KEY
from spreadloom.session import materialize, run_concurrently
from spreadloom.store.datasets import write_report

BAR_INPUTS = (*SHAPE_INPUTS, *TREND_INPUTS)
# Probabilities are clipped away from 0 and 1 to keep the log loss finite.
_PROB_EPSILON = 1e-6
# Precision of the Gaussian prior on each weight (L2 regularization). Keeps weights near zero on small samples.
_PRIOR_PRECISION = 25.0
# Training should stop on tol. maxIter is only a safeguard against non-convergence, which triggers a warning.
CONVERGENCE_PARAMS = {"tol": 1e-4, "maxIter": 1000}


def build_direction_examples(
    bars: DataFrame, input_cols: Sequence[str] = BAR_INPUTS
) -> DataFrame:
    """Return the model inputs and ``up`` label for each bar that has another bar exactly one minute later."""
    return (
        with_model_inputs(bars)
        .where("up IS NOT NULL")
        .select(*MINUTE_KEY, *input_cols, "up")
    )


def fit_classifier(
    examples: DataFrame,
    input_cols: Sequence[str],
    classifier: Estimator | None = None,
    to_convergence: bool = True,
) -> PipelineModel:
    """Fit a classifier (logistic regression by default). With ``to_convergence``, warn if it does not converge.

    One all-zero example per class is added as a prior, so that an empty or single-class training set still
    produces a model with conservative predictions.
    """
    if classifier is None:
        # The inputs share one scale. Standardization would leave a sparse one, such as is_flat, barely regularized.
        reg_param = _PRIOR_PRECISION / (examples.count() + 2)
        classifier = LogisticRegression(
            regParam=reg_param, standardization=False, **CONVERGENCE_PARAMS
        )
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *["0D"] * len(input_cols), "int(id)"
    )
    stages = [
        VectorAssembler(inputCols=list(input_cols), outputCol="features"),
        classifier.copy({classifier.labelCol: "up"}),
    ]
    model = Pipeline(stages=stages).fit(examples.select(*input_cols, "up").union(prior))
    if to_convergence and not has_converged(model):
        warnings.warn(
            f"{type(classifier).__name__} reached its iteration cap before its tolerance",
            stacklevel=2,
        )
    return model


def has_converged(model: PipelineModel) -> bool:
    """Whether a model that was just fitted stopped short of its iteration cap, if it has one."""
    classifier = model.stages[-1]
    return (
        not classifier.hasParam("maxIter")
        or _get_iteration_count(classifier) < classifier.getMaxIter()
    )


def _get_iteration_count(classifier: Model) -> int:
    # summary is a method on the multilayer perceptron and a property on the other classifiers.
    summary = classifier.summary
    return (summary() if callable(summary) else summary).totalIterations


def with_prob_up(model: PipelineModel, df: DataFrame) -> DataFrame:
    probability = vector_to_array(col("probability"))[1]
    scored = _without_summary(df.sparkSession, model).transform(df)
    return scored.select(*df.columns, clip_probability(probability).alias("prob_up"))


def _without_summary(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """Return a copy of the model without training summaries, so that it is serializable in any session.

    A training summary references its session, which Spark 4.1 cannot serialize once it has used an ``Observation``.
    """
    model_copy = model.copy()
    for stage in model_copy.stages:
        if getattr(stage, "hasSummary", False):
            stage._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model_copy


def clip_probability(probability: Column) -> Column:
    return greatest(least(probability, lit(1 - _PROB_EPSILON)), lit(_PROB_EPSILON))


def compute_metrics(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the example count, log loss and accuracy from ``up`` and ``prob_up``, grouped by ``group_cols``."""
    return scored.groupBy(*group_cols).agg(
        expr("count(*) AS examples"),
        expr("avg(-ln(if(up = 1, prob_up, 1 - prob_up))) AS log_loss"),
        expr("avg(int((prob_up > 0.5) = (up = 1))) AS accuracy"),
    )


def train_and_score(
    bars: DataFrame, output: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on the bars before ``holdout_start`` and score the holdout set.

    The model is saved to ``<output>/model`` and its holdout metrics to ``<output>/reports/holdout``.
    """
    spark = bars.sparkSession
    train_df, holdout_df = split_train_holdout(
        materialize(build_direction_examples(bars)), holdout_start
    )
    model = fit_classifier(train_df, BAR_INPUTS)
    scored = with_prob_up(model, holdout_df).select(*MINUTE_KEY, "up", "prob_up")
    run_concurrently(
        spark,
        lambda: save_pipeline(spark, model, f"{output}/model"),
        lambda: write_report(compute_metrics(scored), f"{output}/reports/holdout"),
    )
    return scored


def train_shape_model(bars: DataFrame, model_folder: str, train_end: datetime) -> None:
    """Train and save a model that uses only single-bar features, for stateless stream scoring."""
    train_df, _ = split_train_holdout(
        build_direction_examples(bars, list(SHAPE_INPUTS)), train_end
    )
    save_pipeline(
        bars.sparkSession,
        fit_classifier(materialize(train_df), list(SHAPE_INPUTS)),
        model_folder,
    )
