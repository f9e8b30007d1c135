"""Walk-forward retraining: each week is scored by a model trained only on earlier weeks.

The model is a logistic regression on inputs quantized to a coarse grid, so its sufficient statistics are the
number of examples and positive labels per grid cell. A single pass over the bars aggregates these for all
weeks, and the models are then fitted in parallel on a few hundred cells each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import collect_list, expr, trunc

from spreadloom.functions.times import MINUTE, shift, utc_date
from spreadloom.learning.direction import (
    build_direction_examples,
    compute_metrics,
    clip_probability,
)
from spreadloom.schemas import MINUTE_KEY
from spreadloom.session import materialize
from spreadloom.store.datasets import write_report
from spreadloom.store.tables import PartitionLayout, Table

WEEKLY_INPUTS = ("body_share", "thrust", "is_flat")
_GRID_STEPS = 10
# Precision of the Gaussian prior on each weight (L2 regularization). Limits overfitting on small samples.
_PRIOR_PRECISION = 4.0
_NEWTON_STEPS = 15


def get_weekly_models_table(spark: SparkSession, output: str) -> Table:
    """Return the table of models, one per ``week_start``. ``weights`` holds the intercept, then ``WEEKLY_INPUTS``."""
    by_year = PartitionLayout(
        {"year": expr("string(year(week_start))")}, ("week_start",)
    )
    return Table(
        spark,
        f"{output}/models",
        "week_start date, train_examples long, weights array<double>",
        by_year,
    )


def retrain_weekly(bars: DataFrame, output: str, training_weeks: int = 4) -> DataFrame:
    """Train a model for each week that lacks one, and score every example with its week's model.

    Each model trains on the previous ``training_weeks`` non-empty weeks; the first week has no training data
    and is not scored. The weekly log loss is written to ``<output>/reports/weekly_loss``.
    """
    # Assign each example to the week in which its label becomes known.
    week_start = trunc(utc_date(shift("minute", MINUTE)), "week").alias("week_start")
    quantized = [
        expr(f"rint({name} * {_GRID_STEPS}) / {_GRID_STEPS} AS {name}")
        for name in WEEKLY_INPUTS
    ]
    examples = materialize(
        build_direction_examples(bars, WEEKLY_INPUTS).select(
            *MINUTE_KEY, week_start, *quantized, "up"
        )
    )
    cells = examples.groupBy("week_start", *WEEKLY_INPUTS).agg(
        expr("count(*) AS examples"), expr("sum(up) AS ups")
    )

    models = get_weekly_models_table(bars.sparkSession, output)
    trained_weeks = models.read().selectExpr("week_start AS model_week")
    pending = _map_training_weeks(examples, training_weeks).join(
        trained_weeks, "model_week", "left_anti"
    )
    models.append(
        cells.join(pending, "week_start")
        .groupBy("model_week")
        .applyInPandas(_fit_weekly_model, models.schema)
    )

    logit = " + ".join(
        [
            "weights[0]",
            *[
                f"weights[{index}] * {name}"
                for index, name in enumerate(WEEKLY_INPUTS, 1)
            ],
        ]
    )
    prob_up = clip_probability(expr(f"1 / (1 + exp(-({logit})))")).alias("prob_up")
    scored = examples.join(models.read(), "week_start").select(
        *MINUTE_KEY, "week_start", "train_examples", "up", prob_up
    )
    write_report(compute_metrics(scored, "week_start"), f"{output}/reports/weekly_loss")
    return scored


def _map_training_weeks(examples: DataFrame, training_weeks: int) -> DataFrame:
    """Map each ``week_start`` to every ``model_week`` that trains on it. The global window has one row per week."""
    lookahead = Window.orderBy("week_start").rowsBetween(1, training_weeks)
    weeks = (
        examples.select("week_start")
        .distinct()
        .withColumn("pupils", collect_list("week_start").over(lookahead))
    )
    return weeks.selectExpr("week_start", "explode(pupils) AS model_week")


def _fit_weekly_model(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit an L2-regularized logistic regression to the per-cell counts using Newton's method."""
    inputs = np.column_stack([np.ones(len(cells)), cells[list(WEEKLY_INPUTS)]])
    counts = cells["examples"].to_numpy()
    positives = cells["ups"].to_numpy()
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        prob_up = 1 / (1 + np.exp(-inputs @ weights))
        gradient = (
            inputs.T @ (positives - counts * prob_up) - _PRIOR_PRECISION * weights
        )
        hessian = inputs.T * (
            counts * prob_up * (1 - prob_up)
        ) @ inputs + _PRIOR_PRECISION * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient)
    return pd.DataFrame(
        {
            "week_start": cells["model_week"].iloc[:1],
            "train_examples": counts.sum(),
            "weights": [weights],
        }
    )
