"""Feature drift monitoring: compare each week's model inputs with those of the preceding training weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    explode_outer,
    expr,
    inline,
    struct,
    weekday,
)

from spreadloom.functions.times import utc_date

MONITORED_FEATURES = (
    "return_1",
    "return_5",
    "return_15",
    "body",
    "bar_range",
    "volatility_30",
)


def compute_feature_drift(
    df: DataFrame,
    features: Sequence[str] = MONITORED_FEATURES,
    history_weeks: int = 4,
    n_quantiles: int = 1000,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` per week and feature against the preceding non-empty weeks.

    A single pass reduces each week to a sketch of evenly spaced quantiles, and later steps use only the sketches.
    The approximation error is below ``2 / n_quantiles``. The distance is null if either sample has no values.
    """
    percentiles = ", ".join(
        f"{(index + 0.5) / n_quantiles}D" for index in range(n_quantiles)
    )
    sketches = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS n,"
        f" percentile_approx({name}, array({percentiles}), {5 * n_quantiles}) AS points)"
        for name in features
    )
    day = utc_date("minute")
    weekly = df.groupBy(date_sub(day, weekday(day)).alias("week_start")).agg(
        expr(f"array({sketches}) AS all")
    )
    lookback = (
        Window.partitionBy("feature")
        .orderBy("week_start")
        .rowsBetween(-history_weeks, -1)
    )
    with_history = weekly.select("week_start", inline("all")).withColumns(
        {
            "history": collect_list(struct("n", "points")).over(lookback),
            "history_values": F.sum("n").over(lookback),
        }
    )

    # Weights total 1 for the current week and -1 for its history, so the running sum is the difference of their CDFs.
    group_cols = ("week_start", "feature", "week_values", "history_values")
    samples = """inline(transform(history, past -> struct(try_divide(-past.n, history_values) AS weight, past.points))
                      || array(struct(1D AS weight, points)))"""
    comparable_weeks = with_history.where(
        "history_values IS NOT NULL"
    ).withColumnRenamed("n", "week_values")
    weighted = comparable_weeks.selectExpr(*group_cols, samples)
    cdf_diff = F.sum(col("weight") / n_quantiles).over(
        Window.partitionBy(*group_cols).orderBy("point")
    )
    diffs = weighted.withColumn("point", explode_outer("points")).select(
        *group_cols, F.abs(cdf_diff).alias("gap")
    )
    distance = expr(
        "if(least(week_values, history_values) > 0, least(max(gap), 1), NULL) AS distance"
    )
    return diffs.groupBy(*group_cols).agg(distance)
