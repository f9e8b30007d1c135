"""Feature engineering and labels. Only labels use future bars."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, sqrt

from spreadloom.functions.times import MINUTE, period_index, utc_hour
from spreadloom.operators.pages import PageSpec
from spreadloom.ranges import as_utc

# Default train/holdout cutoff: models train on the bars before this timestamp and are evaluated on the rest.
HOLDOUT_START = datetime(2024, 10, 1, tzinfo=timezone.utc)

RETURN_MINUTES = (1, 5, 15)
VOLATILITY_MINUTES = 30
DIRECTION_FEATURES = (
    "return_1",
    "return_5",
    "return_15",
    "body",
    "bar_range",
    "volatility_30",
    "hour_of_day",
)

# Model inputs are normalized to [-1, 1] regardless of price level and volatility, so one model fits all
# symbols and outliers from bad prints have limited influence.
SHAPE_INPUTS = {
    "body_share": "greatest(-1, least(1, coalesce(try_divide(close - open, abs(high - low)), 0)))",
    "close_place": "greatest(-1, least(1, coalesce(try_divide(2 * close - high - low, abs(high - low)), 0)))",
    "is_flat": "double(high = low)",
}
TREND_INPUTS = {
    "thrust": "coalesce(tanh(try_divide(body, 2 * volatility_30)), 0)",
    "trend_5": "coalesce(tanh(try_divide(return_5, 2 * sqrt(5) * volatility_30)), 0)",
    "trend_15": "coalesce(tanh(try_divide(return_15, 2 * sqrt(15) * volatility_30)), 0)",
}


def with_features(bars: DataFrame) -> DataFrame:
    """Add ``minute_no``, ``DIRECTION_FEATURES``, and the next-minute labels ``next_close`` and ``up``.

    Offsets are time-based rather than row-based, so a value is null if the bar it depends on is missing.
    """
    pages = PageSpec("minute_no", before=VOLATILITY_MINUTES, after=1)
    paged = pages.split(bars.withColumn("minute_no", period_index("minute", MINUTE)))
    lagged_closes = {
        f"close_{minutes}": pages.value_at("close", -minutes)
        for minutes in RETURN_MINUTES
    }
    returns = paged.withColumns(
        lagged_closes | {"next_close": pages.value_at("close", 1)}
    ).selectExpr(
        *paged.columns,
        *[
            f"ln(close / close_{minutes}) AS return_{minutes}"
            for minutes in RETURN_MINUTES
        ],
        "ln(close / open) AS body",
        "ln(high / low) AS bar_range",
        "next_close",
        "int(next_close > close) AS up",
    )
    lookback = pages.window().rangeBetween(1 - VOLATILITY_MINUTES, 0)
    with_volatility = returns.withColumn(
        "volatility_30", sqrt(avg(expr("return_1 * return_1")).over(lookback))
    )
    return (
        pages.own(with_volatility)
        .withColumn("hour_of_day", utc_hour("minute"))
        .drop("page")
    )


def with_expressions(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_shape_inputs(bars: DataFrame) -> DataFrame:
    """Add ``SHAPE_INPUTS``, which depend only on the current bar's prices."""
    return with_expressions(bars, SHAPE_INPUTS)


def with_model_inputs(bars: DataFrame) -> DataFrame:
    """Add the features, the label, ``SHAPE_INPUTS`` and ``TREND_INPUTS``."""
    return with_expressions(with_features(bars), SHAPE_INPUTS | TREND_INPUTS)


def split_train_holdout(
    examples: DataFrame, holdout_start: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets. Examples whose label crosses the cutoff are dropped to avoid leakage."""
    cutoff = as_utc(holdout_start)
    return examples.where(col("minute") < cutoff - MINUTE), examples.where(
        col("minute") >= cutoff
    )
