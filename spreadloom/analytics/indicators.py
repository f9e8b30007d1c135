"""Technical indicators over each symbol's valid bars in time order. Gaps between bars are ignored.

Indicators have no look-ahead, and results are independent of the page size used to compute them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, stddev_pop, when

from spreadloom.operators.blocks import bar_series
from spreadloom.operators.ordered import with_position
from spreadloom.operators.pages import PageSpec, with_moving_means
from spreadloom.operators.smoothing import SmoothingSpec, smoothing_pages, with_smoothed
from spreadloom.schemas import MINUTE_KEY
from spreadloom.session import materialize


def moving_average_bands(
    bars: DataFrame, short: int = 20, long: int = 50, num_std: float = 2.0
) -> DataFrame:
    """Compute short and long SMAs, with Bollinger Bands (population standard deviation) around the short SMA."""
    pages = PageSpec(before=max(short, long) - 1)
    paged = pages.split(_with_bar_position(bars, "close"))
    with_margin = paged.withColumn(
        "margin", num_std * stddev_pop("close").over(pages.last_rows(short))
    )
    return pages.own(
        with_moving_means(with_margin, pages, "close", (short, long))
    ).selectExpr(
        *MINUTE_KEY,
        f"mean_{short} AS sma_{short}",
        f"mean_{long} AS sma_{long}",
        f"mean_{short} + margin AS upper_band",
        f"mean_{short} - margin AS lower_band",
    )


def stochastic_channel(
    bars: DataFrame, periods: int = 14, smoothing: int = 3
) -> DataFrame:
    """Compute the Donchian channel, stochastic oscillator (%K and its moving average %D) and channel breakouts."""
    pages = PageSpec(before=periods + smoothing)
    lookback_window = pages.last_rows(periods)
    window = pages.window()
    has_full_window = col("position") >= periods - 1
    channel = pages.split(_with_bar_position(bars, "high", "low", "close")).withColumns(
        {
            "channel_high": when(has_full_window, F.max("high").over(lookback_window)),
            "channel_low": when(has_full_window, F.min("low").over(lookback_window)),
        }
    )
    with_percent_k = channel.withColumn(
        "percent_k",
        expr(
            "if(channel_high = channel_low, 50, 100 * (close - channel_low) / (channel_high - channel_low))"
        ),
    )
    close = col("close")
    above = close > lag("channel_high").over(window)
    below = close < lag("channel_low").over(window)
    percent_d = when(
        col("position") >= periods + smoothing - 2,
        avg("percent_k").over(pages.last_rows(smoothing)),
    )
    result = with_percent_k.withColumns(
        {"percent_d": percent_d, "breakout": above.cast("int") - below.cast("int")}
    )
    return pages.own(result).select(
        *MINUTE_KEY, "channel_high", "channel_low", "percent_k", "percent_d", "breakout"
    )


def ema_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute fast and slow EMAs of the close, along with the MACD line, signal line and histogram."""
    ema_specs = {
        f"ema_{periods}": SmoothingSpec.exponential("close", periods)
        for periods in (fast, slow)
    }
    signal_spec = SmoothingSpec.exponential("macd", signal)
    pages = smoothing_pages(*ema_specs.values(), signal_spec)

    smoothed = with_smoothed(
        materialize(pages.assign(_with_bar_position(bars, "close"))), pages, **ema_specs
    )
    macd = with_smoothed(
        smoothed.selectExpr("*", f"ema_{fast} - ema_{slow} AS macd"),
        pages,
        macd_signal=signal_spec,
    )
    return macd.selectExpr(
        *MINUTE_KEY,
        *ema_specs,
        "macd",
        "macd_signal",
        "macd - macd_signal AS histogram",
    )


def relative_strength(bars: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), using 50 when the average gain and loss are both zero."""
    smoothing_specs = {
        f"mean_{name}": SmoothingSpec.wilder(name, periods, first=1)
        for name in ("gain", "loss")
    }
    pages = smoothing_pages(*smoothing_specs.values(), before=1)
    price_changes = _with_lagged_prices(bars, pages, "close").selectExpr(
        *MINUTE_KEY,
        "position",
        "page",
        "greatest(close - previous_close, 0) AS gain",
        "greatest(previous_close - close, 0) AS loss",
    )
    smoothed = with_smoothed(materialize(price_changes), pages, **smoothing_specs)
    return smoothed.selectExpr(
        *MINUTE_KEY,
        "if(mean_gain + mean_loss = 0, 50, 100 * (mean_gain / (mean_gain + mean_loss))) AS rsi",
    )


def true_range_trend(bars: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's average true range (ATR, volatility) and average directional index (ADX, trend strength)."""
    smoothing_specs = {
        "atr": SmoothingSpec.wilder("true_range", periods, first=1),
        "mean_plus": SmoothingSpec.wilder("plus_move", periods, first=1),
        "mean_minus": SmoothingSpec.wilder("minus_move", periods, first=1),
    }
    pages = smoothing_pages(*smoothing_specs.values(), before=1)
    price_changes = _with_lagged_prices(bars, pages, "high", "low", "close").selectExpr(
        "*", "high - previous_high AS up", "previous_low - low AS down"
    )
    directional_movement = price_changes.selectExpr(
        *MINUTE_KEY,
        "position",
        "page",
        "greatest(high, previous_close) - least(low, previous_close) AS true_range",
        "if(up > greatest(down, 0), up, 0) AS plus_move",
        "if(down > greatest(up, 0), down, 0) AS minus_move",
    )
    with_dx = with_smoothed(
        materialize(directional_movement), pages, **smoothing_specs
    ).selectExpr(
        "*",
        "if(mean_plus + mean_minus = 0, 0, 100 * abs(mean_plus - mean_minus) / (mean_plus + mean_minus)) AS dx",
    )
    with_adx = with_smoothed(
        with_dx, pages, adx=SmoothingSpec.wilder("dx", periods, first=periods)
    )
    return with_adx.select(*MINUTE_KEY, "atr", "adx")


def _with_bar_position(bars: DataFrame, *price_cols: str) -> DataFrame:
    return with_position(bars.select(*MINUTE_KEY, *price_cols), bar_series())


def _with_lagged_prices(
    bars: DataFrame, pages: PageSpec, *price_cols: str
) -> DataFrame:
    lagged_cols = {
        f"previous_{name}": lag(name).over(pages.window()) for name in price_cols
    }
    return pages.own(
        pages.split(_with_bar_position(bars, *price_cols)).withColumns(lagged_cols)
    )
