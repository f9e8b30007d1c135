"""Analytics queries with default settings. Each takes a Spark session and a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spreadloom.analytics import (
    activity,
    backtest,
    bars,
    costs,
    currencies,
    indicators,
    patterns,
    swings,
)
from spreadloom.session import new_scratch_path
from spreadloom.sources.feeds import PRIMARY_TICKS, TERMINAL_TICKS
from spreadloom.sources.landing import LandingZone
from spreadloom.store.tables import PartitionLayout, publish


def bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute spread bars from the primary ticks alone."""
    landing = LandingZone(spark, data_dir)
    return bars.build_bars_from_quotes(landing.quotes(), landing.instruments())


def repaired_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public bars with missing and invalid minutes rebuilt from the primary ticks."""
    landing = LandingZone(spark, data_dir)
    return bars.repair_bars(landing.bars(), landing.quotes(), landing.instruments())


def resample_spread_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resample the stored spread bars to five longer timeframes and write them partitioned by timeframe."""
    layout = PartitionLayout(
        {"frame": expr("string(frame_minutes)")}, ("symbol", "period_start")
    )
    path = f"{output or new_scratch_path(spark, 'resample')}/resampled_bars"
    return publish(
        bars.resample(LandingZone(spark, data_dir).spread_bars()), path, layout
    ).read()


def trading_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars for the FX trading day, which ends at 17:00 New York time."""
    return bars.trading_day_bars(LandingZone(spark, data_dir).bars())


def tick_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars of 100 primary quotes each."""
    return bars.tick_count_bars(LandingZone(spark, data_dir).quotes())


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean spread per minute, weighted by the duration of each primary quote."""
    landing = LandingZone(spark, data_dir)
    return costs.time_weighted_spread(landing.quotes(), landing.instruments())


def quote_at_bar_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each public bar to the latest primary bid and ask as of its close."""
    landing = LandingZone(spark, data_dir)
    return costs.with_closing_quote(landing.bars(), landing.quotes())


def spread_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each symbol's spread cost by weekday and hour."""
    return costs.compute_hourly_profile(LandingZone(spark, data_dir).spread_bars())


def monthly_spread_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of quoted spread cost per symbol and month."""
    landing = LandingZone(spark, data_dir)
    return costs.compute_monthly_cost_percentiles(
        landing.quotes(), landing.instruments()
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the relative spread, per symbol and across all symbols."""
    return costs.estimate_spread_quantiles(LandingZone(spark, data_dir).quotes())


def widest_spread_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten minutes with the widest spread per symbol and month."""
    return costs.find_widest_spread_minutes(LandingZone(spark, data_dir).spread_bars())


def spread_widening_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which the spread stayed above twice its baseline."""
    return costs.find_widening_episodes(LandingZone(spark, data_dir).spread_bars())


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's distinct seconds with a quote from the primary feed, the terminal and their union."""
    landing = LandingZone(spark, data_dir)
    return activity.count_covered_seconds(
        landing.rows(PRIMARY_TICKS), landing.rows(TERMINAL_TICKS)
    )


def frequent_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find support and resistance candidates: price bands with at least 1% of a symbol's quotes."""
    return activity.find_frequent_price_bands(LandingZone(spark, data_dir).quotes())


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar and 50-bar moving averages and volatility bands for every bar."""
    return indicators.moving_average_bands(LandingZone(spark, data_dir).bars())


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages (EMA) and their MACD lines."""
    return indicators.ema_macd(LandingZone(spark, data_dir).bars())


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return indicators.relative_strength(LandingZone(spark, data_dir).bars())


def true_range_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average true range (ATR) and average directional index (ADX)."""
    return indicators.true_range_trend(LandingZone(spark, data_dir).bars())


def stochastic_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar price channel, stochastic oscillator and channel breakouts."""
    return indicators.stochastic_channel(LandingZone(spark, data_dir).bars())


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's peaks and troughs, ignoring reversals below 0.1%."""
    return swings.find_swing_points(LandingZone(spark, data_dir).bars())


def crossover_trades(
    spark: SparkSession, data_dir: str, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Backtest one moving-average crossover and return each trade with its profit net of spread."""
    landing = LandingZone(spark, data_dir)
    return backtest.crossover_trades(
        landing.spread_bars(), landing.instruments(), [(fast, slow)]
    ).drop("fast", "slow")


def crossover_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest sixteen crossover parameter combinations for every symbol, net of spread."""
    landing = LandingZone(spark, data_dir)
    return backtest.run_parameter_sweep(landing.spread_bars(), landing.instruments())


def stop_target_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every channel breakout on ticks, with a stop-loss and a take-profit 0.1% from the entry."""
    landing = LandingZone(spark, data_dir)
    breakouts = indicators.stochastic_channel(landing.bars()).selectExpr(
        "symbol", "minute", "breakout AS side"
    )
    return backtest.backtest_stop_target(
        breakouts.where("side != 0"), landing.quotes(), landing.instruments()
    )


def account_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily profit, equity and drawdown of all pairs' crossover trades in the account currency."""
    return backtest.compute_equity_curve(
        crossover_trades(spark, data_dir), currency_conversion_rates(spark, data_dir)
    )


def similar_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each symbol's last eight bars among earlier patterns of any symbol."""
    return patterns.find_similar_patterns(LandingZone(spark, data_dir).bars())


def triangular_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cross rate's daily deviation from the rate implied by its two legs."""
    return currencies.triangular_deviation(LandingZone(spark, data_dir).bars())


def currency_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily conversion rates from every currency to the account currency."""
    return currencies.compute_conversion_rates(LandingZone(spark, data_dir).bars())


def account_currency_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pair's daily mean stored spread to the account currency so that pairs can be compared."""
    landing = LandingZone(spark, data_dir)
    return currencies.convert_daily_spreads(
        landing.spread_bars(), currencies.compute_conversion_rates(landing.bars())
    )


def currency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily returns of all pairs into one strength score per currency."""
    return currencies.compute_currency_strength(LandingZone(spark, data_dir).bars())
