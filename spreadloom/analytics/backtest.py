"""Backtests of trading strategies, with per-trade and account-level P&L net of spread costs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, last, lit, struct, when

from spreadloom.analytics.currencies import ACCOUNT_CURRENCY
from spreadloom.functions.symbols import is_currency_pair, quote_currency
from spreadloom.functions.times import MINUTE, shift, utc_date
from spreadloom.operators.blocks import bar_series, deduplicate_in_blocks, tick_series
from spreadloom.operators.joins import (
    join_contracts,
    filter_listed_symbols,
    distinct_symbols,
    union_all,
)
from spreadloom.operators.minutes import group_by_minute
from spreadloom.operators.ordered import with_preceding_max, with_position
from spreadloom.operators.pages import PageSpec, with_moving_means
from spreadloom.operators.passage import first_passage
from spreadloom.session import materialize

# Window lengths of the (fast, slow) moving averages, in bars.
CrossoverParams = tuple[int, int]
SWEEP_PARAM_GRID = tuple(product((3, 5, 10, 15), (20, 50, 100, 200)))

# Treat the averages as equal between these fast/slow ratios, so floating-point noise cannot trigger a trade.
SHORT_BELOW, LONG_ABOVE = 0.999999999, 1.000000001


def crossover_trades(
    spread_bars: DataFrame,
    instruments: DataFrame,
    param_grid: Sequence[CrossoverParams],
) -> DataFrame:
    """Return the closed trades of a moving average crossover strategy for each parameter pair.

    A trade opens when the signal first appears or reverses, and closes at the next reversal.
    ``side`` is 1 for long and -1 for short. ``cost`` is half the spread at entry plus half the spread at exit.
    """
    series = bar_series("fast", "slow")
    signals = materialize(
        _find_signal_changes(
            filter_listed_symbols(spread_bars, instruments), param_grid
        )
    )
    with_previous = with_preceding_max(
        signals, series, previous=struct("minute", "side")
    )
    reversals = with_previous.where("NOT side <=> previous.side").drop("previous")

    with_entry = with_preceding_max(
        reversals, series, entry=struct("minute", "side", "close", "spread")
    )
    trades = with_entry.where("entry IS NOT NULL")
    return (
        join_contracts(trades, instruments)
        .selectExpr(
            *series.keys,
            "entry.minute AS entry_minute",
            "minute AS exit_minute",
            "entry.side AS side",
            "entry.side * contract * (close - entry.close) AS gross",
            "(entry.spread + spread) / 2 AS cost",
        )
        .selectExpr("*", "gross - cost AS net")
    )


def run_parameter_sweep(
    spread_bars: DataFrame,
    instruments: DataFrame,
    param_grid: Sequence[CrossoverParams] = SWEEP_PARAM_GRID,
) -> DataFrame:
    """Return the closed trade count and total net P&L for each listed symbol and parameter pair."""
    trades = crossover_trades(spread_bars, instruments, param_grid).select(
        "symbol", "fast", "slow", "net"
    )
    stack_args = ", ".join(f"{fast}, {slow}, double(NULL)" for fast, slow in param_grid)
    placeholders = filter_listed_symbols(
        distinct_symbols(spread_bars), instruments
    ).selectExpr("symbol", f"stack({len(param_grid)}, {stack_args})")
    return (
        trades.union(placeholders)
        .groupBy("symbol", "fast", "slow")
        .agg(expr("count(net) AS trades"), expr("coalesce(sum(net), 0) AS net"))
    )


def backtest_stop_target(
    signals: DataFrame,
    quotes: DataFrame,
    instruments: DataFrame,
    band: tuple[float, float] = (0.999, 1.001),
) -> DataFrame:
    """Backtest each listed symbol's signals (``symbol``, ``minute``, ``side``) with stop-loss and take-profit orders.

    A trade enters at the first quote of the next minute, or is 'unfilled' if there is none. ``band`` gives the lower
    and upper exit thresholds as multiples of the entry price. The trade exits with outcome 'target' or 'stop' at the
    first later quote that reaches either threshold, and otherwise stays 'open'. Long trades enter at the ask and exit
    at the bid; short trades do the reverse. Quotes are deduplicated.
    """
    listed_quotes = filter_listed_symbols(
        quotes.select("symbol", "time", "seq", "bid", "ask"), instruments
    )
    indexed = materialize(
        with_position(*deduplicate_in_blocks(listed_quotes, tick_series())).drop(
            "_block"
        )
    )
    quote = struct("position", "seq", "bid", "ask")
    entry_quotes = (
        group_by_minute(indexed)
        .agg(F.min(quote).alias("entry"))
        .withColumn("minute", shift("minute", -MINUTE))
    )
    entries = materialize(
        join_contracts(signals, instruments)
        .join(entry_quotes, ["minute", "symbol"], "left")
        .select("symbol", "minute", "side", "contract", "entry")
        .withColumn("entry_price", expr("if(side = 1, entry.ask, entry.bid)"))
    )
    exit_queries = entries.where("entry IS NOT NULL").withColumns(
        {
            "position": expr("entry.position + 1"),
            "watches": expr("if(side = 1, 'bid', 'ask')"),
            "lower": col("entry_price") * band[0],
            "upper": col("entry_price") * band[1],
        }
    )
    crossings = first_passage(
        indexed.select("symbol", "position", "bid", "ask"), exit_queries
    )
    exits = crossings.join(
        indexed.select("symbol", "position", quote.alias("exit")),
        ["position", "symbol"],
    )
    trades = union_all(
        [exits, crossings.where("position IS NULL"), entries.where("entry IS NULL")]
    )
    return trades.withColumn(
        "exit_price", expr("if(side = 1, exit.bid, exit.ask)")
    ).selectExpr(
        "symbol",
        "minute",
        "side",
        """CASE WHEN entry IS NULL THEN 'unfilled' WHEN exit IS NULL THEN 'open'
                WHEN side * (exit_price - entry_price) > 0 THEN 'target' ELSE 'stop' END AS outcome""",
        "entry.seq AS entry_seq",
        "entry_price",
        "exit.seq AS exit_seq",
        "exit_price",
        "side * contract * (exit_price - entry_price) AS net",
    )


def compute_equity_curve(
    trades: DataFrame, rates: DataFrame, account_currency: str = ACCOUNT_CURRENCY
) -> DataFrame:
    """Compute daily profit, equity and drawdown for a single account trading all currency pairs.

    Trades are booked on their exit date and converted at the quote currency's latest daily rate as of that date.
    Trades with no such rate in ``rates`` are counted as ``unconverted``. Windows run over daily aggregates, so their
    size does not depend on the number of trades per day.
    """
    grouped_trades = trades.where(is_currency_pair()).groupBy(
        quote_currency().alias("currency"),
        utc_date("exit_minute").alias("booking_date"),
    )
    totals = grouped_trades.agg(expr("count(*) AS trades"), expr("sum(net) AS net"))
    combined = union_all(
        [totals, rates.selectExpr("currency", "bar_date AS booking_date", "rate")]
    )
    latest_rate = last("rate", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("booking_date")
    )
    with_rates = combined.withColumn(
        "rate", when(col("currency") == account_currency, 1.0).otherwise(latest_rate)
    )
    daily_pnl = (
        with_rates.where("trades IS NOT NULL")
        .groupBy("booking_date")
        .agg(
            expr("sum(trades) AS trades"),
            expr("sum(if(rate IS NULL, trades, 0)) AS unconverted"),
            expr("zeroifnull(sum(net * rate)) AS profit"),
        )
    )
    running_window = Window.orderBy("booking_date")
    curve = daily_pnl.withColumn("equity", F.sum("profit").over(running_window))
    return curve.withColumn(
        "drawdown",
        greatest(F.max("equity").over(running_window), lit(0.0)) - col("equity"),
    )


def _build_signal_sql(fast: int, slow: int) -> str:
    ratio = f"mean_{fast} / mean_{slow}"
    return f"CASE WHEN {ratio} > {LONG_ABOVE}D THEN 1 WHEN {ratio} < {SHORT_BELOW}D THEN -1 END"


def _find_signal_changes(
    spread_bars: DataFrame, param_grid: Sequence[CrossoverParams]
) -> DataFrame:
    """Return bars whose non-null signal differs from the previous bar's, for all parameter pairs in one pass."""
    window_sizes = sorted({size for params in param_grid for size in params})
    pages = PageSpec(before=window_sizes[-1])
    indexed = with_position(
        spread_bars.select("symbol", "minute", "close", "spread"), bar_series()
    )
    means = with_moving_means(pages.split(indexed), pages, "close", window_sizes)

    side_cols = {params: "side_{}_{}".format(*params) for params in param_grid}
    signals = means.selectExpr(
        "*",
        *[
            f"{_build_signal_sql(*params)} AS {name}"
            for params, name in side_cols.items()
        ],
    )
    with_previous = pages.own(
        signals.withColumn(
            "before", lag(struct(*side_cols.values())).over(pages.window())
        )
    )
    stack_args = ", ".join(
        f"{fast}, {slow}, nullif({name}, before.{name})"
        for (fast, slow), name in side_cols.items()
    )
    changes = with_previous.selectExpr(
        "symbol",
        "minute",
        "close",
        "spread",
        f"stack({len(side_cols)}, {stack_args}) AS (fast, slow, side)",
    )
    return changes.where("side IS NOT NULL")
