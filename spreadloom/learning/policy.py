"""Learn a trading policy that decides when to buy, sell or stay flat.

Each bar is discretized into a market state by its open-to-close return, trend and spread relative to volatility.
Historical data gives each state's expected return, transaction cost and transition probabilities. These define
a small Markov decision process, solved per symbol by value iteration. The policy maps each state to a no-trade
band: trade into the band if the position is outside it, otherwise hold to avoid paying the spread.
"""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit

from spreadloom.learning.features import (
    HOLDOUT_START,
    split_train_holdout,
    with_features,
)
from spreadloom.learning.registry import get_latest_version, new_version
from spreadloom.operators.blocks import bar_series
from spreadloom.operators.joins import join_contracts
from spreadloom.operators.ordered import with_preceding_max
from spreadloom.operators.pages import PageSpec
from spreadloom.schemas import MINUTE_KEY
from spreadloom.session import materialize
from spreadloom.store.datasets import write_report

# Bin edges for each indicator, in units of one-minute volatility over the trailing 30 minutes.
STATE_BIN_EDGES = {
    "body": (-2.5, -1.5, -0.5, 0.5, 1.5, 2.5),
    "coalesce(return_5, 0)": (-2.0, 2.0),
    "relative_spread": (0.3, 0.6, 1.0, 2.0),
}
N_STATES = int(np.prod([len(edges) + 1 for edges in STATE_BIN_EDGES.values()]))
POSITIONS = np.array([-1, 0, 1])
MAX_MOVE = 6.0

# Weight, in bars, of the market-wide prior that smooths each symbol's per-state statistics.
_MARKET_PRIOR_BARS = 500
# Pseudo-count of zero-return bars that shrinks the market-wide mean return toward zero.
_SHRINKAGE_BARS = 50
_DISCOUNT = 0.9
# Each iteration scales the error by the discount factor, so this many converge to double precision.
_VALUE_ITERATIONS = math.ceil(math.log(1e-16, _DISCOUNT))
_TOTAL_COLUMNS = ("bars", "move", "toll")


def compute_market_states(spread_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Assign a ``state`` to each bar of a listed instrument. The state is null if volatility is zero or missing.

    ``move`` and ``toll`` are the next-minute return and the half-spread in units of volatility, used for
    training. ``gain`` and ``fee`` are the same quantities in currency per contract, used for P&L.
    """
    bars = with_features(join_contracts(spread_bars, instruments)).selectExpr(
        "*",
        "nullif(volatility_30, 0) AS unit",
        "greatest(spread, 0) / (contract * close) AS relative_spread",
    )
    state = "0"
    for indicator, edges in STATE_BIN_EDGES.items():
        bin_index = " + ".join(f"int({indicator} > {edge} * unit)" for edge in edges)
        state = f"({state}) * {len(edges) + 1} + {bin_index}"
    # A non-positive spread is a feed error and must not be treated as a zero-cost trade.
    return bars.selectExpr(
        *MINUTE_KEY,
        "minute_no",
        f"if(spread > 0, {state}, NULL) AS state",
        "return_1 IS NULL AS follows_break",
        "ln(next_close / close) / unit AS move",
        "relative_spread / 2 / unit AS toll",
        "contract * (next_close - close) AS gain",
        "abs(spread) / 2 AS fee",
    )


def learn_policy(train_df: DataFrame, max_move: float = MAX_MOVE) -> DataFrame:
    """Learn a position band (``lowest``, ``highest``) per symbol and state; a null symbol marks the market-wide band.

    Returns are clipped to ``max_move`` units of volatility so that bad prints are not mistaken for signal;
    pass infinity to disable clipping. Transaction costs are never clipped.
    """
    pages = PageSpec("minute_no", after=1)
    transitions = pages.own(
        pages.split(train_df).withColumn("next_state", pages.value_at("state", 1))
    )
    transition_cols = ["state", "next_state"]
    totals = materialize(
        transitions.dropna(subset=transition_cols)
        .groupingSets(
            [["symbol", *transition_cols], transition_cols], "symbol", *transition_cols
        )
        .agg(
            expr("count(*) AS bars"),
            F.sum(greatest(lit(-max_move), least(lit(max_move), "move"))).alias("move"),
            expr("sum(toll) AS toll"),
        )
    )
    # Safe to collect: at most N_STATES ** 2 rows, regardless of input size.
    market_totals = _as_tensor(
        pd.DataFrame(totals.where("symbol IS NULL").collect(), columns=totals.columns)
    )
    visits = market_totals[0].sum(axis=1, keepdims=True)
    market_totals[1] *= visits / (visits + _SHRINKAGE_BARS)
    prior = _MARKET_PRIOR_BARS * market_totals / np.maximum(visits, 1)

    def solve_symbol_policy(symbol_totals: pd.DataFrame) -> pd.DataFrame:
        lowest, highest = solve_position_bands(*(prior + _as_tensor(symbol_totals)))
        symbol = symbol_totals["symbol"].iloc[0]
        return pd.DataFrame(
            {
                "symbol": symbol,
                "state": range(N_STATES),
                "lowest": lowest,
                "highest": highest,
            }
        )

    return totals.groupBy("symbol").applyInPandas(
        solve_symbol_policy, "symbol string, state int, lowest int, highest int"
    )


def solve_position_bands(
    counts: np.ndarray, returns: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run value iteration on totals indexed by (state, next state). Unvisited states get a flat position."""
    visits = counts.sum(axis=1)
    scale = 1 / np.maximum(visits, 1)
    avg_return = returns.sum(axis=1) * scale
    avg_cost = costs.sum(axis=1) * scale
    transitions = counts * scale[:, None]
    trading_cost = avg_cost[:, None, None] * np.abs(POSITIONS[:, None] - POSITIONS)
    value = np.zeros((len(visits), len(POSITIONS)))
    for _ in range(_VALUE_ITERATIONS):
        # Indexed by (state, current position, target position).
        q_values = (avg_return[:, None] * POSITIONS + _DISCOUNT * transitions @ value)[
            :, None, :
        ] - trading_cost
        value = q_values.max(axis=2)
    best_positions = POSITIONS[q_values.argmax(axis=2)] * (visits > 0)[:, None]
    return best_positions[:, 0], best_positions[:, -1]


def apply_policy(states: DataFrame, policy: DataFrame) -> DataFrame:
    """Compute the policy's ``position`` after each bar and its P&L until the next bar.

    Each run of consecutive minutes starts flat and is closed out at its last price, paying half the spread.
    """
    fallback = policy.where("symbol IS NULL").selectExpr(
        "state", "lowest AS market_lowest", "highest AS market_highest"
    )
    banded = states.join(policy, ["symbol", "state"], "left").join(
        fallback, "state", "left"
    )
    banded = banded.withColumns(
        {
            bound: expr(f"coalesce({bound}, market_{bound}, 0)")
            for bound in ("lowest", "highest")
        }
    )

    # Forward-fill the long and short flags from the last bar that set them regardless of the previous position.
    long = expr(
        "if(follows_break OR lowest = 1 OR highest < 1, struct(minute, int(lowest = 1) AS held), NULL)"
    )
    short = expr(
        "if(follows_break OR highest = -1 OR lowest > -1, struct(minute, int(highest = -1) AS held), NULL)"
    )
    return (
        with_preceding_max(banded, bar_series(), was_long=long, was_short=short)
        .selectExpr(
            "*",
            "if(follows_break, 0, coalesce(was_long.held, 0) - coalesce(was_short.held, 0)) AS held",
        )
        .selectExpr("*", "greatest(lowest, least(highest, held)) AS position")
        .selectExpr(
            *MINUTE_KEY,
            "CASE position WHEN 1 THEN 'buy' WHEN -1 THEN 'sell' ELSE 'stay_out' END AS action",
            "position",
            "coalesce(position * gain, 0) AS gross",
            "fee * (abs(position - held) + if(gain IS NULL, abs(position), 0)) AS cost",
        )
        .selectExpr("*", "gross - cost AS net")
    )


def load_policy(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{get_latest_version(spark, folder).path}/bands")


def train_and_backtest_policy(
    spread_bars: DataFrame,
    instruments: DataFrame,
    output: str,
    holdout_start: datetime = HOLDOUT_START,
    max_move: float = MAX_MOVE,
) -> DataFrame:
    """Train a policy on the bars before ``holdout_start`` and backtest it on the holdout set.

    The policy is saved to ``<output>/model`` and per-symbol results to ``<output>/reports/holdout``.
    ``max_move`` is passed to :func:`learn_policy`; backtest returns are not clipped.
    """
    spark = spread_bars.sparkSession
    train_df, holdout_df = split_train_holdout(
        materialize(compute_market_states(spread_bars, instruments)), holdout_start
    )
    with new_version(spark, f"{output}/model") as version:
        learn_policy(train_df, max_move).write.parquet(f"{version.path}/bands")
    decisions = materialize(
        apply_policy(holdout_df, load_policy(spark, f"{output}/model"))
    )
    results = decisions.groupBy("symbol").agg(
        expr("count(*) AS bars"),
        expr("count_if(position != 0) AS bars_in_market"),
        *[F.sum(name).alias(name) for name in ("gross", "cost", "net")],
    )
    write_report(results, f"{output}/reports/holdout")
    return decisions


def _as_tensor(totals: pd.DataFrame) -> np.ndarray:
    tensor = np.zeros((len(_TOTAL_COLUMNS), N_STATES, N_STATES))
    states, next_states = totals[["state", "next_state"]].to_numpy(int).T
    tensor[:, states, next_states] = totals[list(_TOTAL_COLUMNS)].to_numpy(float).T
    return tensor
