"""Currency graph analytics over quoted pairs: cross-rate checks, conversion rates and currency strength.

Conversion and strength first aggregate bars to one row per pair and day. Each daily graph is therefore bounded
by the number of pairs, regardless of history length, and is solved independently within a single task.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from spreadloom.functions.spreads import BASIS_POINTS, log_return_bps
from spreadloom.functions.symbols import base_currency, is_currency_pair, quote_currency
from spreadloom.functions.times import utc_date
from spreadloom.operators.joins import broadcast_if_small, distinct_symbols
from spreadloom.session import materialize

ACCOUNT_CURRENCY = "QUL"


def find_triangles(pairs: DataFrame) -> DataFrame:
    """Find all triangles of ``leg_1`` XY, ``leg_2`` YZ and ``cross_symbol`` XZ among distinct currency pairs.

    Candidates for Y come from whichever of X and Z has the lower degree. This avoids a quadratic
    self-join on a hub currency that is quoted against all others.
    """
    edges = pairs.select(
        "symbol", base_currency().alias("base"), quote_currency().alias("quote")
    )
    adjacency = edges.selectExpr(
        "symbol",
        "stack(2, 'base ' || base, quote, 'quote ' || quote, base) AS (anchor, via)",
    )
    degrees = adjacency.groupBy("anchor").agg(expr("count(*) AS degree"))
    min_degree_endpoints = (
        adjacency.join(degrees, "anchor")
        .groupBy("symbol")
        .agg(expr("min(struct(degree, anchor)).anchor AS anchor"))
    )
    candidates = min_degree_endpoints.join(
        adjacency.drop("symbol"), "anchor"
    ).selectExpr(
        "left(symbol, 3) || via AS leg_1",
        "via || right(symbol, 3) AS leg_2",
        "symbol AS cross_symbol",
        "anchor",
    )
    matches_other_leg = expr("if(startswith(anchor, 'base'), leg_2, leg_1) = symbol")
    return candidates.join(pairs, matches_other_leg, "left_semi").drop("anchor")


def triangular_deviation(bars: DataFrame) -> DataFrame:
    """Compute the cross rate's absolute deviation from the product of its legs, in bps, per triangle and day."""
    closes = materialize(
        bars.where(is_currency_pair()).select("symbol", "minute", "close")
    )
    triangles = broadcast_if_small(find_triangles(distinct_symbols(closes)))

    def alias_closes(symbol_col: str) -> DataFrame:
        return closes.selectExpr(
            f"symbol AS {symbol_col}", "minute", f"close AS {symbol_col}_close"
        )

    deviations = (
        alias_closes("cross_symbol")
        .join(triangles, "cross_symbol")
        .join(alias_closes("leg_1"), ["leg_1", "minute"])
        .join(alias_closes("leg_2"), ["leg_2", "minute"])
        .selectExpr(
            "*",
            f"{BASIS_POINTS} * abs(leg_1_close * leg_2_close / cross_symbol_close - 1) AS deviation",
        )
    )
    return deviations.groupBy(
        "leg_1", "leg_2", "cross_symbol", utc_date("minute").alias("bar_date")
    ).agg(
        expr("count(*) AS minutes"),
        expr("avg(deviation) AS mean_bps"),
        expr("max(deviation) AS max_bps"),
    )


def get_daily_pair_prices(bars: DataFrame) -> DataFrame:
    """Return the first open and last close for each currency pair and UTC day."""
    grouped_bars = bars.where(is_currency_pair()).groupBy(
        utc_date("minute").alias("bar_date"), "symbol"
    )
    prices = grouped_bars.agg(
        expr("min_by(open, minute) AS open"), expr("max_by(close, minute) AS close")
    )
    return prices.withColumns({"base": base_currency(), "quote": quote_currency()})


def compute_conversion_rates(
    bars: DataFrame, account_currency: str = ACCOUNT_CURRENCY
) -> DataFrame:
    """Compute each currency's daily rate to the account currency via the shortest path through that day's pairs."""

    def compute_rates_bfs(day: pd.DataFrame) -> pd.DataFrame:
        adjacency = defaultdict(list)
        for symbol, base, quote, close in zip(
            day["symbol"], day["base"], day["quote"], day["close"]
        ):
            adjacency[quote].append((symbol, base, close, 1.0))
            adjacency[base].append((symbol, quote, 1.0, close))
        visited, frontier, hops, rows = (
            {account_currency},
            {account_currency: 1.0},
            0,
            [],
        )
        while frontier:
            candidates = sorted(
                (*edge, rate)
                for currency, rate in frontier.items()
                for edge in adjacency[currency]
            )
            frontier, hops = {}, hops + 1
            for symbol, currency, numerator, denominator, rate in candidates:
                if currency not in visited:
                    visited.add(currency)
                    frontier[currency] = rate * numerator / denominator
                    rows.append(
                        (
                            day["bar_date"].iloc[0],
                            currency,
                            hops,
                            symbol,
                            frontier[currency],
                        )
                    )
        return pd.DataFrame(
            rows, columns=["bar_date", "currency", "hops", "via_symbol", "rate"]
        )

    schema = "bar_date date, currency string, hops int, via_symbol string, rate double"
    return (
        get_daily_pair_prices(bars)
        .groupBy("bar_date")
        .applyInPandas(compute_rates_bfs, schema)
    )


def convert_daily_spreads(
    spread_bars: DataFrame, rates: DataFrame, account_currency: str = ACCOUNT_CURRENCY
) -> DataFrame:
    """Return each pair's mean daily spread in both its quote currency and the account currency.

    ``rates`` is the output of :func:`compute_conversion_rates`. The converted spread is null on days without a rate.
    """
    grouped_bars = spread_bars.where(is_currency_pair()).groupBy(
        "symbol", utc_date("minute").alias("bar_date")
    )
    spreads = grouped_bars.agg(
        expr("count(*) AS bars"), expr("avg(spread) AS mean_spread")
    )
    with_rates = spreads.withColumn("currency", quote_currency()).join(
        rates, ["bar_date", "currency"], "left"
    )
    rate = when(col("currency") == account_currency, 1.0).otherwise(col("rate"))
    account_spread = (col("mean_spread") * rate).alias("account_spread")
    return with_rates.select(
        "symbol", "bar_date", "bars", "currency", "mean_spread", account_spread
    )


def compute_currency_strength(bars: DataFrame) -> DataFrame:
    """Estimate daily currency strength by modeling each pair's log return as base strength minus quote strength.

    Strengths are least-squares estimates in basis points and sum to zero within each connected component.
    """
    returns = get_daily_pair_prices(bars).select(
        "bar_date", "base", "quote", log_return_bps("close", "open").alias("move")
    )
    return returns.groupBy("bar_date").applyInPandas(
        _fit_daily_strength,
        "bar_date date, currency string, group_id string, strength double",
    )


def _fit_daily_strength(day: pd.DataFrame) -> pd.DataFrame:
    currencies, currency_indices = np.unique(
        day[["base", "quote"]].to_numpy(dtype=str), return_inverse=True
    )
    base, quote = currency_indices.reshape(-1, 2).T
    labels = _label_connected_components(base, quote, len(currencies))
    strength = _solve_least_squares(base, quote, day["move"].to_numpy(), labels)
    return pd.DataFrame(
        {
            "bar_date": day["bar_date"].iloc[0],
            "currency": currencies,
            "group_id": currencies[labels],
            "strength": strength,
        }
    )


def _label_connected_components(
    base: np.ndarray, quote: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each currency with the lowest index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[base] != labels[quote]).any():
        np.minimum.at(labels, base, labels[quote])
        np.minimum.at(labels, quote, labels[base])
        labels = labels[labels]
    return labels


def _solve_least_squares(
    base: np.ndarray, quote: np.ndarray, returns: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Solve for currency strengths using matrix-free conjugate gradients over the edge list.

    Penalising each connected component's sum selects the zero-sum solution and makes the system nonsingular.
    """
    num_nodes = len(labels)

    def sum_by_currency(pair_values: np.ndarray) -> np.ndarray:
        return np.bincount(base, pair_values, num_nodes) - np.bincount(
            quote, pair_values, num_nodes
        )

    strength = np.zeros(num_nodes)
    residual = direction = sum_by_currency(returns)
    error = residual @ residual
    tolerance = 1e-26 * error
    # In exact arithmetic this converges within num_nodes iterations; allow extra for rounding error.
    for _ in range(20 * num_nodes + 100):
        if error <= tolerance:
            return strength
        matvec = (
            sum_by_currency(direction[base] - direction[quote])
            + np.bincount(labels, direction, num_nodes)[labels]
        )
        step_size = error / (direction @ matvec)
        strength = strength + step_size * direction
        residual = residual - step_size * matvec
        previous_error, error = error, residual @ residual
        direction = residual + error / previous_error * direction
    raise ArithmeticError(f"the strengths of {num_nodes} currencies did not converge")
