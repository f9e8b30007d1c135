"""Brute-force checks of analytics with no SQL definition, and of block partitioning for those that have one."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadloom.analytics import costs, currencies, patterns, queries, swings
from spreadloom.definitions import load_sql_definition
from spreadloom.sources.landing import LandingZone
from tests.support import (
    BARS_SCHEMA,
    QUOTES_SCHEMA,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def bars_by_symbol(spark, data_dir: str) -> dict[str, list[tuple]]:
    """Return each symbol's (minute, open, close) bars in time order."""
    series = defaultdict(list)
    for symbol, *bar in collect_sorted_rows(
        LandingZone(spark, data_dir).bars().select("symbol", "minute", "open", "close")
    ):
        series[symbol].append(bar)
    return series


@settings(max_examples=2000, deadline=None)
@given(
    st.booleans(),
    st.integers(20, 90),
    st.lists(st.integers(-9, 14), min_size=1, max_size=14),
)
def test_block_digest_preserves_final_state_for_any_initial_swing(
    rising, extreme, offsets
):
    # With reversal thresholds this large, many rallies confirm a trough while the matching pullback confirms no peak.
    zigzag = swings.Zigzag(fall=0.75, rise=1.25)
    minutes = np.arange(len(offsets))
    closes = 50.0 - 2 * minutes + offsets
    initial_state = (rising, -1, float(extreme))
    ends_rising, digest_minutes, digest_closes = zigzag.digest(minutes, closes)
    final_state = (
        zigzag.walk(initial_state, digest_minutes, digest_closes)[0]
        if ends_rising is None
        else (ends_rising, digest_minutes[0], digest_closes[0])
    )
    assert final_state == zigzag.walk(initial_state, minutes, closes)[0]


def test_swing_points_do_not_depend_on_block_length(spark, awkward_dir):
    result = swings.find_swing_points(
        LandingZone(spark, awkward_dir).bars(), block_minutes=4
    )
    assert_same_rows(
        result, run_sql(load_sql_definition(queries.swing_points), awkward_dir)
    )


@pytest.mark.parametrize(
    ("cell_patterns", "slack"), [(128, 1), (1, 1), (patterns.PATTERNS_PER_CELL, 1.1)]
)
def test_similar_patterns_match_exact_nearest_neighbours_within_slack(
    spark, market, cell_patterns, slack
):
    matches = defaultdict(list)
    for symbol, _, *match in collect_sorted_rows(
        patterns.find_similar_patterns(
            LandingZone(spark, market).bars(), cell_patterns=cell_patterns, slack=slack
        )
    ):
        matches[symbol].append(match)

    candidates, query_patterns = {}, {}
    for symbol, bars in bars_by_symbol(spark, market).items():
        log_returns = [
            10_000 * math.log(close / open_price) for _, open_price, close in bars
        ]
        for last in range(7, len(bars)):
            candidates[symbol, bars[last][0]] = log_returns[last - 7 : last + 1]
            query_patterns[symbol] = bars[last - 7][0], log_returns[last - 7 : last + 1]

    assert matches.keys() <= query_patterns.keys()
    for symbol, (query_start, query_vector) in query_patterns.items():
        distances = {
            key: math.dist(query_vector, vector)
            for key, vector in candidates.items()
            if key[1] < query_start
        }
        for match, exact_distance in zip(
            matches[symbol], sorted(distances.values())[:10], strict=True
        ):
            assert exact_distance - 1e-9 <= match[2] <= slack * exact_distance + 1e-9
        assert [match[2] for match in matches[symbol]] == pytest.approx(
            [distances.pop((match[0], match[1])) for match in matches[symbol]]
        )


def test_pattern_search_prunes_most_candidates(spark, monkeypatch):
    pair_counts = []
    original_measure = patterns.measure

    def measure_spy(pairs, length):
        pair_counts.append(pairs.count())
        return original_measure(pairs, length)

    monkeypatch.setattr(patterns, "measure", measure_spy)
    # The last symbol only has bars at the very start of the history, so it has fewer than ten candidates.
    bars = spark.range(50_000).selectExpr(
        "string(if(id < 9, 20, id % 20)) AS symbol",
        "timestamp_seconds(60 * id) AS minute",
        "1D AS open",
        "1 + rand(1) AS close",
    )
    assert patterns.find_similar_patterns(bars).count() == 200
    assert sum(pair_counts) < 0.05 * 21 * 50_000


def test_currency_strength_matches_least_squares_solution(spark, market):
    bars_by_day = defaultdict(lambda: defaultdict(list))
    for symbol, bars in bars_by_symbol(spark, market).items():
        if (
            len(symbol) == 6
            and symbol.isalpha()
            and symbol.isupper()
            and symbol[:3] != symbol[3:]
        ):
            for bar in bars:
                bars_by_day[bar[0].date()][symbol].append(bar)

    expected = []
    for day, pairs in bars_by_day.items():
        currencies = sorted(
            {currency for symbol in pairs for currency in (symbol[:3], symbol[3:])}
        )
        design_matrix = np.array(
            [
                [
                    (currency == symbol[:3]) - (currency == symbol[3:])
                    for currency in currencies
                ]
                for symbol in pairs
            ],
            float,
        )
        log_returns = [
            10_000 * math.log(bars[-1][2] / bars[0][1]) for bars in pairs.values()
        ]
        # The minimum-norm least-squares solution is the one that sums to zero in every connected component.
        strengths = np.linalg.lstsq(design_matrix, log_returns, rcond=1e-9)[0]
        reachability = np.linalg.matrix_power(
            design_matrix.T @ design_matrix != 0, len(currencies)
        )
        expected += [
            (day, currency, currencies[row.argmax()], float(strength))
            for currency, row, strength in zip(currencies, reachability, strengths)
        ]
    assert_same_rows(queries.currency_strength(spark, market), expected)


def test_spreads_are_converted_from_their_quote_currency(spark):
    closes = {
        "AAAQUL": 2.0,
        "QULBBB": 100.0,
        "AAABBB": 200.0,
        "CCCDDD": 1.0,
        "GOLD": 5.0,
    }
    rows = [
        (symbol, timestamp_at(minute), *[close] * 4, 1, 40.0 + 20 * minute)
        for symbol, close in closes.items()
        for minute in (0, 1)
    ]
    bars = make_df(spark, rows, f"{BARS_SCHEMA}, spread double")
    result = currencies.convert_daily_spreads(
        bars, currencies.compute_conversion_rates(bars)
    ).select("symbol", "account_spread")
    assert collect_sorted_rows(result) == [
        ("AAABBB", 0.5),
        ("AAAQUL", 50.0),
        ("CCCDDD", None),
        ("QULBBB", 0.5),
    ]


def test_percentiles_are_exact_when_all_costs_fall_in_one_bucket(spark):
    spreads = 1 + np.random.default_rng(1).random(5000) / 1e6
    quotes = make_df(
        spark,
        [
            (seq, "A", timestamp_at(), 1.0, 1 + spread)
            for seq, spread in enumerate(spreads)
        ],
        QUOTES_SCHEMA,
    )
    result = costs.compute_monthly_cost_percentiles(
        quotes, make_df(spark, [("A", 1.0)], "symbol string, contract double")
    )
    assert collect_sorted_rows(result)[0][2:] == pytest.approx(
        (5000, *np.quantile(spreads, [0.5, 0.95, 0.99])), rel=1e-14, abs=0
    )


def test_approximate_quantiles_are_within_rank_error(spark, market):
    spreads = defaultdict(list)
    for symbol, bid, ask in collect_sorted_rows(
        LandingZone(spark, market).quotes().distinct().select("symbol", "bid", "ask")
    ):
        for scope in (("symbol", symbol), ("all", "")):
            spreads[scope].append(10_000 * (ask - bid) / bid)

    result = collect_sorted_rows(queries.approx_spread_quantiles(spark, market))
    assert [row[:2] for row in result] == sorted(spreads)
    for scope, symbol, count, *estimates in result:
        sorted_spreads = sorted(spreads[scope, symbol])
        assert count == len(sorted_spreads)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count), count)
            assert (
                sorted_spreads[min_rank - 1] <= estimate <= sorted_spreads[max_rank - 1]
            )
