"""Query tests on market datasets small enough to calculate the expected results by hand."""

from __future__ import annotations

from datetime import date

from spreadloom.analytics import backtest
from spreadloom.menu import QUERIES
from tests.support import (
    QUOTES_SCHEMA,
    assert_same_rows,
    timestamp_at,
    make_df,
    write_landing_tables,
    epoch_millis,
    collect_sorted_rows,
    epoch_seconds,
)


def stored(
    symbol: str, minute: float, close: float = 1.0, spread: float = 1.0
) -> tuple:
    return (
        symbol,
        f"{timestamp_at(minute):%Y.%m.%d %H:%M:%S}",
        close,
        close,
        close,
        close,
        1,
        spread,
    )


def make_public_bars(*bars: tuple[str, float, float]) -> list[tuple]:
    """Build bars with equal OHLC prices from (symbol, minute, price) tuples."""
    return [
        (seq, symbol, epoch_millis(minute), *[price] * 4, 1)
        for seq, (symbol, minute, price) in enumerate(bars)
    ]


def test_crossover_trades_enter_on_signal_bar_and_pay_half_spread_on_entry_and_exit(
    spark, tmp_path
):
    # The price is flat for 20 bars. Each later close moves the fast moving average above or below 10.
    closes = [10.0] * 20 + [11.0, 7.0, 15.0]
    bars = [
        stored("A", minute, close, spread=float(minute))
        for minute, close in enumerate(closes)
    ]
    data_dir = write_landing_tables(
        tmp_path, stored_bars=bars, instruments=[("A", 100.0)]
    )
    assert collect_sorted_rows(QUERIES["crossover_trades"](spark, data_dir)) == [
        ("A", timestamp_at(20), timestamp_at(21), 1, -400.0, 20.5, -420.5),
        ("A", timestamp_at(21), timestamp_at(22), -1, -800.0, 21.5, -821.5),
    ]
    assert collect_sorted_rows(
        QUERIES["crossover_parameter_sweep"](spark, data_dir)
    ) == [
        ("A", fast, slow, *((2, -1242.0) if slow == 20 else (0, 0.0)))
        for fast, slow in backtest.SWEEP_PARAM_GRID
    ]


def test_triangular_deviation_uses_only_minutes_common_to_all_three_pairs(
    spark, tmp_path
):
    legs = [
        (symbol, minute, price)
        for symbol, price in (("XXXYYY", 2.0), ("YYYZZZ", 3.0))
        for minute in range(3)
    ]
    data_dir = write_landing_tables(
        tmp_path,
        public_bars=make_public_bars(
            *legs, ("XXXZZZ", 0, 6.0), ("XXXZZZ", 1, 5.0), ("ZZZXXX", 2, 1.0)
        ),
    )
    expected = [("XXXYYY", "YYYZZZ", "XXXZZZ", date(2024, 1, 1), 2, 1000.0, 2000.0)]
    assert_same_rows(QUERIES["triangular_deviation"](spark, data_dir), expected)


def test_clock_offset_minimizes_error_among_shifts_with_at_least_five_matches(
    spark, tmp_path
):
    # Closes differ by 1% at +2h and by 50% with no offset. They are equal at -1h, but only four bars match.
    shifted_closes = [(120 + minute, 101.0) for minute in range(5)] + [
        (minute, 150.0) for minute in range(5)
    ]
    shifted_closes += [(minute - 60, 100.0) for minute in range(4)]
    data_dir = write_landing_tables(
        tmp_path,
        public_bars=make_public_bars(*[("A", minute, 100.0) for minute in range(5)]),
        terminal_bars=[
            (minute, "A", epoch_seconds(minute), *[price] * 4, 1)
            for minute, price in shifted_closes
        ],
    )
    assert_same_rows(
        QUERIES["terminal_clock_offset"](spark, data_dir), [("A", 2, 5, 0.01)]
    )


def test_only_last_chunk_of_backfill_request_is_end_inclusive(spark, tmp_path):
    data_dir = write_landing_tables(
        tmp_path,
        backfill_requests=[
            (1, "A", timestamp_at(), timestamp_at(days=5), 2),
            (2, "A", timestamp_at(), timestamp_at(days=5), 0),
            (3, "A", timestamp_at(1), timestamp_at(), None),
        ],
        terminal_bars=[
            (day, "A", epoch_seconds(days=day), 1.0, 1.0, 1.0, 1.0, 1)
            for day in (2, 5, 6)
        ],
        terminal_ticks=[
            (day, "A", epoch_seconds(days=day), 1.0, 1.0) for day in (1, 3, 3, 4)
        ],
    )
    assert collect_sorted_rows(QUERIES["backfill_chunk_coverage"](spark, data_dir)) == [
        (1, 1, "A", timestamp_at(), timestamp_at(days=2), 0, 0, True),
        (1, 2, "A", timestamp_at(days=2), timestamp_at(days=4), 1, 2, False),
        (1, 3, "A", timestamp_at(days=4), timestamp_at(days=5), 1, 1, False),
    ]


def test_spread_widening_episode_spans_midnight_and_ends_at_missing_minute(
    spark, tmp_path
):
    # The baseline spread is 1 on the first day and 2 on the second, so 4 does not count as wide on the second day.
    spreads = {0: 1.0, 1: 1.0, 1438: 2.0, 1439: 5.0, 1440: 5.0, 1442: 9.0, 1443: 4.0}
    spreads |= dict.fromkeys(range(1500, 1503), 2.0)
    data_dir = write_landing_tables(
        tmp_path,
        stored_bars=[
            stored("A", minute, spread=spread) for minute, spread in spreads.items()
        ],
    )
    assert collect_sorted_rows(
        QUERIES["spread_widening_episodes"](spark, data_dir)
    ) == [
        ("A", timestamp_at(1439), timestamp_at(1440), 2, 5.0, timestamp_at(1439)),
        ("A", timestamp_at(1442), timestamp_at(1442), 1, 9.0, timestamp_at(1442)),
    ]


def test_trading_day_ends_one_hour_earlier_in_utc_during_dst(spark, tmp_path):
    july_offset = 182 * 1440
    prices = {
        22 * 60 - 1: 1.0,
        22 * 60: 2.0,
        30 * 60: 4.0,
        july_offset + 21 * 60 - 1: 7.0,
        july_offset + 21 * 60: 6.0,
    }
    data_dir = write_landing_tables(
        tmp_path,
        public_bars=make_public_bars(
            *[("A", minute, price) for minute, price in prices.items()]
        ),
    )
    assert collect_sorted_rows(QUERIES["trading_day_bars"](spark, data_dir)) == [
        ("A", date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, None),
        ("A", date(2024, 1, 2), 2.0, 4.0, 2.0, 4.0, 2, 1.0),
        ("A", date(2024, 7, 1), 7.0, 7.0, 7.0, 7.0, 1, 3.0),
        ("A", date(2024, 7, 2), 6.0, 6.0, 6.0, 6.0, 1, -1.0),
    ]


def test_spreads_are_converted_at_daily_quote_currency_rate(spark, tmp_path):
    bars = [
        stored("XXXYYY", 0, spread=2.0),
        stored("XXXYYY", 1, spread=4.0),
        stored("XXXYYY", 1440),
    ]
    bars += [stored("XXXQUL", 0), stored("GOLD", 0)]
    data_dir = write_landing_tables(
        tmp_path, stored_bars=bars, public_bars=make_public_bars(("QULYYY", 0, 4.0))
    )
    assert collect_sorted_rows(
        QUERIES["account_currency_spreads"](spark, data_dir)
    ) == [
        ("XXXQUL", date(2024, 1, 1), 1, "QUL", 1.0, 1.0),
        ("XXXYYY", date(2024, 1, 1), 2, "YYY", 3.0, 0.75),
        ("XXXYYY", date(2024, 1, 2), 1, "YYY", 1.0, None),
    ]


def test_equity_curve_converts_trades_at_last_known_rate_regardless_of_age(spark):
    net_pnls = [
        ("XXXYYY", 0, 9.0),
        ("XXXQUL", 0, -1.0),
        ("XXXYYY", 1, 3.0),
        ("XXXYYY", 7, -1.0),
        ("GOLD", 8, 5.0),
    ]
    trades = [
        (symbol, timestamp_at(days=day), net_pnl) for symbol, day, net_pnl in net_pnls
    ]
    rates = [(date(2024, 1, 2), "YYY", 2.0), (date(2024, 1, 9), "YYY", 50.0)]
    equity_curve_df = backtest.compute_equity_curve(
        make_df(spark, trades, "symbol string, exit_minute timestamp, net double"),
        make_df(spark, rates, "bar_date date, currency string, rate double"),
    )
    assert collect_sorted_rows(equity_curve_df) == [
        (date(2024, 1, 1), 2, 1, -1.0, -1.0, 1.0),
        (date(2024, 1, 2), 1, 0, 6.0, 5.0, 0.0),
        (date(2024, 1, 8), 1, 0, -2.0, 3.0, 2.0),
    ]


def test_equity_curve_includes_all_currency_pair_trades(spark, sample_dir):
    trades_df = QUERIES["crossover_trades"](spark, sample_dir).where(
        "symbol RLIKE '^[A-Z]{6}$'"
    )
    assert (
        sum(
            row[1]
            for row in collect_sorted_rows(
                QUERIES["account_equity_curve"](spark, sample_dir)
            )
        )
        == trades_df.count()
        > 0
    )


def test_trade_exits_at_stop_or_target_whichever_is_hit_first(spark):
    prices = [
        (1, 99.0, 100.0),
        (2, 105.0, 106.0),
        (9, 110.0, 111.0),
        (10, 108.0, 109.0),
    ]
    quotes_df = make_df(
        spark,
        [
            (minute, "A", timestamp_at(minute), bid, ask)
            for minute, bid, ask in prices * 2
        ],
        QUOTES_SCHEMA,
    )
    signals = [
        ("A", timestamp_at(minute), side)
        for minute, side in ((0, 1), (0, -1), (4, 1), (9, 1))
    ]
    trades_df = backtest.backtest_stop_target(
        make_df(spark, signals, "symbol string, minute timestamp, side int"),
        quotes_df,
        make_df(spark, [("A", 2.0)], "symbol string, contract double"),
        band=(0.9375, 1.0625),
    )
    assert collect_sorted_rows(trades_df) == [
        ("A", timestamp_at(0), -1, "stop", 1, 99.0, 2, 106.0, -14.0),
        ("A", timestamp_at(0), 1, "target", 1, 100.0, 9, 110.0, 20.0),
        ("A", timestamp_at(4), 1, "unfilled", None, None, None, None, None),
        ("A", timestamp_at(9), 1, "open", 10, 109.0, None, None, None),
    ]


def test_validate_bars_merges_incremental_loads_and_keeps_latest_correction(
    spark, tmp_path
):
    def write_and_validate(batch_name: str, *bars: tuple[int, int]) -> None:
        rows = [
            (seq, "A", epoch_millis(minute), 1.0, 1.0, 1.0, 1.0, 1)
            for seq, minute in bars
        ]
        data_dir = write_landing_tables(
            tmp_path / batch_name, public_bars=rows, instruments=[("A", 1.0)]
        )
        QUERIES["validate_bars"](spark, data_dir, f"{tmp_path}/out")

    write_and_validate("first", (1, 0), (2, 1), (9, 2))
    for _ in range(2):
        write_and_validate("second", (3, 1440), (4, 1), (5, 2))
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/clean_bars").select("seq")
        ) == [(1,), (3,), (4,), (9,)]
        quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
        assert collect_sorted_rows(quarantine_df.select("seq", "verdict")) == [
            (2, "superseded"),
            (5, "superseded"),
        ]
