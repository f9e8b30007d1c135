"""Tests for the public feed and terminal spread bar jobs, using a dataset small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from spreadloom.operators.joins import join_bars_ticks
from spreadloom.plans import public_feed, steps, terminal
from spreadloom.ranges import TimeRange
from spreadloom.schemas import SPREAD_BARS
from spreadloom.sources.feeds import PUBLIC_BARS
from spreadloom.sources.landing import LandingZone
from spreadloom.store.export import Export
from spreadloom.store.spread_store import SpreadStore
from tests.support import (
    timestamp_at,
    get_parquet_mtimes,
    make_df,
    write_landing_tables,
    epoch_millis,
    collect_sorted_rows,
    epoch_seconds,
    write_table,
)

TIME_RANGE = TimeRange(timestamp_at(), timestamp_at(days=3))
INSTRUMENTS = [(symbol, 100) for symbol in "ABCD"]

EXPECTED = [
    # The bar's volume takes precedence over the tick count. The spread is 1.625 - 1.25.
    ("A", "2024.01.01 00:00:00", 0.5, 2.0, 0.5, 2.0, 7, 37.5),
    # Volume falls back to the tick count. The spread is avg(ask) - avg(bid) = 0.75, not avg(ask - bid) = 0.25.
    ("A", "2024.01.01 00:01:00", 1.0, 2.0, 1.0, 2.0, 2, 75.0),
    # Zero volume and the negative spread from a crossed quote are both preserved.
    ("A", "2024.01.01 00:02:00", 1.0, 1.5, 1.0, 1.5, 0, -25.0),
    # The latest bar per minute is kept. A primary feed gap falls back to high - low, even with a secondary tick.
    ("A", "2024.01.01 00:03:30", 1.25, 1.5, 1.25, 1.5, 0, 25.0),
    # The symbol has no primary ticks, so it falls back to the secondary feed.
    ("B", "2024.01.01 00:00:00", 1.0, 2.0, 1.0, 2.0, 1, 50.0),
    # No ticks in either feed: the spread falls back to high - low, and volume is 0 regardless of the bar's volume.
    ("C", "2024.01.01 00:00:00", 1.0, 3.0, 1.0, 3.0, 0, 200.0),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    bars = [
        ("A", 0, 2.0, 0.5, 7),
        ("A", 1, 2.0, 1.0, None),
        ("A", 2, 1.5, 1.0, 0),
        ("A", 3.5, 1.5, 1.25, None),
        ("A", 3, 9.0, 1.0, 5),
    ]
    bars += [("B", 0, 2.0, 1.0, None), ("C", 0, 3.0, 1.0, 9), ("a", 0, 2.0, 1.0, 1)]
    ticks = [
        ("A", 10, 1.0, 1.25),
        ("A", 59.999, 1.5, 2.0),
        ("A", 60, 1.0, None),
        ("A", 90, 2.0, 2.25),
        ("A", 125, 1.5, 1.25),
    ]
    ticks += [("A", 540, 1.0, 2.0), ("D", 0, 1.0, 2.0)]
    return write_landing_tables(
        tmp_path_factory.mktemp("by_hand"),
        public_bars=[
            (seq, symbol, epoch_millis(minute), low, high, low, high, vol)
            for seq, (symbol, minute, high, low, vol) in enumerate(bars)
        ],
        primary_ticks=[
            (seq, symbol, epoch_millis(0, second), bid, ask, None)
            for seq, (symbol, second, bid, ask) in enumerate(ticks)
        ],
        secondary_ticks=[
            (1, "A", "2024-01-01 00:03:10", 1.0, 3.0),
            (2, "B", "2024-01-01 00:00:20", 1.0, 1.5),
            (3, "C", "soon", 1.0, 2.0),
        ],
        terminal_bars=[
            (day, "A", epoch_seconds(days=day), 1.0, 3.0, 1.0, 2.0, 9)
            for day in (0, 1, 3, 4)
        ],
        terminal_ticks=[(1, "A", epoch_seconds(0, 30, days=3), 1.0, 1.5)],
    )


def test_public_feed_job_applies_all_fallbacks(spark, data, tmp_path):
    assert (
        collect_sorted_rows(
            public_feed.build_spread_bars(
                spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS
            )
        )
        == EXPECTED
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/skipped_symbols").select("symbol")
    ) == [("D",)]
    malformed_record = '{"seq":3,"symbol":"C","datetime":"soon","bid":1.0,"ask":2.0}'
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unreadable/ticks")) == [
        ("secondary_ticks", "C", malformed_record, 1)
    ]


def test_spread_falls_back_to_high_low_range_without_tick_feeds(spark, tmp_path):
    bars_only_dir = write_landing_tables(
        tmp_path / "data", public_bars=[(1, "C", epoch_millis(), 1.0, 3.0, 1.0, 3.0, 9)]
    )
    assert (
        collect_sorted_rows(
            public_feed.build_spread_bars(
                spark, bars_only_dir, str(tmp_path), TIME_RANGE, INSTRUMENTS
            )
        )
        == EXPECTED[-1:]
    )


def test_incremental_load_is_idempotent(spark, data, tmp_path):
    first_load = public_feed.incremental_load(
        spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS
    )
    assert collect_sorted_rows(first_load.new_rows) == [("A", 4), ("B", 1), ("C", 1)]
    second_load = public_feed.incremental_load(
        spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS, table="loaded_bars"
    )
    assert collect_sorted_rows(second_load.new_rows) == [("A", 0), ("B", 0), ("C", 0)]
    assert collect_sorted_rows(second_load.export) == EXPECTED
    assert spark.table("loaded_bars").count() == len(EXPECTED)


def test_incremental_load_recovers_from_partial_append(
    spark, data, tmp_path, monkeypatch
):
    original_append = SpreadStore.append

    def append_subset_and_fail(store, df, checked):
        original_append(store, df.where("symbol = 'B' OR tick_volume = 7"), checked)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SpreadStore, "append", append_subset_and_fail)
        public_feed.incremental_load(
            spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS
        )
    assert (
        collect_sorted_rows(
            public_feed.incremental_load(
                spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS
            ).export
        )
        == EXPECTED
    )


def test_volume_step_matches_job_for_symbols_with_secondary_or_no_ticks(spark, data):
    assert collect_sorted_rows(
        steps.volume_with_fallback(spark, data).where("symbol != 'a'")
    ) == [
        ("A", timestamp_at(0), 7, 2, 7),
        ("A", timestamp_at(1), None, 2, 2),
        ("A", timestamp_at(2), 0, 1, 0),
        ("A", timestamp_at(3), None, None, 0),
        ("B", timestamp_at(0), None, 1, 1),
        ("C", timestamp_at(0), 9, None, 0),
    ]


def test_incremental_load_without_new_rows_skips_writes_and_full_scan(
    spark, data, tmp_path, monkeypatch
):
    def get_output_mtimes() -> dict:
        return get_parquet_mtimes(tmp_path / "spread_bars") | get_parquet_mtimes(
            tmp_path / "export"
        )

    public_feed.incremental_load(
        spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS[:2]
    )
    mtimes_before = get_output_mtimes()
    monkeypatch.setattr(SpreadStore, "read", None)
    public_feed.incremental_load(
        spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS[:2]
    )
    assert get_output_mtimes() == mtimes_before
    assert (
        collect_sorted_rows(
            public_feed.incremental_load(
                spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS[1:]
            ).export
        )
        == EXPECTED
    )
    assert mtimes_before.items() < get_output_mtimes().items()


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return df.where(udf(increment_counter, "boolean").asNondeterministic()())


def test_incremental_load_reads_bars_in_range_once_for_batch_and_report(
    spark, data, tmp_path, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)
    original_read_rows = LandingZone.rows

    def read_rows_with_counter(landing, feed, span=None, **options):
        df = original_read_rows(landing, feed, span, **options)
        return (
            with_read_counter(df, read_counter) if feed is PUBLIC_BARS and span else df
        )

    monkeypatch.setattr(LandingZone, "rows", read_rows_with_counter)
    assert (
        collect_sorted_rows(
            public_feed.incremental_load(
                spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS
            ).export
        )
        == EXPECTED
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/skipped_symbols").select("symbol")
    ) == [("D",)]
    assert read_counter.value == 8


def test_export_refresh_reads_stored_history_once(spark, tmp_path, monkeypatch):
    read_counter = spark.sparkContext.accumulator(0)
    original_history = Export._history
    monkeypatch.setattr(
        Export,
        "_history",
        lambda *args: with_read_counter(original_history(*args), read_counter),
    )
    export = public_feed.open_export(spark, str(tmp_path))
    export.store.append(make_df(spark, EXPECTED * 2, SPREAD_BARS.simpleString()))
    export.refresh()
    assert collect_sorted_rows(export.read()) == collect_sorted_rows(EXPECTED * 2)
    assert read_counter.value == 2 * len(EXPECTED)


@pytest.mark.parametrize(
    ("span", "loaded"),
    [
        (TIME_RANGE, ["A"]),
        (TimeRange(timestamp_at(days=20), timestamp_at(days=21)), []),
    ],
)
def test_skipped_report_lists_only_symbols_without_bars_in_time_range(
    spark, tmp_path, span, loaded
):
    # Synthetic test data with intentionally invalid rows.
    bar_keys = [
        ("A", epoch_millis()),
        ("A", epoch_millis()),
        ("B", None),
        ("C", epoch_millis(days=9)),
        (None, epoch_millis()),
        ("E", epoch_millis()),
    ]
    data_dir = write_landing_tables(
        tmp_path / "data", public_bars=[(1, *key, *[None] * 5) for key in bar_keys]
    )
    instruments = [*INSTRUMENTS, (None, 100)]
    result = public_feed.incremental_load(
        spark, data_dir, str(tmp_path), span, iter(instruments)
    )
    assert collect_sorted_rows(result.export.select("symbol")) == [
        (symbol,) for symbol in loaded
    ]
    skipped_df = spark.read.parquet(f"{tmp_path}/reports/skipped_symbols").select(
        "symbol"
    )
    assert collect_sorted_rows(skipped_df) == collect_sorted_rows(
        (symbol,) for symbol, _ in instruments if symbol not in loaded
    )


def test_loading_other_symbols_recovers_missed_export_refresh(
    spark, data, tmp_path, monkeypatch
):
    public_feed.incremental_load(
        spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS[:1]
    )
    with monkeypatch.context() as patch:
        patch.setattr(Export, "refresh", lambda _: None)
        public_feed.incremental_load(
            spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS[1:2]
        )
    assert (
        collect_sorted_rows(
            public_feed.incremental_load(
                spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS[2:]
            ).export
        )
        == EXPECTED
    )


def test_restate_rewrites_one_month_and_keeps_store_export_and_catalog_consistent(
    spark, data, tmp_path
):
    export = public_feed.open_export(spark, str(tmp_path))
    february_bar = ("A", "2024.02.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 2.0)
    export.store.append(
        make_df(
            spark, [(*EXPECTED[0][:-1], 2.0), february_bar], SPREAD_BARS.simpleString()
        )
    )
    public_feed.incremental_load(
        spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS[:1], table="restated_bars"
    )
    assert spark.table("restated_bars").count() == 5
    february_mtimes = get_parquet_mtimes(
        tmp_path / "spread_bars/symbol_folder=A/month=2024-02"
    )

    public_feed.restate(spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS)
    for df in (
        export.store.read(),
        export.read(),
        spark.table("restated_bars").select(*SPREAD_BARS.names),
    ):
        assert collect_sorted_rows(df) == sorted([*EXPECTED, february_bar])
    assert (
        february_mtimes
        and february_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )


def test_one_to_one_join_raises_on_duplicate_key_on_either_side(spark):
    unique_df, duplicated_df = (
        make_df(
            spark, [("A", timestamp_at())] * copies, "symbol string, minute timestamp"
        )
        for copies in (1, 2)
    )
    assert join_bars_ticks(duplicated_df, unique_df).count() == 2
    for bars, summary in ((unique_df, duplicated_df), (duplicated_df, unique_df)):
        with pytest.raises(Exception, match="repeated key"):
            join_bars_ticks(bars, summary, one_to_one=True).count()


def make_terminal_bar(day: int, spread: float) -> tuple:
    return "A", f"2024.01.{day:02d} 00:00:00", 1.0, 3.0, 1.0, 2.0, 9, spread


# The last bar falls exactly on the end of the time range and still joins to the tick 30 seconds later.
TERMINAL_EXPECTED = [
    make_terminal_bar(1, 200.0),
    make_terminal_bar(2, 200.0),
    make_terminal_bar(4, 50.0),
]


@pytest.mark.parametrize(("chunk_days", "chunks_without_b"), [(1, 3), (30, 1)])
def test_terminal_job_returns_same_bars_for_any_chunk_length(
    spark, data, tmp_path, chunk_days, chunks_without_b
):
    result = terminal.run_terminal_job(
        spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS[:2], chunk_days
    )
    assert (
        collect_sorted_rows(result.dataset)
        == collect_sorted_rows(result.table)
        == TERMINAL_EXPECTED
    )
    report_df = spark.read.parquet(f"{tmp_path}/reports/empty_chunks")
    assert (
        collect_sorted_rows(report_df.select("symbol")) == [("B",)] * chunks_without_b
    )


def test_utc_offset_disambiguates_local_time_during_dst_overlap(spark, tmp_path):
    dst_timestamps = [epoch_seconds(minutes, days=300) for minutes in (30, 90)]
    data_dir = write_landing_tables(
        tmp_path / "data",
        terminal_bars=[
            (time, "A", time, 1.0, 3.0, 1.0, 2.0, 9) for time in dst_timestamps
        ],
        terminal_ticks=[(1, "A", dst_timestamps[1], 1.0, 1.5)],
    )
    time_range = TimeRange(timestamp_at(), timestamp_at(days=365))
    result = terminal.run_terminal_job(
        spark, data_dir, str(tmp_path), time_range, INSTRUMENTS, zone="Europe/Berlin"
    )
    assert collect_sorted_rows(
        result.dataset.select("time", "utc_offset_minutes", "spread")
    ) == [("2024.10.27 02:30:00", 60, 50.0), ("2024.10.27 02:30:00", 120, 200.0)]


def test_terminal_job_rejects_zero_chunk_length(spark, data, tmp_path):
    with pytest.raises(ValueError, match="chunk length"):
        terminal.run_terminal_job(
            spark, data, str(tmp_path), TIME_RANGE, INSTRUMENTS, chunk_days=0
        )


def test_backfill_skips_completed_chunks_and_reprocesses_partial_chunk(
    spark, data, tmp_path
):
    assert (
        len(
            terminal.Backfill(spark, str(tmp_path), TIME_RANGE, 1).run(
                data, INSTRUMENTS, max_chunks=1
            )
        )
        == 1
    )
    completed_files = set(Path(tmp_path).rglob("*.parquet"))
    write_table(
        tmp_path / "chunks/chunk=20240102T000000.000000Z/half.parquet",
        "stored_bars",
        TERMINAL_EXPECTED[1:2],
    )

    resumed_backfill = terminal.Backfill(spark, str(tmp_path), TIME_RANGE, 1)
    assert resumed_backfill.run(data, INSTRUMENTS) == TIME_RANGE.chunks(1)[1:]
    assert resumed_backfill.run(data, INSTRUMENTS) == []
    assert collect_sorted_rows(resumed_backfill.read()) == TERMINAL_EXPECTED
    assert completed_files <= set(Path(tmp_path).rglob("*.parquet"))
    with pytest.raises(ValueError, match="other chunks"):
        terminal.Backfill(spark, str(tmp_path), TIME_RANGE, 2).run(data, INSTRUMENTS)
    with pytest.raises(ValueError, match="instruments"):
        resumed_backfill.run(data, [*INSTRUMENTS, ("E", 1)])


@pytest.mark.parametrize(
    "step",
    [
        steps.floor_minute,
        steps.format_time,
        steps.minute_spread,
        steps.dedupe_keep_last,
        steps.join_contracts,
        steps.join_bars_ticks,
        steps.lookup_minute_spread,
        steps.spread_with_fallback,
        steps.volume_with_fallback,
    ],
)
def test_step_does_not_filter_by_time_range(spark, tmp_path, step):
    day_offsets = (-4000, 0, 4000)
    data_dir = write_landing_tables(
        tmp_path,
        instruments=[("A", 1.0)],
        public_bars=[
            (day, "A", epoch_millis(days=day), 1.0, 1.0, 1.0, 1.0, 1)
            for day in day_offsets
        ],
        primary_ticks=[
            (day, "A", epoch_millis(days=day), 1.0, 2.0, 1.0) for day in day_offsets
        ],
        terminal_bars=[
            (day, "A", epoch_seconds(days=day), 1.0, 1.0, 1.0, 1.0, 1)
            for day in day_offsets
        ],
        terminal_ticks=[
            (day, "A", epoch_seconds(days=day), 1.0, 2.0) for day in day_offsets
        ],
    )
    assert step(spark, data_dir).dropna().count() == 3
