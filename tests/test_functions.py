from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spreadloom.functions import numbers, symbols, times
from spreadloom.ranges import TimeRange
from tests.support import timestamp_at, make_df, session_setting

UTC = timezone.utc


def apply_column_function(spark, function, values, data_type="string") -> list:
    return (
        make_df(spark, [(value,) for value in values], f"value {data_type}")
        .select(function("value"))
        .toArrow()[0]
        .to_pylist()
    )


def assert_function_outputs(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with session_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield spark


def test_iso_timestamps_without_offset_default_to_utc(either_mode):
    cases = {
        "2024-01-01 00:00:00": timestamp_at(),
        "2024-01-01T00:00:00.5Z": timestamp_at(0, 0.5),
        "2024-01-01T05:30:00+05:30": timestamp_at(),
        "2023-12-31 23:30:00-00:30": timestamp_at(),
        "2024-01-01 00:00:00.0000019": timestamp_at(0, 0.000001),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    }
    invalid_inputs = [
        None,
        "",
        "2024-01-01",
        "2024-02-30 00:00:00",
        "2024-01-01 00:00:60",
        " 2024-01-01 00:00:00",
        "now",
        "2024-01-01 00:00:00 UTC",
    ]
    assert_function_outputs(
        either_mode, times.parse_iso_time, cases | dict.fromkeys(invalid_inputs)
    )


def test_store_time_format_round_trips_across_dst_and_before_1970(spark):
    timestamps = [
        datetime(2024, month, day, tzinfo=UTC)
        + timedelta(minutes=37 * step, seconds=step)
        for month, day in [(3, 10), (11, 3)]
        for step in range(40)
    ]
    timestamps += [
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        datetime(2024, 12, 30, tzinfo=UTC),
    ]
    formatted = apply_column_function(spark, times.format_time, timestamps, "timestamp")
    assert formatted == [
        timestamp.strftime("%Y.%m.%d %H:%M:%S") for timestamp in timestamps
    ]
    assert (
        apply_column_function(spark, times.parse_store_time, formatted, "string")
        == timestamps
    )


def test_timestamp_truncation_rounds_down_even_before_1970(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC)
    assert_function_outputs(
        spark,
        times.floor_minute,
        {timestamp: timestamp.replace(second=0, microsecond=0), None: None},
        "timestamp",
    )
    assert_function_outputs(
        spark,
        times.utc_date,
        {timestamp: date(1969, 12, 31), timestamp_at(): date(2024, 1, 1)},
        "timestamp",
    )
    assert_function_outputs(
        spark, times.utc_hour, {timestamp: 23, timestamp_at(): 0}, "timestamp"
    )


def test_ambiguous_local_times_at_dst_end_stay_distinct(spark):
    epochs = [1729989000, 1729992600]
    minutes = apply_column_function(
        spark,
        lambda column: times.floor_minute(times.time_from_epoch(column, times.SECOND)),
        epochs,
        "long",
    )
    assert minutes[1] - minutes[0] == times.HOUR
    formatted = apply_column_function(
        spark,
        lambda column: times.format_time(column, "Europe/Lisbon"),
        minutes,
        "timestamp",
    )
    assert formatted == ["2024.10.27 01:30:00"] * 2


def test_out_of_range_epoch_returns_null(either_mode):
    cases = {1704067200000: timestamp_at(), 2**63 - 1: None, -(2**63): None, None: None}
    assert_function_outputs(
        either_mode,
        lambda column: times.time_from_epoch(column, times.MILLISECOND),
        cases,
        "long",
    )


def test_parse_number_accepts_only_finite_decimals(either_mode):
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1 ",
        "1,5",
    ]
    assert_function_outputs(
        either_mode,
        numbers.parse_number,
        {"1.5": 1.5, "-2": -2.0, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
        | dict.fromkeys(invalid_inputs),
    )


def test_safe_long_truncates_toward_zero_and_defaults_to_zero(either_mode):
    cases = {
        "7": 7,
        "3.7": 3,
        "-3.7": -3,
        "1.29e2": 129,
        "0.99999999999999999999": 0,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.5": -(2**63),
    }
    assert_function_outputs(
        either_mode,
        numbers.safe_long,
        cases
        | dict.fromkeys(["x", "", None, str(2**63), "1e30", "1e-999999999", "-.5"], 0),
    )


def test_symbol_folders_are_path_safe_and_unique_ignoring_case(spark):
    names = [
        "EURUSD",
        "eurusd",
        "",
        "a/b",
        "a.b",
        "..",
        "円" * 400,
        "X" * 300,
        "X" * 301,
    ]
    folders = apply_column_function(spark, symbols.symbol_folder, names)
    assert folders[0] == "EURUSD"
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(
        folder.isascii() and 0 < len(folder) < 50 and not set(folder) & set("/.%=")
        for folder in folders
    )


def test_currency_pairs(spark):
    assert_function_outputs(
        spark,
        symbols.is_currency_pair,
        {"AAABBB": True}
        | dict.fromkeys(["AAAAAA", "aaabbb", "AAABBBC", "AAABB1", "AAABBB\n"], False),
    )


def test_time_range_expands_to_whole_minutes_and_months():
    time_range = TimeRange("2024-01-15 10:00:30", "2024-12-31T01:00:00+01:00")
    assert time_range.whole_minutes() == TimeRange(
        "2024-01-15 10:00:00", "2024-12-31 00:00:59.999999"
    )
    assert time_range.whole_months() == TimeRange(
        "2024-01-01", "2024-12-31 23:59:59.999999"
    )
    assert TimeRange(timestamp_at(0, 0.5), timestamp_at(0, 2.5)).epoch_bounds(
        times.SECOND
    ) == (1704067201, 1704067202)


@given(minutes=st.integers(1, 10**6), days=st.integers(1, 90))
def test_chunks_cover_range_without_gaps_or_overlap(minutes, days):
    time_range = TimeRange(timestamp_at(), timestamp_at(minutes))
    chunks = time_range.chunks(days)
    assert (chunks[0].start, chunks[-1].end) == (time_range.start, time_range.end)
    assert all(
        earlier.end + times.MICROSECOND == later.start
        for earlier, later in zip(chunks, chunks[1:])
    )
    assert all(
        timedelta(0) < chunk.end - chunk.start <= timedelta(days=days)
        for chunk in chunks
    )


def test_empty_range_has_no_chunks_and_zero_chunk_length_raises():
    assert (
        TimeRange(timestamp_at(), timestamp_at()).chunks(30)
        == TimeRange(timestamp_at(days=99), timestamp_at()).chunks(30)
        == []
    )
    with pytest.raises(ValueError, match="chunk length"):
        TimeRange(timestamp_at(), timestamp_at(1)).chunks(0)
