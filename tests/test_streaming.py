"""Tests for streaming jobs, restarted after each batch as if they had failed between the write and the commit."""

from __future__ import annotations

import math
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from spreadloom.learning.direction import train_shape_model
from spreadloom.sources.feeds import TERMINAL_BARS, TERMINAL_TICKS
from spreadloom.sources.landing import LandingZone
from spreadloom.store import revisions, tables
from spreadloom.store.spread_store import SpreadStore
from spreadloom.streaming.arrivals import read_feed_stream, replay, read_landing_stream
from spreadloom.streaming.bars import (
    HourlyBars,
    LiveAverages,
    LiveSpreadBars,
    StoreLoad,
)
from spreadloom.streaming.jobs import StreamingJob
from spreadloom.streaming.scoring import DirectionScoring
from spreadloom.streaming.ticks import (
    MinuteSummary,
    QuoteBoard,
    QuoteSessions,
    SpreadAlerts,
    TickArchive,
)
from tests.support import (
    INF,
    NAN,
    disable_partition_coalescing,
    assert_same_rows,
    timestamp_at,
    get_parquet_mtimes,
    make_df,
    epoch_millis,
    collect_sorted_rows,
    epoch_seconds,
    write_table,
)


def deliver_with_replay(job: StreamingJob, *rows_per_feed: list[tuple]) -> list[tuple]:
    """Delete the last checkpoint commit to force a replay, write one file per feed and return the job's output."""
    output_dir = Path(job.output)
    commit_files = sorted((output_dir / "progress/commits").glob("[0-9]*"))
    if commit_files:
        commit_files[-1].unlink()
        commit_files[-1].with_name(f".{commit_files[-1].name}.crc").unlink()
    for feed, rows in zip(job.feeds, rows_per_feed, strict=True):
        source_dir = output_dir / feed.name
        write_table(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", feed.name, rows
        )
    return collect_sorted_rows(
        job.catch_up(
            *[
                read_feed_stream(job.spark, feed, str(output_dir / feed.name))
                for feed in job.feeds
            ]
        )
    )


def count_rows_read_per_batch(
    job: StreamingJob, *batches: list[list[tuple]]
) -> list[int]:
    """Run each batch (one file per feed) and return its input row count. Spark recounts the rows on every scan."""
    output_dir, counts = Path(job.output), []
    for batch_index, rows_per_feed in enumerate(batches):
        for feed, rows in zip(job.feeds, rows_per_feed, strict=True):
            write_table(
                output_dir / feed.name / f"{batch_index}.parquet", feed.name, rows
            )
        writer = job.writer(
            *[
                read_feed_stream(job.spark, feed, str(output_dir / feed.name))
                for feed in job.feeds
            ]
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(output_dir / "progress")
        )
        query.awaitTermination()
        counts.append(sum(progress.numInputRows for progress in query.recentProgress))
    return counts


def make_tick(seq: int, seconds: float, ask: float = 1.001) -> tuple:
    return seq, "A", epoch_millis(0, seconds), 1.0, ask, None


def make_flat_bar(seq: int, time: int, price: float, volume: int | None = 1) -> tuple:
    return seq, "A", time, price, price, price, price, volume


@pytest.fixture
def instruments(spark):
    return make_df(spark, [("A", 100.0)], "symbol string, contract double")


def test_replay_emits_each_row_once_in_arrival_order(spark, awkward_dir, tmp_path):
    landing = LandingZone(spark, awkward_dir)
    batches = []
    stream_df = replay(
        landing, TERMINAL_BARS, str(tmp_path / "inbox"), batches=5
    ).select("seq")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert len(batches) == 5
    assert sum(batches, []) == collect_sorted_rows(
        landing.landed(TERMINAL_BARS).select("seq")
    )


@pytest.mark.parametrize("fold_every", [revisions.FOLD_EVERY, 1])
def test_minute_summary_counts_late_ticks_once_after_failed_write(
    spark, tmp_path, monkeypatch, fold_every
):
    monkeypatch.setattr(revisions, "FOLD_EVERY", fold_every)
    job = MinuteSummary(spark, str(tmp_path))
    assert deliver_with_replay(job, [(1, "A", epoch_seconds(), 1.0, NAN)]) == [
        ("A", timestamp_at(), 1.0, None, None, 1)
    ]
    original_append = tables.Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(tables.Table, "append", append_then_fail)
        deliver_with_replay(
            job,
            [
                (2, "A", epoch_seconds(0, 59), 2.0, 2.0),
                (3, "A", epoch_seconds(days=9), 1.0, 1.0),
            ],
        )
    assert deliver_with_replay(job, []) == [
        ("A", timestamp_at(), 1.5, 2.0, 0.5, 2),
        ("A", timestamp_at(days=9), 1.0, 1.0, 0.0, 1),
    ]


def test_compaction_removes_superseded_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(revisions, "FOLD_EVERY", 4)
    job = MinuteSummary(spark, str(tmp_path))
    for seq in range(4):
        assert deliver_with_replay(job, [(seq, "A", epoch_seconds(), 1.0, 2.0)]) == [
            ("A", timestamp_at(), 1.0, 2.0, 1.0, seq + 1)
        ]
    assert (
        job.table.log.read().count() == 2
        and len(get_parquet_mtimes(job.table.log.path)) == 1
    )


@pytest.mark.parametrize(
    ("kind", "rows_written"),
    [(MinuteSummary, 1), (LiveSpreadBars, 1), (HourlyBars, 2), (SpreadAlerts, 11)],
)
def test_single_row_update_to_full_day_writes_only_changed_rows(
    spark, tmp_path, instruments, kind, rows_written
):
    def make_feed_rows(seq: int) -> list[tuple]:
        minute = seq % 1440
        row_by_feed = {
            "terminal_ticks": (seq, "A", epoch_seconds(minute), 1.0, 2.0),
            "primary_ticks": make_tick(seq, 60 * minute),
            "public_bars": make_flat_bar(seq, epoch_millis(minute), 1.0),
        }
        return [row_by_feed[feed.name] for feed in kind.feeds]

    job = (
        kind(spark, str(tmp_path), instruments)
        if kind is LiveSpreadBars
        else kind(spark, str(tmp_path))
    )
    deliver_with_replay(job, *zip(*map(make_feed_rows, range(1440))))
    mtimes_before = get_parquet_mtimes(tmp_path)
    deliver_with_replay(job, *zip(make_feed_rows(2000)))
    new_files = [
        file
        for file in get_parquet_mtimes(tmp_path).keys() - mtimes_before.keys()
        if file.name.startswith("part-")
    ]
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == rows_written
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_running_job_discovers_feed_created_after_start(spark, tmp_path):
    job = MinuteSummary(spark, str(tmp_path / "out"))
    query = job.start(
        read_landing_stream(LandingZone(spark, str(tmp_path)), *job.feeds),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "upload/first.parquet",
            "terminal_ticks",
            [(1, "A", epoch_seconds(), 1.0, 1.5)],
        )
        (tmp_path / "upload").rename(tmp_path / "terminal_ticks.parquet")
        # Wait twice: the first call can return after a directory listing that started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [("A", timestamp_at(), 1.0, 1.5, 0.5, 1)]


def test_spread_bar_is_published_immediately_and_updated_by_late_data(
    spark, tmp_path, instruments
):
    job = LiveSpreadBars(spark, str(tmp_path), instruments)
    initial_rows = deliver_with_replay(
        job,
        [(1, "A", epoch_millis(), 1.0, 3.0, 1.0, 2.0, None)],
        [make_tick(1, 60, 1.25)],
    )
    assert initial_rows == [("A", "2024.01.01 00:00:00", 1.0, 3.0, 1.0, 2.0, 0, 200.0)]
    updated_rows = deliver_with_replay(
        job,
        [
            make_flat_bar(2, epoch_millis(0, 30), 2.0, None),
            make_flat_bar(3, epoch_millis(1), 1.0, None),
        ],
        [make_tick(2, 5, 1.5)] * 2,
    )
    assert updated_rows == [
        ("A", "2024.01.01 00:00:30", 2.0, 2.0, 2.0, 2.0, 2, 50.0),
        ("A", "2024.01.01 00:01:00", 1.0, 1.0, 1.0, 1.0, 1, 25.0),
    ]


def test_live_spread_bars_read_each_bar_and_tick_once(spark, tmp_path, instruments):
    batches = [
        [
            [make_flat_bar(seq, epoch_millis(), 1.0)],
            [make_tick(seq, 0), make_tick(seq + 1, 1)],
        ]
        for seq in (1, 3)
    ]
    assert count_rows_read_per_batch(
        LiveSpreadBars(spark, str(tmp_path), instruments), *batches
    ) == [3, 3]


def test_edge_case_bars_pass_through_and_are_not_counted_as_ticks(
    spark, tmp_path, instruments
):
    job = LiveSpreadBars(spark, str(tmp_path), instruments)
    assert deliver_with_replay(job, [], []) == []
    # These malformed rows are synthetic.
    bars = [
        make_flat_bar(1, epoch_millis(), price, None) for price in (1.0, 2.0, 2.0)
    ] + [make_flat_bar(None, epoch_millis(), 9.0)]
    bars += [
        make_flat_bar(2, epoch_millis(1), NAN, None),
        make_flat_bar(3, epoch_millis(2), -0.0),
        make_flat_bar(4, epoch_millis(3), INF),
    ]
    bars += [
        make_flat_bar(5, epoch_millis(4), 0.1 + 0.2),
        make_flat_bar(6, None, 1.0),
        (7, None, epoch_millis(), 1.0, 1.0, 1.0, 1.0, 1),
    ]
    ticks = [make_tick(1, 0, 1.5)] * 2 + [
        (2, "A", epoch_millis(), None, NAN, None),
        (3, None, epoch_millis(), 1.0, 9.0, None),
    ]
    published_rows = deliver_with_replay(
        job, bars, [*ticks, (4, "A", None, 1.0, 9.0, None), make_tick(5, 600)]
    )
    assert published_rows == [
        ("A", "2024.01.01 00:00:00", *[2.0] * 4, 3, 50.0),
        ("A", "2024.01.01 00:01:00", *[None] * 4, 0, None),
        ("A", "2024.01.01 00:02:00", *[-0.0] * 4, 1, 0.0),
        ("A", "2024.01.01 00:03:00", *[INF] * 4, 1, None),
        ("A", "2024.01.01 00:04:00", *[0.1 + 0.2] * 4, 1, 0.0),
    ]
    assert math.copysign(1, published_rows[2][2]) == -1
    assert job.table.read().where("tick_count IS NULL").count() == 4
    assert deliver_with_replay(job, [], []) == published_rows


def test_store_load_keeps_first_bar_per_key_and_reports_each_batch(
    spark, tmp_path, instruments
):
    def read_ticks(time_range):
        return LandingZone(spark, str(tmp_path)).rows(TERMINAL_TICKS, time_range)

    job = StoreLoad(
        spark,
        str(tmp_path),
        SpreadStore(spark, str(tmp_path / "store")),
        read_ticks,
        instruments,
    )
    # Write the tick only after the job has been created.
    write_table(
        tmp_path / "terminal_ticks.parquet",
        "terminal_ticks",
        [(1, "A", epoch_seconds(0, 59), 1.0, 1.5)],
    )
    deliver_with_replay(
        job,
        [
            make_flat_bar(2, epoch_seconds(), 2.0),
            make_flat_bar(1, epoch_seconds(), 1.0),
        ],
    )
    assert deliver_with_replay(job, [make_flat_bar(3, epoch_seconds(), 3.0)]) == [
        ("A", "2024.01.01 00:00:00", 1.0, 1.0, 1.0, 1.0, 1, 50.0)
    ]
    report_df = spark.read.parquet(f"{tmp_path}/reports/new_rows")
    assert collect_sorted_rows(report_df.select("batch_id", "new_rows")) == [
        (0, 1),
        (1, 0),
    ]


def test_corrections_lower_hourly_high_and_delete_empty_hour(spark, tmp_path):
    job = HourlyBars(spark, str(tmp_path))
    bars = [
        make_flat_bar(1, epoch_millis(), 9.0),
        make_flat_bar(2, epoch_millis(1), 2.0),
        make_flat_bar(3, epoch_millis(days=1), 1.0),
    ]
    assert len(deliver_with_replay(job, bars)) == 2
    corrections = [
        make_flat_bar(4, epoch_millis(), 1.0),
        make_flat_bar(5, epoch_millis(days=1), NAN),
    ]
    assert deliver_with_replay(job, corrections) == [
        ("A", timestamp_at(), 1.0, 2.0, 1.0, 2.0, 2, 2)
    ]


def test_tick_archive_deduplicates_resent_ticks(spark, tmp_path):
    job = TickArchive(spark, str(tmp_path))
    deliver_with_replay(job, [make_tick(1, 0, NAN), (2, "A", None, 1.0, 2.0, None)])
    assert deliver_with_replay(job, [make_tick(3, 0, None), make_tick(4, 0, 2.0)]) == [
        ("A", timestamp_at(), 1.0, None, None),
        ("A", timestamp_at(), 1.0, 2.0, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/unreadable").count() == 1


def test_quote_board_ignores_late_quotes_and_drops_stale_feeds(spark, tmp_path):
    job = QuoteBoard(spark, str(tmp_path))
    initial_rows = deliver_with_replay(
        job, [make_tick(1, 60, 3.0)], [(1, "A", "2024-01-01 00:00:00", 1.0, 2.0)], []
    )
    assert initial_rows == [("A", timestamp_at(1), 2, 1.0, 2.0, "primary", "secondary")]
    updated_rows = deliver_with_replay(
        job, [make_tick(2, 59, 1.0)], [], [(1, "A", epoch_seconds(1, 1), 4.0, 5.0)]
    )
    assert updated_rows == [
        ("A", timestamp_at(1, 1), 2, 4.0, 3.0, "terminal", "primary")
    ]


def test_spread_alerts_ignore_duplicates_and_are_retracted_by_later_quotes(
    spark, tmp_path
):
    job = SpreadAlerts(spark, str(tmp_path))
    wide_spread_ticks = [make_tick(seq, seq) for seq in range(5)]
    assert [row[1:3] for row in deliver_with_replay(job, wide_spread_ticks)] == [
        (timestamp_at(minute), 5) for minute in range(-4, 1)
    ]
    assert (
        deliver_with_replay(
            job,
            wide_spread_ticks * 2 + [make_tick(seq, seq, 1.0) for seq in range(5, 11)],
        )
        == []
    )
    assert job.alerts.read().where("withdrawn").count() == 5


def test_spread_alerts_read_each_quote_once(spark, tmp_path):
    batches = [
        [[make_tick(seq, seq) for seq in range(start_seq, start_seq + 5)]]
        for start_seq in (0, 3)
    ]
    job = SpreadAlerts(spark, str(tmp_path))
    assert count_rows_read_per_batch(job, *batches) == [5, 5]
    assert collect_sorted_rows(job.read().select("quotes")) == [(8,)] * 5


def test_alert_windows_span_dst_transition_and_count_only_valid_quotes(spark, tmp_path):
    job = SpreadAlerts(spark, str(tmp_path), minutes=3, fewest_quotes=1)
    assert deliver_with_replay(job, []) == []
    # DST in the session time zone ends at minute 270 of this day. The malformed rows are synthetic.
    event_time = epoch_millis(271, 30, days=307)
    quotes = [(seq, "A", event_time, 1.0, 1.5, None) for seq in (1, 1, None)] + [
        (2, None, event_time, 1.0, 2.0, None)
    ]
    invalid_quotes = [
        (3, "A", None, 1.0, 2.0, None),
        (4, "A", event_time, None, 2.0, None),
        (5, "A", event_time, 1.0, NAN, None),
    ]
    window_starts = [timestamp_at(minute, days=307) for minute in (269, 270, 271)]
    expected = [(None, start, 1, 1e4, 1e4) for start in window_starts] + [
        ("A", start, 2, 5e3, 5e3) for start in window_starts
    ]
    assert deliver_with_replay(job, quotes + invalid_quotes) == expected
    assert deliver_with_replay(job, quotes[:1]) == expected


def test_late_tick_merges_two_sessions(spark, tmp_path):
    job = QuoteSessions(spark, str(tmp_path))
    assert (
        len(
            deliver_with_replay(
                job, [make_tick(1, -120), make_tick(2, 120), make_tick(3, 240.001)]
            )
        )
        == 3
    )
    assert deliver_with_replay(job, [make_tick(4, 0), make_tick(1, -120)]) == [
        ("A", timestamp_at(-2), timestamp_at(2), 3),
        ("A", timestamp_at(4, 0.001), timestamp_at(4, 0.001), 1),
    ]


def test_moving_averages_resume_after_restart_and_skip_late_bars(spark, tmp_path):
    job = LiveAverages(spark, str(tmp_path), periods=[3])
    deliver_with_replay(
        job,
        [
            make_flat_bar(3, epoch_seconds(2), 4.0),
            make_flat_bar(1, epoch_seconds(1), 2.0),
            make_flat_bar(2, epoch_seconds(9), NAN),
        ],
    )
    result = deliver_with_replay(
        job,
        [
            make_flat_bar(4, epoch_seconds(2), 9.0),
            make_flat_bar(5, epoch_seconds(0), 9.0),
            make_flat_bar(6, epoch_seconds(3), 5.0),
        ],
    )
    assert result == [
        ("A", timestamp_at(1), 1, 2.0, 2.0),
        ("A", timestamp_at(2), 3, 4.0, 3.0),
        ("A", timestamp_at(3), 6, 5.0, 4.0),
    ]


def test_moving_averages_distribute_single_symbol_batch_across_tasks(spark, tmp_path):
    job = LiveAverages(spark, str(tmp_path), periods=[12])
    closes = [1.0 + seq % 97 for seq in range(40_000)]
    with disable_partition_coalescing(spark):
        result = deliver_with_replay(
            job,
            [
                make_flat_bar(seq, epoch_seconds(seq), close)
                for seq, close in enumerate(closes)
            ],
        )
    assert [row[-1] for row in result] == pytest.approx(
        pd.Series(closes).ewm(span=12, adjust=False).mean().to_list()
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in get_parquet_mtimes(job.averages.path)
        )
        < 20_000
    )


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, awkward_dir, tmp_path
):
    train_shape_model(
        LandingZone(spark, awkward_dir).bars(),
        str(tmp_path / "model"),
        timestamp_at(days=300),
    )
    job = DirectionScoring(
        spark, str(tmp_path), str(tmp_path / "model"), since=timestamp_at(1)
    )
    rising_bar = ("A", epoch_seconds(1), 1.0, 2.0, 1.0, 2.0, 1)
    deliver_with_replay(
        job,
        [
            make_flat_bar(1, epoch_seconds(0), 1.0),
            (2, *rising_bar),
            make_flat_bar(3, epoch_seconds(2), NAN),
        ],
    )
    scores = deliver_with_replay(
        job, [(4, *rising_bar), (5, "A", epoch_seconds(2), 5.0, 1.0, 2.0, 1e300, 1)]
    )

    assert [row[0] for row in scores] == [2, 4, 5]
    assert scores[0][-1] == scores[1][-1] and all(0 < row[-1] < 1 for row in scores)
    assert_same_rows(
        job.score(spark.read.parquet(str(tmp_path / "terminal_bars"))), scores
    )
