"""Tests for reading landing zone files. All test data is synthetic, including the corrupt files."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from spreadloom.plans import public_feed
from spreadloom.plans.ingest import archive_ticks, audit_downloads, ingest_downloads
from spreadloom.plans.queries import downloaded_spread_bars
from spreadloom.ranges import TimeRange
from spreadloom.sources import layouts
from spreadloom.sources.downloads import read_download_cache
from spreadloom.sources.feeds import (
    PRIMARY_TICKS,
    PUBLIC_BARS,
    SECONDARY_TICKS,
    TERMINAL_BARS,
)
from spreadloom.sources.landing import LandingZone, instrument_table
from tests.support import (
    NAN,
    timestamp_at,
    make_df,
    write_landing_tables,
    epoch_millis,
    collect_sorted_rows,
    epoch_seconds,
    session_setting,
)


def write_text_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_missing_or_empty_feed_returns_empty_df_with_schema(spark, tmp_path):
    (tmp_path / "primary_ticks.parquet").mkdir()
    write_text_file(tmp_path / "secondary_ticks.csv", "")
    landing = LandingZone(spark, str(tmp_path))
    for feed in (PUBLIC_BARS, PRIMARY_TICKS, SECONDARY_TICKS):
        assert landing.landed(feed).schema == feed.schema
        assert landing.rows(feed).count() == 0


def test_missing_directory_or_corrupt_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingZone(spark, str(tmp_path / "typo"))
    write_text_file(tmp_path / "primary_ticks.parquet", "this is not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        LandingZone(spark, str(tmp_path)).rows(PRIMARY_TICKS).count()


def test_reads_symbol_partitioned_csv_bars_with_mixed_case_headers_and_no_volume(
    spark, tmp_path
):
    write_text_file(
        tmp_path / "public_bars.csv/symbol=007/a.csv",
        f"Close,DateTime,OPEN,high,Low,note\n1.5,{epoch_millis(1)},1, 2 ,n/a,x\n1,junk,1,1,1,x\n",
    )
    bars = LandingZone(spark, str(tmp_path)).rows(PUBLIC_BARS).drop("seq")
    assert collect_sorted_rows(bars) == [
        ("007", timestamp_at(1), 1.0, 2.0, None, 1.5, None)
    ]


def test_csv_volumes_are_truncated_to_integers_and_seq_follows_line_order(
    spark, tmp_path
):
    lines = [f"A,{epoch_seconds()},1,1,1,1,{volume}" for volume in ("3.7", "none", "")]
    write_text_file(
        tmp_path / "terminal_bars.csv",
        "\n".join(["symbol,time,open,high,low,close,tick_volume", *lines]),
    )
    bars = LandingZone(spark, str(tmp_path)).rows(TERMINAL_BARS)
    assert collect_sorted_rows(bars.select("seq", "tick_volume")) == [
        (0, 3),
        (1, 0),
        (2, None),
    ]


def test_primary_feed_missing_required_column_raises(spark, tmp_path):
    write_text_file(tmp_path / "primary_ticks.csv", "symbol,datetime,bid\nA,0,1\n")
    with pytest.raises(ValueError, match="lacks the columns ask"):
        LandingZone(spark, str(tmp_path)).rows(PRIMARY_TICKS)


def test_secondary_feed_time_uses_datetime_column_or_falls_back_to_first_column(spark):
    def parse_timestamps(schema: str, row: tuple) -> list[tuple]:
        return collect_sorted_rows(
            SECONDARY_TICKS.standardize(
                SECONDARY_TICKS.conform(make_df(spark, [row], schema))
            ).select("time")
        )

    assert parse_timestamps(
        "stamp timestamp, bid double, ask double, symbol string",
        (timestamp_at(1), 1.0, 2.0, "A"),
    ) == [(timestamp_at(1),)]
    assert parse_timestamps(
        "bid double, ask double, datetime string, symbol string",
        (1.0, 2.0, str(timestamp_at(2)), "A"),
    ) == [(timestamp_at(2),)]
    assert (
        parse_timestamps(
            "datetime timestamp, Bid double, Ask double, symbol string",
            (timestamp_at(1), 1.0, 2.0, "A"),
        )
        == []
    )


def write_parquet_file(path: Path, **columns: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.mark.parametrize(
    ("columns", "volume_and_spread"),
    [
        ({"bid": [1.0], "ask": [2.0], "datetime": [timestamp_at()]}, (7, 1.0)),
        (
            {
                "bid": [1.0],
                "ask": [2.0],
                "datetime": [timestamp_at().replace(tzinfo=None)],
            },
            (7, 1.0),
        ),
        ({"stamp": [str(timestamp_at())], "ask": [2], "bid": [1]}, (7, 1.0)),
        ({"datetime": [str(timestamp_at())], "Bid": [1.0], "Ask": [2.0]}, (0, 3.0)),
        ({"datetime": [str(timestamp_at())]}, (0, 3.0)),
    ],
)
def test_parquet_secondary_feed_follows_schema_rules(
    spark, tmp_path, columns, volume_and_spread
):
    data_dir = write_landing_tables(
        tmp_path / "data", public_bars=[(1, "A", epoch_millis(), 1.0, 4.0, 1.0, 2.0, 7)]
    )
    write_parquet_file(
        tmp_path / "data/secondary_ticks.parquet", **columns, symbol=["A"]
    )
    bars = public_feed.build_spread_bars(
        spark,
        data_dir,
        str(tmp_path),
        TimeRange(timestamp_at(), timestamp_at(9)),
        [("A", 1)],
    )
    assert collect_sorted_rows(bars.select("tick_volume", "spread")) == [
        volume_and_spread
    ]


@pytest.mark.parametrize("few_files", [16, 1], ids=["one by one", "in tasks"])
def test_each_parquet_file_is_read_with_its_own_schema(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(layouts, "FEW_FILES", few_files)
    primary_dir = tmp_path / "primary_ticks.parquet"
    secondary_dir = tmp_path / "secondary_ticks.parquet"
    write_parquet_file(
        primary_dir / "symbol=007/a.parquet",
        DateTime=[epoch_millis()],
        Bid=[1.0],
        Ask=[2.0],
        Vol=[2.5],
    )
    write_parquet_file(
        primary_dir / "symbol=007/b.parquet",
        datetime=[timestamp_at(1)],
        bid=[1.0],
        ask=[3.0],
        vol=[NAN],
    )
    write_parquet_file(
        primary_dir / "symbol=a %2F[b]/a.parquet",
        ASK=[2.0, 4.0],
        BID=[1.0, 1.0],
        DATETIME=[epoch_millis()] * 2,
    )
    write_parquet_file(
        secondary_dir / "symbol=C/a.parquet",
        stamp=[str(timestamp_at(2))],
        ask=[1.5],
        bid=[1.0],
    )
    write_parquet_file(
        secondary_dir / "symbol=D/a.parquet",
        datetime=[str(timestamp_at())],
        Bid=[1.0],
        Ask=[2.0],
    )

    assert collect_sorted_rows(
        public_feed.summarize_tick_feeds(
            LandingZone(spark, str(tmp_path)), str(tmp_path)
        )
    ) == [
        ("primary", "007", timestamp_at(0), 1.0, 1, 2.5),
        ("primary", "007", timestamp_at(1), 2.0, 1, 0.0),
        ("primary", "a /[b]", timestamp_at(0), 2.0, 2, 2.0),
        ("secondary", "C", timestamp_at(2), 0.5, 1, 1.0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/discarded_symbols").select("symbol")
    ) == [("D",)]


def test_large_cached_file_is_split_across_partitions_and_preserves_line_numbers(
    spark, tmp_path
):
    month_dir = tmp_path / "cache/feed=primary/symbol=A/file_month=2024-01"
    output_dir = str(tmp_path / "out")
    lines = [
        "" if line_no % 7 == 2 else f"{epoch_millis(line_no)},{line_no},1"
        for line_no in range(2, 2000)
    ]
    write_text_file(month_dir / "large.csv", "\r\n".join(["datetime,bid,ask", *lines]))
    write_text_file(month_dir / "blank.csv", "\n")
    write_text_file(month_dir / "header.csv", "datetime,bid,ask\n \n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        cache = read_download_cache(spark, str(tmp_path / "cache"))
    assert cache.lines.select(spark_partition_id()).distinct().count() > 5
    assert collect_sorted_rows(
        audit_downloads(cache.files).select("wrong_columns", "no_data", "usable")
    ) == [(1, 1, 1)]

    ingest_downloads(cache, "primary", output_dir)
    table = ingest_downloads(
        read_download_cache(spark, str(tmp_path / "cache")), "primary", output_dir
    )
    assert collect_sorted_rows(table.read().select("line_no", "bid")) == [
        (line_no, line_no) for line_no in range(2, 2000) if line_no % 7 != 2
    ]


def test_instrument_table_accepts_pairs_and_rejects_duplicate_symbols(spark):
    assert collect_sorted_rows(instrument_table(spark, [("A", 100), ("B", 0.5)])) == [
        ("A", 100.0),
        ("B", 0.5),
    ]
    with pytest.raises(ValueError, match="twice"):
        instrument_table(spark, [("A", 1), ("A", 2)])


def test_ingest_records_rejected_lines_and_files_without_duplicates_on_rerun(
    spark, tmp_path
):
    month_dir = tmp_path / "cache/feed=primary/symbol=A/file_month=2024-01"
    output_dir = str(tmp_path / "out")
    write_text_file(
        month_dir / "first.csv",
        f"DateTime,Bid,Ask\n{epoch_millis(1)},1,2\n\n{epoch_millis(2)},1\nsoon,1,2\n",
    )
    write_text_file(month_dir / "error.csv", "<html>busy</html>")
    ingest_downloads(
        read_download_cache(spark, str(tmp_path / "cache")), "primary", output_dir
    )
    write_text_file(
        month_dir / "second.csv", f"ask,bid,datetime,vol\n4,3,{epoch_millis(3)},5\n"
    )
    table = ingest_downloads(
        read_download_cache(spark, str(tmp_path / "cache")), "primary", output_dir
    )

    assert collect_sorted_rows(table.read().drop("file_id")) == [
        (2, "A", timestamp_at(1), 1.0, 2.0, None),
        (2, "A", timestamp_at(3), 3.0, 4.0, 5.0),
    ]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_lines/primary")
    assert collect_sorted_rows(rejected_df.select("line_no", "problem")) == [
        (4, "field_count"),
        (5, "no_time"),
    ]
    assert {
        row.state
        for row in spark.read.parquet(f"{output_dir}/reports/unusable_files").collect()
    } == {"wrong_columns"}


def test_downloaded_spread_bars_use_latest_usable_file_per_month(spark, tmp_path):
    bars_csv = f"datetime,open,high,low,close\n{epoch_millis()},9,9,9,9\n{epoch_millis()},1,3,1,2\n"
    files = [
        ("bars", "A", bars_csv),
        ("bars", "B", bars_csv),
        ("primary", "A", f"datetime,bid,ask\n{epoch_millis()},1,9\n"),
        ("primary", "A", f"ASK,BID,DATETIME\n1.5,1,{epoch_millis(0, 59)}\n"),
        ("primary", "A", "<html>busy</html>"),
        ("secondary", "B", "stamp,bid,ask\n2024-01-01T05:30:10+05:30,1,1.25\n"),
    ]
    downloads = [
        (-day, feed, symbol, "2024-01", timestamp_at(days=day), text)
        for day, (feed, symbol, text) in enumerate(files)
    ]
    data_dir = write_landing_tables(
        tmp_path, downloads=downloads, instruments=[("A", 100.0), ("B", 100.0)]
    )
    expected_bar = ("2024.01.01 00:00:00", 1.0, 3.0, 1.0, 2.0, 1)
    assert collect_sorted_rows(downloaded_spread_bars(spark, data_dir)) == [
        ("A", *expected_bar, 50.0),
        ("B", *expected_bar, 25.0),
    ]


def test_archive_ticks_is_idempotent_and_supports_reading_single_month(spark, tmp_path):
    data_dir = write_landing_tables(
        tmp_path / "data",
        primary_ticks=[(1, "a/b", epoch_millis(), 1.0, NAN, 3.0)] * 2
        + [
            (2, "a/b", epoch_millis(days=31), 1.0, 2.0, None),
            (3, "B", None, 1.0, 2.0, None),
        ],
        terminal_ticks=[(1, "B", epoch_seconds(), 1.0, 2.0)],
    )
    archive_ticks(spark, data_dir, str(tmp_path / "out"))
    archive = archive_ticks(spark, data_dir, str(tmp_path / "out"))

    assert archive.read().count() == 3
    assert collect_sorted_rows(archive.read_symbol("a/b", month="2024-01")) == [
        ("primary", 1, "a/b", "2024-01", timestamp_at(), 1.0, None, 3.0)
    ]
    malformed_record = '{"seq":3,"symbol":"B","bid":1.0,"ask":2.0}'
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable/ticks")
    ) == [("primary_ticks", "B", malformed_record, 1)]
