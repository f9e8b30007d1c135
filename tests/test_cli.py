from __future__ import annotations

import pytest

from spreadloom.cli import main
from spreadloom.menu import QUERIES
from spreadloom.store.export import read_export
from tests.support import (
    timestamp_at,
    write_landing_tables,
    epoch_millis,
    collect_sorted_rows,
    epoch_seconds,
    write_table,
)

DATE_RANGE_ARGS = ["--start", "2024-01-01", "--end", "2024-01-03"]


@pytest.fixture
def data(tmp_path) -> str:
    write_table(
        tmp_path / "data/terminal_ticks.parquet/first.parquet",
        "terminal_ticks",
        [(1, "A", epoch_seconds(), 1.0, 1.25)],
    )
    return write_landing_tables(
        tmp_path / "data",
        instruments=[("A", 1000.0)],
        public_bars=[
            (minute, "A", epoch_millis(minute), 1.0, 3.0, 1.0, 2.0, 9)
            for minute in range(3)
        ],
        downloads=[
            (
                1,
                "primary",
                "A",
                "1999-01",
                timestamp_at(),
                f"datetime,bid,ask\n{epoch_millis()},1,1.75",
            )
        ],
        terminal_bars=[(1, "A", epoch_seconds(), 1.0, 3.0, 1.0, 2.0, 9)],
    )


def test_list_prints_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize("command", ["load", "restate", "terminal", "backfill"])
def test_command_requires_start_and_end(capsys, command):
    with pytest.raises(SystemExit):
        main([command, "--data", "in", "--output", "out"])
    assert "--start, --end" in capsys.readouterr().err


def test_load_uses_time_range_and_instrument_arguments(spark, data, tmp_path):
    output_args = ["--output", str(tmp_path / "out")]
    range_args = ["--start", "2024-01-01T01:01+01:00", "--end", "2024-01-01 00:01"]
    main(
        ["load", "--data", data, *output_args, *range_args, "--instrument", "A=10"],
        spark,
    )
    for command in (["compact"], ["check", "--strict"], ["export"], ["preview"]):
        main([*command, *output_args], spark)
    assert collect_sorted_rows(read_export(spark, f"{tmp_path}/out/export")) == [
        ("A", "2024.01.01 00:01:00", 1.0, 3.0, 1.0, 2.0, 0, 20.0)
    ]


def test_adopted_store_takes_precedence_over_load_and_is_queryable(
    spark, data, tmp_path
):
    existing_bar = ("A", "2024.01.01 00:00:00", 5.0, 5.0, 5.0, 5.0, 5, 5.0)
    output_args = ["--output", f"{tmp_path}/out"]
    main(
        [
            "adopt",
            "--data",
            write_landing_tables(
                tmp_path / "old", stored_bars=[existing_bar, existing_bar]
            ),
            *output_args,
        ],
        spark,
    )
    main(["load", "--data", data, *output_args, *DATE_RANGE_ARGS], spark)
    main(
        [
            "query",
            "preview_store",
            "--data",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/preview",
        ],
        spark,
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/preview"))
    ] == [5.0, 2000.0, 2000.0]


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["terminal", *DATE_RANGE_ARGS], "250.0"),
        (["terminal", *DATE_RANGE_ARGS, "--zone", "Asia/Kolkata"], "05:30:00"),
        (
            ["backfill", *DATE_RANGE_ARGS, "--chunk-days", "1", "--max-chunks", "1"],
            "250.0",
        ),
        (["restate", *DATE_RANGE_ARGS], "inserted"),
        (["archive"], "1.25"),
        (["ingest", "primary"], "1.75"),
        (["ingest", "primary", "--end", "2000-01-01"], "1.75"),
        (["live", "minute-summary"], "0.25"),
        (["live", "spread-bars"], "2000.0"),
        (["live", "store-load"], "250.0"),
    ],
)
def test_job_prints_its_result(spark, data, tmp_path, capsys, command, shown):
    main([*command, "--data", data, "--output", str(tmp_path / "out")], spark)
    assert shown in capsys.readouterr().out


def test_downloaded_files_can_be_landed_and_loaded(spark, tmp_path):
    # Synthetic vendor files.
    csv_by_feed = {
        "bars": f"DateTime,Open,High,Low,Close\n{epoch_millis()},1,3,1,2",
        "primary": f"datetime,bid,ask\n{epoch_millis()},1,2",
    }
    for feed, text in csv_by_feed.items():
        partition_dir = tmp_path / f"cache/feed={feed}/symbol=A/file_month=2024-01"
        partition_dir.mkdir(parents=True)
        for name in ("first.csv", "again.csv"):
            (partition_dir / name).write_text(text)
    main(
        [
            "land",
            "--cache",
            "--data",
            f"{tmp_path}/cache",
            "--output",
            f"{tmp_path}/market",
        ],
        spark,
    )
    path_args = ["--data", f"{tmp_path}/market", "--output", f"{tmp_path}/market"]
    main(["load", *path_args, *DATE_RANGE_ARGS, "--instrument", "A=10"], spark)
    exported = read_export(spark, f"{tmp_path}/market/export")
    assert collect_sorted_rows(exported) == [
        ("A", "2024.01.01 00:00:00", 1.0, 3.0, 1.0, 2.0, 1, 10.0)
    ]


def test_trained_model_scores_live_feed(spark, data, tmp_path):
    for command in (["train"], ["live", "direction-scores", "--since", "2024-01-01"]):
        main([*command, "--data", data, "--output", f"{tmp_path}/out"], spark)
    assert 0 < spark.read.parquet(f"{tmp_path}/out/predictions").first().prob_up < 0.5


def test_append_keeps_duplicates_and_if_absent_skips_existing_table(
    spark, data, tmp_path
):
    for options in (["--if-absent"], [], ["--if-absent"]):
        main(
            ["append", f"{data}/instruments.parquet", f"{tmp_path}/copy", *options],
            spark,
        )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/copy"))
        == [("A", 1000.0)] * 2
    )


def test_query_writes_output_tables_and_saves_result(spark, data, tmp_path):
    main(
        [
            "query",
            "validate_bars",
            "--data",
            data,
            "--output",
            f"{tmp_path}/out",
            "--save",
            f"{tmp_path}/verdicts",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out/clean_bars").count() == 3
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 3
