"""Ingest cached downloads into typed tables, and consolidate the three tick feeds into one archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from spreadloom.functions.times import utc_month
from spreadloom.operators.blocks import SeriesSpec
from spreadloom.operators.joins import broadcast_if_small, union_all
from spreadloom.operators.ordered import with_position
from spreadloom.ranges import TimeRange
from spreadloom.session import materialize, run_concurrently
from spreadloom.sources.downloads import (
    DOWNLOAD_FEEDS,
    FILE_STATES,
    Downloads,
    valid_lines,
    inspect_files,
    parse_lines,
    rejected_lines,
)
from spreadloom.sources.feeds import TICK_FEEDS, Feed
from spreadloom.sources.landing import LandingZone
from spreadloom.store.datasets import quarantine_rows, write_report
from spreadloom.store.tables import Table, by_symbol, by_symbol_and_month


def ingest_downloads(
    downloads: Downloads, feed_name: str, output_dir: str, span: TimeRange | None = None
) -> Table:
    """Ingest one feed's files into ``<output_dir>/<feed>``, for the months that overlap ``span``.

    Invalid lines and files never fail the job. Lines are quarantined in ``<output_dir>/rejected_lines/<feed>`` and
    files are reported in ``<output_dir>/reports/unusable_files``. Previously ingested lines are skipped.
    """
    spark = downloads.files.sparkSession
    feed = DOWNLOAD_FEEDS[feed_name]
    feed_files = downloads.files.where(col("feed") == feed_name)
    files = inspect_files(
        feed_files.where(col("file_month").between(*span.month_bounds()))
        if span
        else feed_files
    )
    lines = materialize(parse_lines(files, feed, downloads.lines))
    valid_df = valid_lines(lines)
    layout = by_symbol_and_month() if feed_name == "primary" else by_symbol("time")
    table = Table(spark, f"{output_dir}/{feed_name}", valid_df.schema, layout)
    unusable_files = files.where("state != 'usable'").select(
        "file_id", "feed", "symbol", "file_month", "state"
    )

    run_concurrently(
        spark,
        lambda: table.insert_new(valid_df, ("file_id", "line_no"), along="time"),
        lambda: quarantine_rows(
            rejected_lines(lines), f"{output_dir}/rejected_lines/{feed_name}"
        ),
        lambda: write_report(unusable_files, f"{output_dir}/reports/unusable_files"),
    )
    return table


def audit_downloads(files: DataFrame) -> DataFrame:
    """Report download counts by state, the latest usable file and a refetch flag per feed, symbol and month."""
    latest_file = "max(if(state = 'usable', struct(fetched_at, file_id), NULL)).file_id AS latest_usable_file"
    counts = [f"count_if(state = '{state}') AS {state}" for state in FILE_STATES]
    monthly_df = (
        inspect_files(files)
        .groupBy("feed", "symbol", "file_month")
        .agg(*map(expr, [*counts, latest_file]))
    )
    return monthly_df.selectExpr("*", "latest_usable_file IS NULL AS refetch")


def land_downloads(downloads: Downloads, folder: str) -> None:
    """Write the three public feeds to a new landing folder, using each month's latest usable download.

    Using one file per month avoids double-counting ticks when a file was fetched twice. ``seq`` is
    ordered by month, and by line number within each file.
    """
    latest_files = (
        audit_downloads(downloads.files)
        .where("NOT refetch")
        .selectExpr("feed", "file_month", "latest_usable_file AS file_id")
    )
    by_month = SeriesSpec(
        ("feed",), ("file_id",), expr("try_cast(replace(file_month, '-') AS int)")
    )
    file_positions = broadcast_if_small(
        with_position(latest_files, by_month).select("file_id", "position")
    )

    def land_feed(feed_name: str, feed: Feed) -> None:
        files = downloads.files.where(col("feed") == feed_name).join(
            file_positions, "file_id", "left_semi"
        )
        lines = valid_lines(
            parse_lines(inspect_files(files), feed, downloads.lines)
        ).join(file_positions, "file_id")
        sequenced_df = lines.selectExpr("*", "shiftleft(position, 32) + line_no AS seq")
        feed.as_landed(sequenced_df).write.parquet(f"{folder}/{feed.name}.parquet")

    run_concurrently(
        downloads.files.sparkSession,
        *[partial(land_feed, *item) for item in DOWNLOAD_FEEDS.items()],
    )


def read_unified_ticks(landing: LandingZone) -> DataFrame:
    """Return the deduplicated ticks of all feeds, tagged by ``feed``, excluding those with unparseable timestamps."""
    feed_dfs = [
        landing.rows(feed).withColumn("feed", lit(name))
        for name, feed in TICK_FEEDS.items()
    ]
    ticks = union_all(feed_dfs).distinct()
    return ticks.select(
        "feed",
        "seq",
        "symbol",
        utc_month("time").alias("tick_month"),
        "time",
        "bid",
        "ask",
        "vol",
    )


def archive_ticks(spark: SparkSession, data_dir: str, output_dir: str) -> Table:
    """Insert landed ticks into ``<output_dir>/tick_archive``, skipping those already archived.

    ``read_symbol(symbol, month="2024-01")`` on the result reads only that partition. Ticks with unparseable
    timestamps are quarantined in ``<output_dir>/unreadable/ticks``.
    """
    landing = LandingZone(spark, data_dir)
    ticks = read_unified_ticks(landing)
    archive = Table(
        spark, f"{output_dir}/tick_archive", ticks.schema, by_symbol_and_month()
    )
    run_concurrently(
        spark,
        lambda: archive.insert_new(
            ticks, ("feed", "seq", "symbol", "time"), along="time"
        ),
        lambda: quarantine_rows(
            landing.unreadable(*TICK_FEEDS.values()), f"{output_dir}/unreadable/ticks"
        ),
    )
    return archive
