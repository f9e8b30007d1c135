"""Parse cached vendor downloads, each a complete CSV file with its own header, into typed rows.

Spark's CSV reader assumes all files share one header. This module instead maps each file's header to
column positions and parses its lines by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    expr,
    lit,
    lower,
    posexplode,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from spreadloom.functions.numbers import parse_number, safe_long
from spreadloom.functions.times import parse_iso_time, period_start
from spreadloom.operators.joins import broadcast_if_small
from spreadloom.schemas import DOWNLOADS
from spreadloom.session import materialize
from spreadloom.sources.columns import with_column_once
from spreadloom.sources.feeds import PRIMARY_TICKS, PUBLIC_BARS, SECONDARY_TICKS, Feed

# Feeds keyed by their name in the download cache.
DOWNLOAD_FEEDS = {
    "bars": PUBLIC_BARS,
    "primary": PRIMARY_TICKS,
    "secondary": SECONDARY_TICKS,
}
FILE_STATES = ("failed", "wrong_columns", "no_data", "usable")
_LINES_PER_CHUNK = 1024


@dataclass(frozen=True)
class Downloads:
    """A table of downloaded ``files``, with an optional separate table of their lines.

    When ``lines`` (``file_id``, zero-based ``index``, ``line``) is set, each file's ``csv_text`` holds only
    the header and the first non-blank data line, which is enough to determine the file's state.
    """

    files: DataFrame
    lines: DataFrame | None = None


def read_download_cache(spark: SparkSession, folder: str) -> Downloads:
    """Read the files cached under ``feed=<feed>/symbol=<symbol>/file_month=<yyyy-MM>/<file>``.

    Files are read line by line, so they can be any size and large ones are split across tasks. Each task numbers the
    lines in its split, and per-split offsets convert those numbers to line indexes within the file. Spark does not
    list zero-byte files, so they are treated as never fetched.
    """
    partition_ddl = "feed string, symbol string, file_month string"
    split_key = ["path", "offset"]
    raw_df = materialize(
        spark.read.schema(f"value string, {partition_ddl}")
        .text(folder)
        .selectExpr(
            "xxhash64(_metadata.file_path) AS path",
            "_metadata.file_block_start AS offset",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    splits = raw_df.groupBy(split_key).agg(
        expr("min(place) AS first_place"),
        expr("count(*) AS n"),
        expr("sum(hash(line)) AS digest"),
    )
    file_window = Window.partitionBy("path")
    first_index = F.sum("n").over(file_window.orderBy("offset")) - col("n")
    splits = materialize(
        splits.withColumns(
            {"first_index": first_index, "digest": F.sum("digest").over(file_window)}
        )
    )

    # The binaryFile reader lists files without opening them, as long as the content column is not selected.
    listing_schema = f"path string, modificationTime timestamp, length long, content binary, {partition_ddl}"
    listing_df = spark.read.load(folder, "binaryFile", listing_schema).selectExpr(
        "feed",
        "symbol",
        "file_month",
        "modificationTime AS fetched_at",
        "xxhash64(_metadata.file_path) AS path",
        "_metadata.file_name AS name",
    )
    files = listing_df.join(splits.select("path", "digest").distinct(), "path", "left")
    files = materialize(
        files.withColumn(
            "file_id", xxhash64("feed", "symbol", "file_month", "name", "digest")
        )
    )

    joined_df = raw_df.join(
        broadcast_if_small(splits.join(files.select("path", "file_id"), "path")),
        split_key,
    )
    lines = joined_df.selectExpr(
        "file_id", "first_index + place - first_place AS index", "line"
    )
    data_starts = lines.groupBy("file_id").agg(
        expr("min(if(index > 0 AND trim(line) != '', index, NULL)) AS first_data")
    )
    preview_lines = lines.join(broadcast_if_small(data_starts), "file_id").where(
        "index = 0 OR index = first_data"
    )
    preview_sql = "array_join(array_sort(collect_list(struct(index, line))).line, '\\n') || '\\n' AS csv_text"
    downloads_df = files.join(
        preview_lines.groupBy("file_id").agg(expr(preview_sql)), "file_id", "left"
    )
    return Downloads(materialize(downloads_df.select(*DOWNLOADS.names)), lines)


def inspect_files(downloads_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` (an array of column names) and ``state`` (one of ``FILE_STATES``).

    Column names are case-insensitive for the public vendor and case-sensitive for all others.
    """
    text, feed = col("csv_text"), col("feed")
    first_line = split(text, r"\r?\n", 2)[0]
    header_line = when(feed.isin("bars", "primary"), lower(first_line)).otherwise(
        first_line
    )
    required_cols = (
        when(feed == "bars", lit(["datetime", *PUBLIC_BARS.prices]))
        .when(feed == "primary", lit(["datetime", *PRIMARY_TICKS.prices]))
        .otherwise(lit(list(SECONDARY_TICKS.prices)))
    )
    state = (
        when(text.isNull() | (text == ""), "failed")
        .when(size(array_except(required_cols, "header")) > 0, "wrong_columns")
        .when(~text.rlike(r"\n *+(?!\r?\n|\z)"), "no_data")
        .otherwise("usable")
    )
    return downloads_df.withColumn(
        "header", split(trim(header_line), " *+, *+")
    ).withColumn("state", state)


def parse_lines(
    files: DataFrame, feed: Feed, all_lines: DataFrame | None = None
) -> DataFrame:
    """Parse each non-blank data line of the usable files from :func:`inspect_files` into a typed row.

    Non-numeric prices become null. Rejected lines have a reason in ``problem`` and their raw text in
    ``line``; both are null for valid lines. ``all_lines`` is :attr:`Downloads.lines`, if available.
    """
    value_cols = [*feed.prices, *filter(None, [feed.volume_column])]
    lines = with_column_once(
        _split_lines(files, value_cols, all_lines), "fields", split("line", ",")
    )
    lines = with_column_once(lines, "time", _parse_time(_get_field("datetime"), feed))
    problem = expr(
        "CASE WHEN size(fields) != layout.width THEN 'field_count' WHEN time IS NULL THEN 'no_time' END"
    )
    fields_df = lines.withColumns(
        {"problem": problem} | {name: _get_field(name) for name in value_cols}
    )

    values = [parse_number(name).alias(name) for name in feed.prices]
    if feed.has_bars:
        values.append(when(col("vol") != "", safe_long("vol")).alias("tick_volume"))
    elif feed.volume_column:
        values.append(parse_number("vol").alias("vol"))
    rejected_text = expr("if(problem IS NULL, NULL, line) AS line")
    return fields_df.select(
        "file_id",
        expr("index + 1L AS line_no"),
        "symbol",
        "time",
        *values,
        rejected_text,
        "problem",
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    return lines.where("problem IS NULL").drop("line", "problem")


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.where("problem IS NOT NULL").select(
        "file_id", "line_no", "symbol", "line", "problem"
    )


def _split_lines(
    files: DataFrame, value_cols: list[str], all_lines: DataFrame | None
) -> DataFrame:
    """Return each data line with its file's ``layout``. Exploded lines are repartitioned in chunks to avoid skew."""
    # Only the fallback vendor's files may omit "datetime"; the timestamp is then the first column.
    layout = struct(
        size("header").alias("width"),
        coalesce(_header_index("datetime"), lit(0)).alias("datetime"),
        *[_header_index(name).alias(name) for name in value_cols],
    )
    usable_df = files.where("state = 'usable'").select(
        "file_id", "symbol", "csv_text", layout.alias("layout")
    )
    is_data_line = "index > 0 AND trim(line) != ''"
    if all_lines is not None:
        return all_lines.where(is_data_line).join(
            broadcast_if_small(usable_df.drop("csv_text")), "file_id"
        )
    lines = usable_df.select(
        "*", posexplode(split("csv_text", r"\r?\n")).alias("index", "line")
    ).drop("csv_text")
    return lines.where(is_data_line).repartition(
        "file_id", expr(f"index div {_LINES_PER_CHUNK}")
    )


def _header_index(name: str) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in the header, or null if absent."""
    return expr(
        f"int(size(header) - nullif(array_position(reverse(header), '{name}'), 0))"
    )


def _get_field(name: str) -> Column:
    return expr(f"trim(get(fields, layout.{name}))")


def _parse_time(text: Column, feed: Feed) -> Column:
    if feed.epoch_unit is None:
        return parse_iso_time(text)
    return when(text.rlike(r"\A\d{1,14}\z"), period_start(text, feed.epoch_unit))
