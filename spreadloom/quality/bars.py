"""Data quality checks for bar feeds: validation, version history, and gap detection and filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from spreadloom.functions.numbers import all_positive
from spreadloom.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_minute,
    period_index,
    shift,
    time_from_epoch,
    utc_date,
)
from spreadloom.operators.blocks import (
    SeriesSpec,
    bar_series,
    minute_series,
    separate_skewed_blocks,
    split_evenly,
)
from spreadloom.operators.dedupe import keep_max_per_key
from spreadloom.operators.joins import union_all
from spreadloom.operators.minutes import group_by_minute
from spreadloom.operators.ordered import with_preceding_max, with_position
from spreadloom.operators.pages import PageSpec
from spreadloom.schemas import MINUTE_GROUP_COLUMNS, MINUTE_KEY, PRICE_COLUMNS
from spreadloom.session import materialize
from spreadloom.store.datasets import quarantine_rows
from spreadloom.store.tables import PartitionLayout, Table


def classify_bars(raw_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to the raw public bars with the first failed check, or 'ok'.

    If several valid bars share a symbol and minute, all but the last to arrive are marked 'superseded'.
    """
    failure_reason = (
        when(isnull("datetime"), "no_time")
        .when(isnull("contract"), "unlisted")
        .when(~coalesce(all_positive(*PRICE_COLUMNS), lit(False)), "bad_price")
        .when(
            expr("open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high"),
            "bad_range",
        )
        .when(expr("vol < 0"), "bad_volume")
        .when(expr(f"datetime % {MINUTE // MILLISECOND} != 0"), "off_minute")
    )
    checked = raw_bars.join(instruments, "symbol", "left").withColumn(
        "verdict", failure_reason
    )
    valid = checked.where("verdict IS NULL")
    # Use an aggregate and a join rather than a window to handle skew from a bar that is resent many times.
    latest_seq = valid.groupBy("symbol", "datetime").agg(expr("max(seq) AS newest"))
    ranked = valid.join(latest_seq, ["symbol", "datetime"]).withColumn(
        "verdict", expr("if(seq < newest, 'superseded', 'ok')")
    )
    return union_all([ranked, checked.where("verdict IS NOT NULL")]).select(
        *raw_bars.columns, "verdict"
    )


def validate_bars(
    raw_bars: DataFrame, instruments: DataFrame, output: str
) -> DataFrame:
    """Upsert valid bars into ``<output>/clean_bars``, and add the rest with their verdict to ``<output>/quarantine``.

    Across all runs, the last valid bar to arrive for each minute is kept and the others are quarantined as
    'superseded'. Only this batch's day partitions are rewritten. The returned verdicts consider this batch only.
    """
    spark = raw_bars.sparkSession
    classified = materialize(classify_bars(raw_bars, instruments))
    valid = classified.where("verdict = 'ok'").drop("verdict")
    day = coalesce(
        utc_date(time_from_epoch("datetime", MILLISECOND)).cast("string"), lit("-")
    )
    clean_table = Table(
        spark,
        f"{output}/clean_bars",
        valid.schema,
        PartitionLayout({"day": day}, ("symbol", "datetime")),
    )
    combined = clean_table.read_near(valid).unionByName(valid)
    latest = keep_max_per_key(combined, ("symbol", "datetime"), ("seq",))
    superseded = combined.subtract(latest).withColumn("verdict", lit("superseded"))
    quarantine_rows(
        classified.where("verdict != 'ok'").unionByName(superseded).distinct(),
        f"{output}/quarantine",
    )
    clean_table.rewrite(latest)
    return classified.select("seq", "symbol", "verdict")


def build_version_history(bars: DataFrame) -> DataFrame:
    """Return every version of each minute's bar, with the ``seq`` that introduced it and the one that replaced it.

    An unchanged resend does not create a version, but reverting to earlier values does. Most minutes have few
    rows and need only a window; minutes skewed by a faulty feed are processed in blocks.
    """
    bar = struct(*PRICE_COLUMNS, col("tick_volume").alias("vol")).alias("bar")
    df = bars.select("symbol", floor_minute("time").alias("minute"), "time", "seq", bar)
    series = minute_series()
    non_skewed, skewed, _ = separate_skewed_blocks(df, series)
    versions = _versions_by_window(non_skewed)
    if skewed is not None:
        versions = union_all(
            [versions, _versions_in_blocks(*split_evenly(skewed, series))]
        )
    return versions.select(*MINUTE_KEY, "version_no", "seq", "bar.*", "replaced_by")


def find_gaps(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Find runs of missing minutes between consecutive bars, and count how many of those minutes have ticks."""
    events = bars.selectExpr("symbol", "time", "true AS is_bar").union(
        ticks.selectExpr("symbol", "time", "false")
    )
    minutes = group_by_minute(events).agg(expr("bool_or(is_bar) AS is_bar"))
    bar_minute = expr("if(is_bar, minute, NULL)")
    # Group by the preceding bar, so each group holds one gap's tick minutes and the bar that ends the gap.
    intervals = (
        with_preceding_max(minutes, bar_series(), last_bar=bar_minute)
        .groupBy("symbol", "last_bar")
        .agg(
            F.max(bar_minute).alias("next_bar"),
            expr("count_if(NOT is_bar) AS tick_minutes"),
        )
    )
    return intervals.select(
        "symbol",
        shift("last_bar", MINUTE).alias("gap_start"),
        shift("next_bar", -MINUTE).alias("gap_end"),
        expr(
            "(unix_seconds(next_bar) - unix_seconds(last_bar)) div 60 - 1 AS missing_minutes"
        ),
        "tick_minutes",
    ).where("missing_minutes > 0")


def fill_gaps(bars: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap_minutes`` between valid bars with flat, ``filled`` bars at the last close."""
    pages = PageSpec("minute_no", after=max_gap_minutes + 1)
    paged = pages.split(bars.withColumn("minute_no", period_index("minute", MINUTE)))
    with_gaps = pages.own(
        paged.withColumn(
            "missing", lead("minute_no").over(pages.window()) - expr("minute_no + 1")
        )
    )
    exploded = with_gaps.selectExpr(
        "*",
        f"explode(sequence(0, if(missing <= {max_gap_minutes}, missing, 0))) AS step",
    )
    return exploded.withColumn(
        "minute", shift("minute", MINUTE, col("step"))
    ).selectExpr(
        *MINUTE_KEY,
        *[f"if(step = 0, {column}, close) AS {column}" for column in PRICE_COLUMNS],
        "if(step = 0, coalesce(tick_volume, 0), 0) AS tick_volume",
        "step > 0 AS filled",
    )


def _versions_by_window(df: DataFrame) -> DataFrame:
    window = Window.partitionBy(MINUTE_GROUP_COLUMNS).orderBy("time", "seq")
    versions = (
        df.withColumn("before", lag("bar").over(window))
        .where("NOT bar <=> before")
        .drop("before")
    )
    return versions.withColumns(
        {
            "version_no": row_number().over(window).cast("long"),
            "replaced_by": lead("seq").over(window),
        }
    )


def _versions_in_blocks(df: DataFrame, series: SeriesSpec) -> DataFrame:
    with_previous = with_preceding_max(df, series, before=struct("time", "seq", "bar"))
    versions = materialize(with_previous.where("NOT bar <=> before.bar").drop("before"))
    numbered = with_position(versions, series).selectExpr(
        "*", "position + 1 AS version_no"
    )
    successors = numbered.selectExpr(
        *MINUTE_GROUP_COLUMNS, "position AS version_no", "seq AS replaced_by"
    )
    return numbered.join(successors, [*MINUTE_GROUP_COLUMNS, "version_no"], "left")
