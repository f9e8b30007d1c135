"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from spreadloom.functions.times import floor_minute
from spreadloom.schemas import MINUTE_GROUP_COLUMNS


def keep_max_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` per key. Nulls sort lowest; the other columns break ties.

    This uses an aggregation rather than a ranking window, so a hot key is reduced on the map side
    and shuffles only one row per task.
    """
    columns = rows.columns
    tiebreak_cols = [name for name in columns if name not in (*key_cols, *order_cols)]
    max_rows = rows.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *tiebreak_cols)).alias("_best")
    )
    return max_rows.selectExpr(
        *[f"`{name}`" if name in key_cols else f"_best.`{name}`" for name in columns]
    )


def latest_per_minute(bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and ``minute``, breaking timestamp ties by latest arrival."""
    return keep_max_per_key(
        bars.withColumn("minute", floor_minute("time")),
        MINUTE_GROUP_COLUMNS,
        ("time", "seq"),
    )
