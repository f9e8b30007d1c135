"""Split time ranges into the chunks in which a terminal serves historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, unix_micros, when

from spreadloom.functions.numbers import floor_div
from spreadloom.functions.times import DAY, MICROSECOND, shift
from spreadloom.ranges import TimeRange


def time_chunks(
    ranges: DataFrame, start_col: str, end_col: str, chunk_days: Column
) -> DataFrame:
    """Explode each range into one row per chunk, with a 1-based ``chunk_no``, ``chunk_start`` and ``chunk_end``.

    Chunks span ``chunk_days`` times 24 hours and the last is clipped to the range. An empty or reversed range,
    or a non-positive chunk length, produces no chunks.
    """
    duration_micros = unix_micros(end_col) - unix_micros(start_col)
    n_chunks = (
        floor_div(
            duration_micros - 1, chunk_days.cast("decimal(10,0)") * (DAY // MICROSECOND)
        )
        + 1
    )
    chunks = ranges.where((duration_micros > 0) & (chunk_days > 0)).withColumn(
        "chunk_no", explode(sequence(lit(1), n_chunks))
    )
    chunk_no = col("chunk_no")
    return chunks.withColumns(
        {
            "chunk_start": shift(start_col, DAY, (chunk_no - 1) * chunk_days),
            "chunk_end": when(
                chunk_no < n_chunks, shift(start_col, DAY, chunk_no * chunk_days)
            ).otherwise(col(end_col)),
        }
    )


def get_chunk_start(time_col: str, time_range: TimeRange, chunk_days: int) -> Column:
    """Return the start of the ``time_range`` chunk containing ``time_col``. The last chunk includes the range's end."""
    last_index = max(len(time_range.chunks(chunk_days)) - 1, 0)
    elapsed = unix_micros(time_col) - time_range.epoch_bounds(MICROSECOND)[0]
    return shift(
        lit(time_range.start),
        chunk_days * DAY,
        least(floor_div(elapsed, chunk_days * DAY // MICROSECOND), lit(last_index)),
    )
