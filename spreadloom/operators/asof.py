"""As-of join: look up the quote in effect at a given timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lead, struct, when

from spreadloom.functions.times import shift
from spreadloom.operators.blocks import (
    deduplicate_in_blocks,
    join_block_summaries,
    tick_series,
)
from spreadloom.operators.joins import union_all
from spreadloom.session import materialize


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    output_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Add the struct ``output_col`` with the latest event for each row's symbol at or before the row's ``time``.

    Timestamp ties are broken by the highest ``seq``. The struct is null if there is no event, or none
    within ``tolerance``. Both sides are unioned into one series, so each row matches at most one event
    and the events are sorted only once. Both sides are deduplicated.
    """
    payload = struct(
        *[field for field in events.columns if field not in ("symbol", "time", "seq")]
    )
    packed_events = events.select("symbol", "time", "seq", payload.alias("_event"))
    combined = union_all([rows, packed_events]).selectExpr(
        "*", "_event IS NULL AS _asks"
    )
    combined, series = deduplicate_in_blocks(
        combined, tick_series(("time", "_asks", "seq"))
    )

    event = expr("if(_asks, NULL, struct(time, seq, _event.*))")
    block_window = series.within_block()
    latest_event = last(event, ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = series.with_block(combined).withColumns(
        {output_col: latest_event, "_last": lead("_asks").over(block_window).isNull()}
    )
    block_matches = materialize(filled.where("_asks OR _last").drop("_event"))

    # Forward-fill across blocks: a row before its block's first event gets the last event of the preceding blocks.
    preceding_blocks = (
        Window.partitionBy("symbol")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = block_matches.where("_last").select(
        *series.block_key, F.max(output_col).over(preceding_blocks).alias("_carried")
    )
    match = coalesce(output_col, "_carried")
    if tolerance is not None:
        match = when(shift(match["time"], tolerance) >= col("time"), match)
    return join_block_summaries(
        block_matches.where("_asks"), prior_events, series.block_key
    ).select(*rows.columns, match.alias(output_col))
