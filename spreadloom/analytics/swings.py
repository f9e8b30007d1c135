"""Swing points: the alternating peaks and troughs of a price, ignoring small reversals.

Classifying a bar depends on the current swing, which can be arbitrarily old. To parallelise the scan, the
series is split into blocks. Each block is first summarised by the few bars that determine its end state. A
sequential scan of the summaries gives each block's start state, and all blocks are then scanned in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spreadloom.functions.times import MINUTE, WEEK, period_index, period_start
from spreadloom.operators.blocks import bar_series, join_block_summaries
from spreadloom.operators.ordered import with_position
from spreadloom.session import materialize

_BLOCK_KEY_SCHEMA = "symbol string, block long"
_SUMMARY_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, first_minute long, first_close double, rising boolean, minutes array<long>, closes array<double>"
_START_STATE_SCHEMA = (
    f"{_BLOCK_KEY_SCHEMA}, rising boolean, extreme_minute long, extreme double"
)
_SWING_POINT_SCHEMA = (
    "symbol string, kind string, minute long, close double, confirmed_minute long"
)


class SwingState(NamedTuple):
    """The direction of the current swing, and the minute index and close of its running extreme."""

    rising: bool
    minute: int
    close: float


@dataclass(frozen=True)
class Zigzag:
    """Zigzag indicator: a close at ``fall`` times a high confirms a peak, and one at ``rise`` times a low a trough."""

    fall: float
    rise: float

    def walk(
        self, state: SwingState, minutes: np.ndarray, closes: np.ndarray
    ) -> tuple[SwingState, list[tuple]]:
        """Scan the bars from ``state`` and return the end state and the confirmed swing points."""
        rising, extreme_minute, extreme = state
        confirmed = []
        for minute, close in zip(minutes.tolist(), closes.tolist()):
            is_reversal = (
                close <= self.fall * extreme if rising else close >= self.rise * extreme
            )
            if is_reversal:
                confirmed.append(
                    ("peak" if rising else "trough", extreme_minute, extreme, minute)
                )
                rising = not rising
            if is_reversal or (close > extreme if rising else close < extreme):
                extreme_minute, extreme = minute, close
        return SwingState(rising, extreme_minute, extreme), confirmed

    def digest(
        self, minutes: np.ndarray, closes: np.ndarray
    ) -> tuple[bool | None, np.ndarray, np.ndarray]:
        """Summarise a block as its final direction and extreme, or as None and the bars that determine them.

        After a rally whose full retracement would be a reversal, the swing is rising regardless of the start
        state, so the end state is known. Otherwise, only new lows and their rebound highs can affect the end
        state, and only for the last low, the highest rebound and rebounds that reach the reversal threshold.
        """
        running_lows = np.minimum.accumulate(closes)
        rally_indices = np.flatnonzero(running_lows <= self.fall * closes)
        if len(rally_indices):
            start = rally_indices[0]
            end_state, _ = self.walk(
                SwingState(True, minutes[start], closes[start]),
                minutes[start:],
                closes[start:],
            )
            return (
                end_state.rising,
                np.array([end_state.minute]),
                np.array([end_state.close]),
            )

        low_indices = np.flatnonzero(np.diff(running_lows, prepend=np.inf) < 0)
        high_indices = low_indices + [
            segment.argmax() for segment in np.split(closes, low_indices[1:])
        ]
        keep_mask = closes[high_indices] >= self.rise * closes[low_indices]
        keep_mask[[closes[high_indices].argmax(), -1]] = True
        summary_indices = np.union1d(low_indices[keep_mask], high_indices[keep_mask])
        return None, minutes[summary_indices], closes[summary_indices]


def find_swing_points(
    bars: DataFrame, reversal: float = 0.001, block_minutes: int = WEEK // MINUTE
) -> DataFrame:
    """Return every confirmed peak and trough of the close, numbered per symbol, with its confirmation time.

    Each symbol starts in a rising swing at its first bar. A relative move of ``reversal`` against a swing ends it.
    """
    zigzag = Zigzag(fall=1 - reversal, rise=1 + reversal)
    indexed_bars = bars.select(
        "symbol", period_index("minute", MINUTE).alias("minute_no"), "close"
    )
    # collect_list is bounded: a block holds at most one bar per minute.
    blocks = materialize(
        indexed_bars.groupBy(
            "symbol", expr(f"floor(minute_no / {block_minutes}) AS block")
        )
        .agg(expr("sort_array(collect_list(struct(minute_no, close))) AS bars"))
        .selectExpr(
            "symbol", "block", "bars.minute_no AS minutes", "bars.close AS closes"
        )
    )
    summaries = blocks.mapInPandas(
        lambda batches: _summarize_blocks(zigzag, batches), _SUMMARY_SCHEMA
    )
    start_states = summaries.groupBy("symbol").applyInPandas(
        lambda pdf: _resolve_start_states(zigzag, pdf), _START_STATE_SCHEMA
    )
    blocks_with_state = join_block_summaries(blocks, start_states, ["symbol", "block"])
    points = blocks_with_state.mapInPandas(
        lambda batches: _scan_blocks(zigzag, batches), _SWING_POINT_SCHEMA
    )

    timestamped = points.withColumns(
        {name: period_start(name, MINUTE) for name in ("minute", "confirmed_minute")}
    )
    numbered = with_position(materialize(timestamped), bar_series())
    return numbered.selectExpr(
        "symbol",
        "position + 1 AS swing_no",
        "kind",
        "minute",
        "close",
        "confirmed_minute",
    )


def _summarize_blocks(
    zigzag: Zigzag, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            (
                row.symbol,
                row.block,
                row.minutes[0],
                row.closes[0],
                *zigzag.digest(row.minutes, row.closes),
            )
            for row in batch.itertuples()
        )


def _resolve_start_states(zigzag: Zigzag, summaries: pd.DataFrame) -> pd.DataFrame:
    """Return the swing state at the start of each block of one symbol."""
    rows = list(summaries.sort_values("block").itertuples())
    state = SwingState(True, rows[0].first_minute, rows[0].first_close)
    start_states = []
    for row in rows:
        start_states.append((row.symbol, row.block, *state))
        if pd.isna(row.rising):
            state, _ = zigzag.walk(state, row.minutes, row.closes)
        else:
            state = SwingState(row.rising, row.minutes[0], row.closes[0])
    return pd.DataFrame(start_states)


def _scan_blocks(
    zigzag: Zigzag, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        points = []
        for row in batch.itertuples():
            _, confirmed = zigzag.walk(
                SwingState(row.rising, row.extreme_minute, row.extreme),
                row.minutes,
                row.closes,
            )
            points += [(row.symbol, *point) for point in confirmed]
        if points:
            yield pd.DataFrame(points)
