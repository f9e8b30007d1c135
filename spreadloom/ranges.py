"""Time ranges that bound the data a job processes."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import unix_micros

from spreadloom.functions.times import MICROSECOND, MINUTE, ColumnOrName

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(moment: datetime | str) -> datetime:
    """Convert to a timezone-aware UTC datetime. Naive values are treated as UTC, never as local time."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def coalesce_spans(spans: Iterable[tuple], max_spans: int) -> list[tuple]:
    """Merge spans into at most ``max_spans`` disjoint covering spans. Numeric spans keep their widest gaps."""
    merged: list[tuple] = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            low = merged[-1][0]
            high = max(merged.pop()[1], high)
        merged.append((low, high))

    def gap_before(index: int) -> int:
        return (
            0
            if isinstance(merged[index][0], str)
            else merged[index][0] - merged[index - 1][1]
        )

    splits = sorted(
        heapq.nlargest(max_spans - 1, range(1, len(merged)), key=gap_before)
    )
    return [
        (merged[start][0], merged[stop - 1][1])
        for start, stop in pairwise([0, *splits, len(merged)])
        if merged
    ]


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``start`` to ``end``, inclusive."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))

    def contains(self, time: ColumnOrName) -> Column:
        return unix_micros(time).between(*self.epoch_bounds(MICROSECOND))

    def epoch_bounds(self, unit: timedelta) -> tuple[int, int]:
        """Return the minimum and maximum integer epoch values in the range, measured in ``unit``."""
        return -((EPOCH - self.start) // unit), (self.end - EPOCH) // unit

    def month_bounds(self) -> tuple[str, str]:
        """Return the first and last months that overlap the range, as yyyy-MM."""
        return self.start.isoformat()[:7], self.end.isoformat()[:7]

    def store_bounds(self) -> tuple[str, str]:
        """Return the start and end, truncated to seconds, in the store's timestamp format."""
        first, last = (
            bound.isoformat(" ")[:19].replace("-", ".")
            for bound in (self.start, self.end)
        )
        return first, last

    def whole_minutes(self) -> TimeRange:
        """Expand the range to minute boundaries so that the last bar includes all its ticks."""
        first, last = (
            bound.replace(second=0, microsecond=0) for bound in (self.start, self.end)
        )
        return TimeRange(first, last + MINUTE - MICROSECOND)

    def whole_months(self) -> TimeRange:
        """Expand the range to month boundaries, since vendors publish ticks by month."""
        next_month = datetime(
            self.end.year + self.end.month // 12, self.end.month % 12 + 1, 1
        )
        return TimeRange(
            datetime(self.start.year, self.start.month, 1), next_month - MICROSECOND
        )

    def chunks(self, days: int) -> list[TimeRange]:
        """Split the range into consecutive, non-overlapping chunks of ``days`` days. The last ends at ``end``."""
        if days <= 0:
            raise ValueError(f"the chunk length must be at least one day, not {days}")
        step = timedelta(days=days)
        starts = [
            self.start + step * index
            for index in range(-((self.start - self.end) // step))
        ]
        ends = [start - MICROSECOND for start in starts[1:]] + [self.end]
        return [TimeRange(start, end) for start, end in zip(starts, ends)]


# Used by the built-in queries that simulate a load. Commands take their range as an argument.
DEFAULT_RANGE = TimeRange(datetime(2024, 1, 1), datetime(2025, 1, 31))
DEFAULT_CHUNK_DAYS = 30
