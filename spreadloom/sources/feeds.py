"""Definitions of the five market data feeds and their conversion to standard schemas.

Standard ticks are ``seq, symbol, time, bid, ask`` and, if the feed has it, ``vol``. Standard bars are
``seq, symbol, time, open, high, low, close, tick_volume``. ``time`` is a timestamp, ``seq`` is the arrival
order and NaN values are replaced with null.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from spreadloom import schemas
from spreadloom.functions.numbers import nan_as_null, safe_long
from spreadloom.functions.times import (
    MILLISECOND,
    SECOND,
    epoch_limits,
    parse_iso_time,
    period_index,
    time_from_epoch,
)
from spreadloom.ranges import TimeRange
from spreadloom.sources.columns import (
    normalize_columns,
    project_columns,
    require_quote_columns,
    with_column_once,
)

_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
_VOLUME_COLUMNS = ("vol", "tick_volume")


@dataclass(frozen=True, eq=False)
class Feed:
    """A vendor table's landing schema and timestamp encoding (``epoch_unit``, or ISO strings if None)."""

    name: str
    schema: StructType
    time_column: str
    epoch_unit: timedelta | None

    @property
    def has_bars(self) -> bool:
        return "close" in self.schema.names

    @property
    def prices(self) -> tuple[str, ...]:
        return schemas.PRICE_COLUMNS if self.has_bars else ("bid", "ask")

    @property
    def volume_column(self) -> str | None:
        return next(
            (name for name in _VOLUME_COLUMNS if name in self.schema.names), None
        )

    def time(self) -> Column:
        """Parse the feed's time column as a timestamp. Invalid values become null."""
        if self.epoch_unit is None:
            return parse_iso_time(self.time_column)
        return time_from_epoch(self.time_column, self.epoch_unit)

    def standardize(
        self,
        df: DataFrame,
        span: TimeRange | None = None,
        keep_unreadable: bool = False,
    ) -> DataFrame:
        """Convert landed rows with a valid timestamp to the standard schema, filtered to ``span`` if given.

        ``keep_unreadable`` also retains rows with invalid timestamps, so one scan can serve both sets. Those rows
        have a null ``time``, and only they populate ``landed_row`` with the original row as JSON.
        """
        if self.epoch_unit is None:
            parsed_df = with_column_once(df, "_time", self.time())
            predicate = span.contains("_time") if span else isnotnull("_time")
            is_unreadable = isnull("_time")
        else:
            # A filter on the raw epoch value is pushed down to the Parquet scan; one on the timestamp would not be.
            parsed_df = df.withColumn("_time", self.time())
            raw_time = col(self.time_column)
            valid_bounds = epoch_limits(self.epoch_unit)
            predicate = raw_time.between(
                *(span.epoch_bounds(self.epoch_unit) if span else valid_bounds)
            )
            is_unreadable = raw_time.isNull() | ~raw_time.between(*valid_bounds)

        values = [
            nan_as_null(field.name).alias(field.name)
            for field in self.schema
            if field.dataType == DoubleType()
        ]
        if self.has_bars:
            values.append(expr(f"{self.volume_column} AS tick_volume"))
        if keep_unreadable:
            predicate |= is_unreadable
            values.append(
                when(is_unreadable, to_json(struct(*self.schema.names))).alias(
                    "landed_row"
                )
            )
        return parsed_df.where(predicate).select(
            "seq", "symbol", expr("_time AS time"), *values
        )

    def as_landed(self, df: DataFrame) -> DataFrame:
        """Convert standard rows back to the feed's landing schema. This is the inverse of :meth:`standardize`."""
        if self.epoch_unit is None:
            raw_time = date_format("time", _ISO_FORMAT)
        else:
            raw_time = period_index("time", self.epoch_unit)
        renamed_df = (
            df.withColumnRenamed("tick_volume", self.volume_column)
            if self.has_bars
            else df
        )
        return project_columns(
            renamed_df.withColumn(self.time_column, raw_time), self.schema
        )

    def conform(
        self, df: DataFrame, absent_volume: float | None = None, first_seq: int = 0
    ) -> DataFrame:
        """Conform vendor-specific column names and types to the landing schema.

        The time column may be a timestamp, treated as UTC if it has no time zone. Volume and ``seq`` are optional.
        A missing ``seq`` is generated from row order, which is stable only while the input files are unchanged.
        """
        if df.schema == self.schema:
            return df
        if "seq" not in {name.lower() for name in df.columns}:
            df = df.withColumn("seq", monotonically_increasing_id() + first_seq)
        if self.epoch_unit is None:
            return require_quote_columns(_timestamps_as_iso(df), self.schema)
        normalized_df = normalize_columns(df, self.schema.names)
        dtypes = dict(normalized_df.dtypes)
        missing_cols = [
            name
            for name in ("symbol", self.time_column, *self.prices)
            if name not in dtypes
        ]
        if missing_cols:
            raise ValueError(f"{self.name} lacks the columns {', '.join(missing_cols)}")
        if dtypes[self.time_column].startswith("timestamp"):
            timestamp = parse_iso_time(col(self.time_column).cast("string"))
            normalized_df = _timestamps_as_iso(normalized_df).withColumn(
                self.time_column, period_index(timestamp, self.epoch_unit)
            )
        if self.volume_column and self.volume_column not in dtypes:
            normalized_df = normalized_df.withColumn(
                self.volume_column, lit(absent_volume)
            )
        elif self.has_bars and dtypes[self.volume_column] != "bigint":
            volume = col(self.volume_column)
            normalized_df = normalized_df.withColumn(
                self.volume_column, when(volume.isNotNull(), safe_long(volume))
            )
        return project_columns(normalized_df, self.schema)


def _timestamps_as_iso(df: DataFrame) -> DataFrame:
    """Format timestamp columns as ISO strings with a UTC offset, which a plain string cast would drop."""
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: date_format(name, _ISO_FORMAT) for name in timestamp_cols}
    )


PUBLIC_BARS = Feed("public_bars", schemas.PUBLIC_BARS, "datetime", MILLISECOND)
PRIMARY_TICKS = Feed("primary_ticks", schemas.PRIMARY_TICKS, "datetime", MILLISECOND)
SECONDARY_TICKS = Feed("secondary_ticks", schemas.SECONDARY_TICKS, "datetime", None)
TERMINAL_BARS = Feed("terminal_bars", schemas.TERMINAL_BARS, "time", SECOND)
TERMINAL_TICKS = Feed("terminal_ticks", schemas.TERMINAL_TICKS, "time", SECOND)

# Tick feeds keyed by their name in reports, most trusted first.
TICK_FEEDS = {
    "primary": PRIMARY_TICKS,
    "secondary": SECONDARY_TICKS,
    "terminal": TERMINAL_TICKS,
}
