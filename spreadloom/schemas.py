"""Schemas for the landing tables and the spread-bar store."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()

PRICE_COLUMNS = ("open", "high", "low", "close")
_PRICE_FIELDS = dict.fromkeys(PRICE_COLUMNS, _DOUBLE)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INSTRUMENTS = _build_schema(symbol=_TEXT, contract=_DOUBLE)
PUBLIC_BARS = _build_schema(
    seq=_LONG, symbol=_TEXT, datetime=_LONG, **_PRICE_FIELDS, vol=_LONG
)
PRIMARY_TICKS = _build_schema(
    seq=_LONG, symbol=_TEXT, datetime=_LONG, bid=_DOUBLE, ask=_DOUBLE, vol=_DOUBLE
)
SECONDARY_TICKS = _build_schema(
    seq=_LONG, symbol=_TEXT, datetime=_TEXT, bid=_DOUBLE, ask=_DOUBLE
)
TERMINAL_BARS = _build_schema(
    seq=_LONG, symbol=_TEXT, time=_LONG, **_PRICE_FIELDS, tick_volume=_LONG
)
TERMINAL_TICKS = _build_schema(
    seq=_LONG, symbol=_TEXT, time=_LONG, bid=_DOUBLE, ask=_DOUBLE
)
DOWNLOADS = _build_schema(
    file_id=_LONG,
    feed=_TEXT,
    symbol=_TEXT,
    file_month=_TEXT,
    fetched_at=_TIME,
    csv_text=_TEXT,
)
BACKFILL_REQUESTS = _build_schema(
    request_id=_LONG,
    symbol=_TEXT,
    start_at=_TIME,
    end_at=_TIME,
    interval_days=IntegerType(),
)

SPREAD_BARS = _build_schema(
    symbol=_TEXT, time=_TEXT, **_PRICE_FIELDS, tick_volume=_LONG, spread=_DOUBLE
)
SPREAD_BAR_KEY = ("symbol", "time")
SPREAD_BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "tick_volume", "spread")

MINUTE_KEY = ("symbol", "minute")
# MINUTE_KEY reordered for grouping and joining. Spark sorts fastest with a high-cardinality leading column,
# and a join avoids an extra shuffle only if both sides were grouped in the same column order.
MINUTE_GROUP_COLUMNS = ["minute", "symbol"]
