"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spreadloom import schemas

TABLE_SCHEMAS = {
    "instruments": schemas.INSTRUMENTS,
    "public_bars": schemas.PUBLIC_BARS,
    "primary_ticks": schemas.PRIMARY_TICKS,
    "secondary_ticks": schemas.SECONDARY_TICKS,
    "terminal_bars": schemas.TERMINAL_BARS,
    "terminal_ticks": schemas.TERMINAL_TICKS,
    "stored_bars": schemas.SPREAD_BARS,
    "downloads": schemas.DOWNLOADS,
    "backfill_requests": schemas.BACKFILL_REQUESTS,
}
NAN, INF = math.nan, math.inf
START = datetime(2024, 1, 1, tzinfo=timezone.utc)
BARS_SCHEMA = "symbol string, minute timestamp, open double, high double, low double, close double, tick_volume long"
QUOTES_SCHEMA = "seq long, symbol string, time timestamp, bid double, ask double"


def timestamp_at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def epoch_millis(minutes: float = 0, seconds: float = 0, days: int = 0) -> int:
    return (
        timestamp_at(minutes, seconds, days) - datetime.fromtimestamp(0, timezone.utc)
    ) // timedelta(milliseconds=1)


def epoch_seconds(minutes: float = 0, seconds: float = 0, days: int = 0) -> int:
    return epoch_millis(minutes, seconds, days) // 1000


def write_table(path: Path, name: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_landing_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each table as Parquet to the landing directory and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def get_parquet_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet file under the directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    spark_schema = spark.createDataFrame([], schema).schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily disable AQE partition coalescing so small test datasets still span multiple partitions."""
    return session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps converted to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error from summation order."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    # Spreads need a looser tolerance: subtracting large means and scaling by contract size amplifies rounding error.
    tolerances = [
        1e-7 if name in ("spread", "max_spread", "tick_spread") else 1e-9
        for name in actual.column_names
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right, tolerances)
        ), f"{left} instead of {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_utc(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0,) if value is None else (1,) if isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left, right, slack: float) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=slack) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
