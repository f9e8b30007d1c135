"""Conform vendor columns to a declared schema, using column names only and never inspecting the data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema``, which the optimizer prunes from any plan that uses it."""
    return project_columns(spark.range(1).select(), schema).where("false")


def to_dataframe(
    spark: SparkSession,
    data: DataFrame | Iterable[Sequence],
    schema: StructType | str | Sequence[str] | None = None,
) -> DataFrame:
    """Create a DataFrame from a small in-memory collection. An existing DataFrame is returned unchanged."""
    return (
        data
        if isinstance(data, DataFrame)
        else spark.createDataFrame(list(data), schema)
    )


def normalize_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the columns matching ``names`` case-insensitively, keeping the last of any duplicates."""
    positions = {
        column.strip().lower(): index for index, column in enumerate(df.columns)
    }
    return _select_by_position(
        df, {name: positions[name] for name in names if name in positions}
    )


def project_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly. Missing columns and failed casts become null."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"try_cast({quoted_names.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
    )


def resolve_time_column(
    names: Sequence[str], exclude: Iterable[str] = ("seq", "symbol")
) -> str:
    """Return ``datetime`` if present (case-sensitive), otherwise the first column name not in ``exclude``."""
    return (
        "datetime"
        if "datetime" in names
        else next(name for name in names if name not in exclude)
    )


def has_quote_columns(df: DataFrame) -> bool:
    return {"bid", "ask"} <= set(df.columns)


def require_quote_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a fallback feed to ``schema``, returning no rows if it lacks lowercase ``bid`` or ``ask``."""
    if not has_quote_columns(df):
        return empty_dataframe(df.sparkSession, schema)
    positions = {name: index for index, name in enumerate(df.columns)}
    positions["datetime"] = positions[resolve_time_column(df.columns)]
    return project_columns(
        _select_by_position(
            df, {name: positions[name] for name in schema.names if name in positions}
        ),
        schema,
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of re-evaluating ``expr``."""
    return df.withColumn(name, explode(array(expr)))


def _select_by_position(df: DataFrame, positions: dict[str, int]) -> DataFrame:
    """Select columns by position, because names that differ only in case are ambiguous to Spark."""
    positional_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
    return positional_df.selectExpr(
        *[f"c{index} AS `{name}`" for name, index in positions.items()]
    )
