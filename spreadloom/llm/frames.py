"""Shared DataFrame helpers for the text operators: Arrow UDFs, row keys and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadloom.llm.words import byte_lengths
from spreadloom.operators.joins import broadcast_if_small
from spreadloom.session import new_scratch_path

# Target bytes of text per slice; a longer text is never split. A task's working arrays are about ten times this size.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the row count in a slice of very short texts.
_ROW_BYTES = 256


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    end_offsets = np.cumsum(byte_lengths(texts) + _ROW_BYTES, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_computed_columns(
    df: DataFrame, func: Callable[..., dict], ddl: str, *extra_cols: Column | str
) -> DataFrame:
    """Add the columns defined in ``ddl`` by applying ``func`` to slices of ``text`` and ``extra_cols``."""
    schema = ddl_to_arrow_schema(ddl)

    def compute(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[column[row_slice] for column in columns])
            for row_slice in iter_slices(columns[0])
        ]
        return pa.concat_arrays(
            [pa.record_batch(result, schema).to_struct_array() for result in results]
        )

    return with_struct_fields(
        df,
        arrow_udf(compute, StructType.fromDDL(ddl))("text", *extra_cols),
        schema.names,
    )


def with_struct_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Add an expensive struct's fields as columns. The explode stops Spark re-evaluating it in downstream filters."""
    tmp_col = get_unused_column_name(df)
    return (
        df.withColumn(tmp_col, explode(array(struct)))
        .drop(*names)
        .select("*", f"{tmp_col}.*")
        .drop(tmp_col)
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Map each slice of ``df``, which must have a ``text`` column, to any number of rows with the schema ``ddl``."""
    schema = ddl_to_arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]), schema)

    return df.mapInArrow(map_batches, ddl)


def get_unused_column_name(df: DataFrame, name: str = "_held") -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Return a join key that distinguishes documents with a duplicate or null ``doc_id`` and avoids skew."""
    return xxhash64("doc_id", "text")


def join_documents(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id`` and ``key``. Texts are shuffled only if ``keys`` is too large to broadcast."""
    id_col = get_unused_column_name(docs, "_id")
    key_col = get_unused_column_name(docs, "_key")
    join_keys = broadcast_if_small(keys.select("doc_id", "key").toDF(id_col, key_col))
    return docs.join(
        join_keys,
        (row_key() == col(key_col)) & col("doc_id").eqNullSafe(col(id_col)),
        how,
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss and has size statistics."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most ``max_rows`` rows, selected and ordered by row hash.

    Pre-filtering to about twice the sample size prevents each task from sending a full ``max_rows`` rows.
    """
    row_hash = xxhash64(*df.columns)
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(shiftrightunsigned(row_hash, 11) < fraction * 2**53)
        .orderBy(row_hash)
        .limit(max_rows)
        .toArrow()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
