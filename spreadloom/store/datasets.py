"""Schema-agnostic helpers for reading and writing Parquet datasets."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from spreadloom.files import Folder
from spreadloom.sources.columns import empty_dataframe, to_dataframe

Rows = DataFrame | Iterable[Sequence]
Schema = StructType | str | Sequence[str] | None


def isolated_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that commits only its own files.

    By default all jobs share ``_temporary/0``, and a commit publishes all completed task output found
    there, including that of killed jobs. A random attempt ID gives this write its own directory.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset. If ``schema`` is given, read recursively and treat a missing path as empty."""
    if schema is None:
        return spark.read.parquet(path)
    return read_files(spark, [path] if Folder(spark, path).exists() else [], schema)


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read all files under ``paths`` in a single scan, without partition discovery."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def append_or_create(
    spark: SparkSession, batch: Rows, path: str, schema: Schema = None
) -> DataFrame:
    """Append a batch without deduplicating and return the dataset. The first batch creates it, even if empty.

    Existing files are never rewritten. Raises ``ValueError`` if the batch's column names or types do not match.
    """
    df = to_dataframe(spark, batch, schema)
    if Folder(spark, path).data_names():
        existing_dtypes = dict(spark.read.parquet(path).dtypes)
        if existing_dtypes != dict(df.dtypes):
            raise ValueError(
                f"the batch has the columns {dict(df.dtypes)}, but {path} holds {existing_dtypes}"
            )
        df = df.select(*[f"`{name}`" for name in existing_dtypes])
    isolated_append_writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_if_absent(
    spark: SparkSession, seed: Rows, path: str, schema: Schema = None
) -> DataFrame:
    """Create the dataset from ``seed`` if it does not exist, and return its contents.

    A directory containing only temporary files from an incomplete write is treated as absent.
    """
    if not Folder(spark, path).data_names():
        return append_or_create(spark, seed, path, schema)
    return spark.read.parquet(path)


def quarantine_rows(df: DataFrame, path: str) -> None:
    """Append rejected rows to a quarantine dataset. Rows from earlier runs are preserved and not duplicated."""
    spark = df.sparkSession
    if Folder(spark, path).data_names():
        df = df.exceptAll(spark.read.schema(df.schema).parquet(path))
    isolated_append_writer(df.hint("rebalance")).parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Append a report with a ``reported_at`` timestamp that identifies the run."""
    isolated_append_writer(df.withColumn("reported_at", current_timestamp())).parquet(
        path
    )
