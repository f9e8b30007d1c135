"""Single-writer partitioned Parquet tables.

A table is a plain directory that any Parquet reader can open. Existing rows are replaced only through
Spark's dynamic partition overwrite, which affects only the partitions being written.
"""

from __future__ import annotations

import re
import uuid
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType, TimestampType

from spreadloom.files import Folder
from spreadloom.functions.symbols import symbol_folder
from spreadloom.functions.times import HOUR, period_index, utc_date, utc_month
from spreadloom.operators.joins import new_rows
from spreadloom.ranges import coalesce_spans
from spreadloom.session import get_shuffle_partitions
from spreadloom.sources.columns import empty_dataframe
from spreadloom.store.datasets import isolated_append_writer, read_dataset, read_files

# Maximum number of range predicates on the sort column per scan. Beyond this, neighbouring ranges are merged.
MAX_SPANS = 32
_STAGING_FOLDER = "_staged"
_READY = "_READY"
_EMPTIED = "_EMPTIED"
_LAST_BATCH = "_LAST_BATCH"
_CATALOG_NAMES = "_catalog_names"


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partition columns, as string-typed expressions, and the sort order within its files.

    Without a sort order, rows are written as is, with no shuffle. Set ``small`` for inherently small partitions:
    they are never split, and writing them is distributed across all tasks.
    """

    partitions: dict[str, Column]
    order: tuple[str, ...]
    small: bool = False

    def folder(self) -> Column:
        """Return an expression for a row's partition path, relative to the table root."""
        return concat_ws(
            "/",
            *[
                concat(lit(f"{name}="), value)
                for name, value in self.partitions.items()
            ],
        )


def by_symbol(*order: str) -> PartitionLayout:
    return PartitionLayout({"symbol_folder": symbol_folder()}, order)


def by_symbol_and_month(time: str = "time") -> PartitionLayout:
    return PartitionLayout(
        {"symbol_folder": symbol_folder(), "month": utc_month(time)}, (time,)
    )


def by_month(time: str) -> PartitionLayout:
    return PartitionLayout({"month": utc_month(time)}, (time, "symbol"))


def by_day(time: str) -> PartitionLayout:
    """Partition by UTC day. Suits streaming tables, where a batch touches all symbols but only a few days."""
    return PartitionLayout({"day": utc_date(time).cast("string")}, (time, "symbol"))


class Table:
    """The Parquet table at ``path``, which need not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: PartitionLayout,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.layout = layout

    def read(self, **partitions: object) -> DataFrame:
        """Read the whole table, or one partition selected by its values, e.g. ``read(day="2024-01-31")``."""
        subpath = "".join(
            f"/{name}={partitions[name]}"
            for name in list(self.layout.partitions)[: len(partitions)]
        )
        return read_dataset(self.spark, self.path + subpath, self.schema)

    def read_symbol(self, symbol: str, **partitions: object) -> DataFrame:
        """Read one symbol of a symbol-partitioned table, or one of its subpartitions, e.g. ``month="2024-01"``."""
        folder = self.spark.range(1).select(symbol_folder(lit(symbol))).first()[0]
        return self.read(symbol_folder=folder, **partitions)

    def read_near(self, df: DataFrame, along: str | None = None) -> DataFrame:
        """Read the existing rows of the partitions that ``df`` maps to. Runs recovery, so for the writer only.

        ``along`` names a column the files are roughly sorted by. If given, the scan is also filtered to the ranges
        that ``df`` covers in that column, enabling Parquet data skipping. Timestamp columns get one range per hour,
        so a single late row does not pull in everything between it and the rest of the batch.
        """
        self.recover()
        if not self.folder.data_names():
            return empty_dataframe(self.spark, self.schema)
        # Use epoch microseconds: timestamps are collected in local time, which is ambiguous when DST ends.
        is_timestamp = (
            along is not None and self.schema[along].dataType == TimestampType()
        )
        sort_value = unix_micros(along) if is_timestamp else expr(along or "0")
        bucket = (
            period_index(along, HOUR)
            if is_timestamp
            else list(self.layout.partitions.values())[-1]
        )
        bucketed = df.select(self.layout.folder(), bucket, sort_value).toDF(
            "folder", "stretch", "place"
        )
        groups = bucketed.groupingSets([["folder"], ["stretch"]], "folder", "stretch")
        stats = groups.agg(
            F.min("place").alias("low"), F.max("place").alias("high")
        ).collect()

        existing = self.read_partitions([row.folder for row in stats if row.folder])
        spans = coalesce_spans(
            [
                (row.low, row.high)
                for row in stats
                if not row.folder and row.low is not None
            ],
            MAX_SPANS,
        )
        if along is None or not spans:
            return existing
        bounds = [
            [timestamp_micros(lit(bound)) if is_timestamp else bound for bound in span]
            for span in spans
        ]
        return existing.where(
            reduce(or_, [col(along).between(*span) for span in bounds])
        )

    def read_partitions(self, partition_paths: Iterable[str]) -> DataFrame:
        """Read the partitions at the given table-relative paths, without opening files in any other partition."""
        existing_folders = set(self.folder.data_names())
        selected_paths = [
            folder
            for folder in partition_paths
            if folder.partition("/")[0] in existing_folders
        ]
        top_level_paths = sorted(
            {f"{self.path}/{folder.partition('/')[0]}" for folder in selected_paths}
        )
        partition_columns = list(self.layout.partitions)
        if not selected_paths or len(partition_columns) == 1:
            return read_files(self.spark, top_level_paths, self.schema)
        schema = ", ".join(
            [
                self.schema.toNullable().toDDL(),
                *[f"{name} string" for name in partition_columns],
            ]
        )
        path_expr = " || '/' || ".join(
            f"'{name}=' || {name}" for name in partition_columns
        )
        quoted_paths = ", ".join(f"'{folder}'" for folder in selected_paths)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*top_level_paths)
        )
        return df.where(f"{path_expr} IN ({quoted_paths})").drop(*partition_columns)

    def append(self, df: DataFrame) -> None:
        self.recover()
        isolated_append_writer(self._arranged(df)).partitionBy(
            *self.layout.partitions
        ).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that ``df`` maps to, leaving all others unchanged."""
        self.recover()
        overwrite_partitions(self._arranged(df), self.path, *self.layout.partitions)
        self.sync_catalog()

    def rewrite(
        self, df: DataFrame, batch_id: int | None = None, emptied: Sequence[str] = ()
    ) -> None:
        """Overwrite partitions like :meth:`overwrite`, with rows derived from the table itself.

        An overwrite interrupted between deleting a partition and moving in its replacement would lose
        such rows permanently, so they are staged first and :meth:`recover` can complete the commit.
        ``emptied`` lists partitions to truncate. Streaming jobs pass ``batch_id``, which is recorded for
        :meth:`has_batch`.
        """
        self.recover()
        staging_dir = self.folder / f"{_STAGING_FOLDER}/{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.parquet(staging_dir.path)
        if batch_id is not None:
            staging_dir.write_text(_LAST_BATCH, str(batch_id))
        if emptied:
            staging_dir.write_text(_EMPTIED, "\n".join(emptied))
        staging_dir.mark(_READY)
        self._publish(staging_dir)
        # The staging directory created above is the only directory the library ever deletes directly.
        staging_dir.file_system.delete(staging_dir.location, True)

    def recover(self) -> None:
        """Complete any rewrite interrupted in an earlier run. Every writer calls this first; readers do not.

        The staging directory belongs to that run, so it is left in place with a warning that it can be deleted.
        """
        staging_root = self.folder / _STAGING_FOLDER
        for name in staging_root.names():
            if _READY in (staging_root / name).names():
                self._publish(staging_root / name)
                warnings.warn(
                    f"finished a stopped rewrite; {staging_root.path}/{name} can be deleted",
                    stacklevel=2,
                )

    def sync_catalog(self, new_name: str | None = None) -> None:
        """Refresh partitions and files for the tracked catalog tables, first adding ``new_name`` if given."""
        registry = self.folder / _CATALOG_NAMES
        if new_name:
            registry.mark(new_name)
        for name in filter(self.spark.catalog.tableExists, registry.names()):
            self.spark.catalog.recoverPartitions(name)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a restart."""
        self.recover()
        last_id = (
            int(self.folder.read_text(_LAST_BATCH) or -1)
            if _LAST_BATCH in self.folder.names()
            else -1
        )
        if last_id > batch_id:
            raise RuntimeError(
                f"{self.path} holds batch {last_id}, so a stream at batch {batch_id} has lost its progress"
            )
        return last_id == batch_id

    def confirm_batch(self, batch_id: int) -> None:
        self.folder.write_text(_LAST_BATCH, str(batch_id))

    def unseen(
        self, df: DataFrame, keys: Sequence[str], along: str | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table. ``along`` must be non-null and determined by the key."""
        return new_rows(df, self.read_near(df, along), keys)

    def insert_new(
        self, df: DataFrame, keys: Sequence[str], along: str | None = None
    ) -> None:
        """Insert the rows whose key is not in the table. Existing rows are kept, so this is idempotent."""
        self.append(self.unseen(df, keys, along))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Cluster rows into few, sorted files per partition. Rebalancing merges small partitions and splits skewed ones."""
        partition_columns = list(self.layout.partitions)
        projected = df.select(*self.schema.names).withColumns(self.layout.partitions)
        if not self.layout.order:
            return projected
        if self.layout.small:
            repartitioned = projected.repartition(
                get_shuffle_partitions(self.spark), *partition_columns
            )
        else:
            repartitioned = projected.hint("rebalance", *partition_columns)
        return repartitioned.sortWithinPartitions(
            *partition_columns, *self.layout.order
        )

    def _publish(self, staging_dir: Folder) -> None:
        staged = read_files(self.spark, [staging_dir.path], self.schema)
        overwrite_partitions(self._arranged(staged), self.path, *self.layout.partitions)
        file_names = staging_dir.names()
        for partition in (
            staging_dir.read_text(_EMPTIED).splitlines()
            if _EMPTIED in file_names
            else ()
        ):
            if not re.fullmatch(
                "/".join(rf"{name}=[\w-]+" for name in self.layout.partitions),
                partition,
            ):
                raise ValueError(f"{partition!r} is no partition of {self.path}")
            empty_dataframe(self.spark, self.schema).write.mode("overwrite").parquet(
                f"{self.path}/{partition}"
            )
        if _LAST_BATCH in file_names:
            self.confirm_batch(int(staging_dir.read_text(_LAST_BATCH)))
        staging_dir.rename(_READY, "_PUBLISHED")
        self.sync_catalog()


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``. Spark's default static mode would drop every partition."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def publish(df: DataFrame, path: str, layout: PartitionLayout) -> Table:
    """Write a job's output, overwriting any existing data in the same partitions."""
    table = Table(df.sparkSession, path, df.schema, layout)
    table.overwrite(df)
    return table
