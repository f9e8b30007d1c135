"""A keyed merge-on-read table for streaming jobs, where each batch appends only the rows it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from spreadloom.operators.dedupe import keep_max_per_key
from spreadloom.store.tables import Table, by_day

# Compaction interval in batches, and the minimum file count for a day partition to be compacted.
FOLD_EVERY = 256


class RevisedTable:
    """A table keyed by ``symbol``, the timestamp column ``period`` and ``more_keys``. The latest batch wins per key.

    A batch depends only on earlier batches, so a replay appends the same rows and is idempotent for readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: str,
        more_keys: Sequence[str] = (),
    ):
        self.log = Table(spark, path, f"{schema}, batch_id long", by_day(period))
        self.period = period
        self.keys = (period, "symbol", *more_keys)

    def read(self, *columns: str) -> DataFrame:
        """Return the latest row per key. Pass ``columns`` to project early, as Spark cannot prune them afterwards."""
        output_columns = columns or [
            name for name in self.log.schema.names if name != "batch_id"
        ]
        scan_columns = [
            name
            for name in self.log.schema.names
            if name in (*output_columns, *self.keys, "batch_id")
        ]
        return self._latest(self.log.read().select(*scan_columns)).select(
            *output_columns
        )

    def has_batch(self, batch_id: int) -> bool:
        return self.log.has_batch(batch_id)

    def before(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Return the latest rows written before ``batch_id`` for the symbols and periods in ``updates``.

        The lookup skips periods after the last stored day, which make up most of a backlog.
        """
        self.log.recover()
        join_keys = [self.period, "symbol"]
        last_day = max(self.log.folder.data_names(), default="")
        lookup_keys = updates.select(join_keys).where(
            self.log.layout.folder() <= last_day
        )
        candidates = self.log.read_near(lookup_keys, along=self.period).where(
            col("batch_id") < batch_id
        )
        # Keys may be heavily duplicated. Unlike distinct(), row_number() adds no hash table to the join.
        rank = row_number().over(Window.partitionBy(join_keys).orderBy(self.period))
        distinct_keys = lookup_keys.withColumn("rank", rank).where("rank = 1")
        return self._latest(
            candidates.join(distinct_keys, join_keys, "left_semi")
        ).drop("batch_id")

    def revise(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates``, which must have one row per key, by appending them as new revisions."""
        self.log.append(updates.withColumn("batch_id", lit(batch_id).cast("long")))
        self.log.confirm_batch(batch_id)
        if (batch_id + 1) % FOLD_EVERY == 0:
            self._fold(batch_id)

    def _fold(self, batch_id: int) -> None:
        """Compact day partitions with many files, retaining the revisions needed to replay the latest batch."""
        root = self.log.folder
        days_to_compact = [
            day
            for day in root.data_names()
            if len((root / day).data_names()) >= FOLD_EVERY
        ]
        if days_to_compact:
            revisions = self.log.read_partitions(days_to_compact).withColumn(
                "is_newest", col("batch_id") == batch_id
            )
            self.log.rewrite(
                keep_max_per_key(revisions, (*self.keys, "is_newest"), ("batch_id",))
            )

    def _latest(self, revisions: DataFrame) -> DataFrame:
        return keep_max_per_key(revisions, self.keys, ("batch_id",))
