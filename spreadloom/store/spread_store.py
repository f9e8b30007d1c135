"""The spread-bar store: an eight-column table partitioned by symbol and month, and keyed by symbol and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, when

from spreadloom.functions.numbers import nan_as_null
from spreadloom.functions.symbols import symbol_folder
from spreadloom.operators.dedupe import keep_max_per_key
from spreadloom.operators.joins import count_new_rows
from spreadloom.operators.keys import find_key_violations, require_unique_key
from spreadloom.schemas import (
    PRICE_COLUMNS,
    SPREAD_BAR_KEY,
    SPREAD_BAR_VALUE_COLUMNS,
    SPREAD_BARS,
)
from spreadloom.session import materialize, run_concurrently
from spreadloom.store.datasets import quarantine_rows
from spreadloom.store.tables import PartitionLayout, Table

_DOUBLE_COLUMNS = (*PRICE_COLUMNS, "spread")
# Holds all rows with a null time until a repair quarantines them.
_NULL_TIME_PARTITION = "symbol_folder=-/month=-"
_KEY_STATE = "_KEY_STATE"


def replace_nan_with_null(bars: DataFrame) -> DataFrame:
    return bars.withColumns({name: nan_as_null(name) for name in _DOUBLE_COLUMNS})


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Drop null times and keep the row with the greatest values per key, regardless of storage order."""
    return keep_max_per_key(
        replace_nan_with_null(bars.where("time IS NOT NULL")),
        SPREAD_BAR_KEY,
        SPREAD_BAR_VALUE_COLUMNS,
    )


def check_keys(bars: DataFrame, strict: bool = False) -> DataFrame:
    """Return null and duplicate keys. With ``strict``, raise if any are found."""
    if strict:
        require_unique_key(bars, SPREAD_BAR_KEY)
    return find_key_violations(replace_nan_with_null(bars), SPREAD_BAR_KEY)


def sort_by_time(bars: DataFrame) -> DataFrame:
    """Sort ascending by symbol and time, breaking ties on the value columns for a deterministic order."""
    return replace_nan_with_null(bars).orderBy(*SPREAD_BARS.names)


def preview(bars: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first ``num_rows`` rows in sort order. Runs as a top-N per task rather than a full sort."""
    return sort_by_time(bars).limit(num_rows)


class SpreadStore(Table):
    """The spread-bar table at ``path``. Rows with a null time are quarantined in ``<path>_set_aside``.

    :meth:`load` and :meth:`upsert` enforce key uniqueness, and their cost scales with the partitions a batch touches.
    Other writes are not validated and flag the store as unchecked until :meth:`repair` runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        month = r"if(time RLIKE '^[0-9]{4}[.][0-9]{2}', replace(left(time, 7), '.', '-'), '-')"
        partitions = {
            "symbol_folder": when(isnull("time"), "-").otherwise(symbol_folder()),
            "month": expr(month),
        }
        super().__init__(
            spark, path, SPREAD_BARS, PartitionLayout(partitions, ("time",), small=True)
        )
        self.set_aside_path = f"{self.path}_set_aside"
        for first_folder in self.folder.data_names()[:1]:
            if not all(
                name.startswith("month=")
                for name in (self.folder / first_folder).data_names()
            ):
                raise ValueError(
                    f"{self.path} is not laid out by symbol and month; adopt it into a new folder"
                )

    def bars(self) -> DataFrame:
        """Return the rows with a non-null time. After a repair, this is every row."""
        return self.read().where("time IS NOT NULL")

    def symbol_folders(self) -> list[str]:
        """Return the partition directory name of each stored symbol."""
        return [
            name
            for name in self.folder.data_names()
            if not _NULL_TIME_PARTITION.startswith(f"{name}/")
        ]

    def append(self, df: DataFrame, checked: bool = False) -> None:
        if not checked:
            self.folder.write_text(_KEY_STATE, "unchecked")
        super().append(df)

    def overwrite(self, df: DataFrame) -> None:
        self.folder.write_text(_KEY_STATE, "unchecked")
        super().overwrite(df)

    def load(self, batch: DataFrame) -> DataFrame:
        """Insert rows with new keys and return the ``new_rows`` count for each symbol in the batch.

        A batch with null or duplicate keys is rejected before anything is written. The batch is evaluated
        several times, so materialize it first if it is expensive to compute.
        """
        _, new_bars = run_concurrently(
            self.spark,
            lambda: require_unique_key(batch, SPREAD_BAR_KEY),
            lambda: materialize(
                self.unseen(replace_nan_with_null(batch), SPREAD_BAR_KEY, along="time")
            ),
        )
        self.append(new_bars, checked=True)
        return count_new_rows(batch, new_bars)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert the batch and return the ``action`` taken for each of its keys.

        Only the symbol/month partitions present in the batch are rewritten.
        """
        require_unique_key(batch, SPREAD_BAR_KEY)
        existing = self.read_near(batch)
        keys = list(SPREAD_BAR_KEY)
        existing_keys = (
            existing.select(*keys).distinct().withColumn("action", lit("replaced"))
        )
        actions = materialize(
            batch.select(*keys)
            .join(existing_keys, keys, "left")
            .fillna("inserted", "action")
        )
        self.rewrite(
            existing.join(batch, keys, "left_anti").unionByName(
                replace_nan_with_null(batch)
            )
        )
        return actions

    def compact(self) -> None:
        """Rewrite every symbol, deduplicating by key and merging small files."""
        self.recover()
        self._compact(self.read())

    def repair(self) -> None:
        """Compact partitions with key violations or NaNs. Skip the scan if the store is flagged as checked."""
        self.recover()
        if (
            _KEY_STATE in self.folder.names()
            and self.folder.read_text(_KEY_STATE) == "checked"
        ):
            return
        has_nan = " OR ".join(f"isnan({name})" for name in _DOUBLE_COLUMNS)
        keys = (
            self.read()
            .groupBy(*SPREAD_BAR_KEY)
            .agg(expr(f"count(*) > 1 OR bool_or({has_nan}) AS damaged"))
        )
        if (
            invalid_partitions := keys.where("damaged OR time IS NULL")
            .select(self.layout.folder())
            .distinct()
            .collect()
        ):
            self._compact(
                self.read_partitions(folder for (folder,) in invalid_partitions)
            )
        else:
            self.folder.write_text(_KEY_STATE, "checked")

    def _compact(self, bars: DataFrame) -> None:
        null_time_partitions = (
            [_NULL_TIME_PARTITION]
            if (self.folder / _NULL_TIME_PARTITION).exists()
            else []
        )
        quarantine_rows(self.read_partitions(null_time_partitions), self.set_aside_path)
        self.rewrite(deduplicate_bars(bars), emptied=null_time_partitions)
        self.folder.write_text(_KEY_STATE, "checked")
