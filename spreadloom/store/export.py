"""Sorted export: one Parquet dataset per symbol, with file name order matching time order."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    regexp_extract,
    zeroifnull,
)

from spreadloom.files import Folder
from spreadloom.functions.symbols import symbol_folder
from spreadloom.operators.joins import broadcast_if_small
from spreadloom.schemas import SPREAD_BARS
from spreadloom.session import read_once, get_shuffle_partitions
from spreadloom.store.datasets import read_files
from spreadloom.store.spread_store import SpreadStore, replace_nan_with_null
from spreadloom.store.tables import overwrite_partitions

_MANIFEST_NAME = "_LEDGER"


class Export:
    """A store's export at ``path``, refreshed incrementally per symbol.

    A manifest records a digest of each symbol's source files, so a symbol is re-exported only if they have changed.
    It also lists the symbols pending export, so the next run recovers from a failure between a store write and the
    export. If the manifest is missing or unreadable, as on the first run, all symbols are pending.
    """

    def __init__(self, store: SpreadStore, path: str):
        self.store = store
        self.folder = Folder(store.spark, path)

    def read(self) -> DataFrame:
        return read_export(self.store.spark, self.folder.path)

    def adopt(self, bars: DataFrame) -> None:
        """Bootstrap from an external export. Each symbol is left unchanged until it is marked as pending."""
        export_history(bars, self.folder.path)
        self._write_ledger([], {})

    def mark_due(self, df: DataFrame) -> None:
        """Mark the symbols in ``df`` as pending export. Call this before writing ``df`` to the store."""
        if manifest := self._read_ledger():
            folders = {
                f"symbol_folder={name}"
                for (name,) in df.select(symbol_folder()).distinct().collect()
            }
            self._write_ledger(folders.union(manifest["due"]), manifest["digests"])

    def refresh(self) -> None:
        """Export the full history of each pending symbol whose export is stale."""
        folders = self.store.symbol_folders()
        manifest = self._read_ledger() or {"due": folders, "digests": {}}
        pending_bars = self._history(set(manifest["due"]).intersection(folders))
        files = sorted(path.split("/")[-3:] for path in pending_bars.inputFiles())
        digests = {
            folder: hashlib.sha256(repr(list(symbol_files)).encode()).hexdigest()[:16]
            for folder, symbol_files in groupby(files, key=lambda parts: parts[0])
        }
        stale_folders = [
            folder
            for folder, digest in digests.items()
            if digest != manifest["digests"].get(folder)
        ]
        if stale_folders:
            source_bars = (
                pending_bars
                if len(stale_folders) == len(digests)
                else self._history(stale_folders)
            )
            # Range partitioning samples its input first, which would scan the store's many small files twice.
            history = source_bars.coalesce(get_shuffle_partitions(self.store.spark))
            with read_once(history):
                export_history(history, self.folder.path)
        self._write_ledger([], manifest["digests"] | digests)

    def _history(self, folders: Iterable[str]) -> DataFrame:
        return read_files(
            self.store.spark,
            [f"{self.store.path}/{folder}" for folder in folders],
            SPREAD_BARS,
        )

    def _read_ledger(self) -> dict | None:
        try:
            return (
                json.loads(self.folder.read_text(_MANIFEST_NAME))
                if (self.folder / _MANIFEST_NAME).exists()
                else None
            )
        except json.JSONDecodeError:
            return None

    def _write_ledger(
        self, pending_folders: Iterable[str], digests: dict[str, str]
    ) -> None:
        self.folder.write_text(
            _MANIFEST_NAME,
            json.dumps({"due": sorted(pending_folders), "digests": digests}),
        )


def export_history(bars: DataFrame, path: str) -> None:
    """Overwrite the export of every symbol in ``bars``, which should come directly from a file scan.

    Range partitioning splits a long history across consecutive files. A row ID is the final
    partitioning key, so even large groups of identical rows are split.
    """
    sort_columns = ["symbol_folder", *SPREAD_BARS.names[1:]]
    indexed = replace_nan_with_null(bars).withColumns(
        {"symbol_folder": symbol_folder(), "_place": monotonically_increasing_id()}
    )
    repartitioned = indexed.repartitionByRange(*sort_columns, "_place").drop("_place")
    overwrite_partitions(
        repartitioned.sortWithinPartitions(*sort_columns), path, "symbol_folder"
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return read_files(spark, [path], SPREAD_BARS)


def read_export_numbered(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with ``row_no``, each row's 1-based on-disk position in its symbol's dataset."""
    df = read_export(spark, path).selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS row_index"
    )
    row_counts = df.groupBy("symbol", "file").agg(expr("count(*) AS file_rows"))
    part_number = regexp_extract("file", r"part-(\d+)", 1).cast("int")
    window = (
        Window.partitionBy("symbol")
        .orderBy(part_number, "file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = row_counts.select(
        "symbol",
        "file",
        zeroifnull(F.sum("file_rows").over(window)).alias("rows_before"),
    )
    return df.join(broadcast_if_small(offsets), ["symbol", "file"]).selectExpr(
        "symbol", "rows_before + row_index + 1 AS row_no", *SPREAD_BARS.names[1:]
    )
