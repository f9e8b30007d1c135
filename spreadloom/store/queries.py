"""Store maintenance queries with default settings. Each takes a Spark session and a landing directory.

Queries that write use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spreadloom.session import new_scratch_path
from spreadloom.sources.landing import LandingZone
from spreadloom.store import export, spread_store
from spreadloom.store.spread_store import SpreadStore


def store_key_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the store's null and duplicate keys. With ``strict``, raise if any are found."""
    return spread_store.check_keys(LandingZone(spark, data_dir).stored_bars(), strict)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store compacted to one row per key."""
    store = SpreadStore(spark, f"{new_scratch_path(spark, 'compact')}/spread_bars")
    store.append(LandingZone(spark, data_dir).stored_bars())
    store.compact()
    return store.bars()


def export_sorted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store and return the rows, numbered per symbol in file order."""
    path = new_scratch_path(spark, "export")
    export.export_history(LandingZone(spark, data_dir).stored_bars(), path)
    return export.read_export_numbered(spark, path)


def preview_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's first 20 rows in a deterministic order."""
    return spread_store.preview(LandingZone(spark, data_dir).stored_bars())
