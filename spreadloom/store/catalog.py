"""Register tables in the session catalog for SQL access."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spreadloom.files import Folder
from spreadloom.store.tables import Table


def table_name_for(prefix: str, path: str) -> str:
    """Derive a deterministic table name from ``path`` so that jobs with different outputs don't collide."""
    return f"{prefix}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def register_table(table: Table, name: str) -> None:
    """Register the table's files as an external table if it does not exist. Rewrites keep the catalog in sync."""
    table.folder.create()
    _create_table(
        table.spark, name, table.schema, table.folder, list(table.layout.partitions)
    )
    table.sync_catalog(name)


def create_table_from_dataset(dataset: Table, name: str, location: str) -> DataFrame:
    """Copy a dataset into a catalog table if the table does not exist, then read the table.

    The table is a snapshot, unaffected by later overwrites of the dataset. If the catalog entry is lost,
    as happens between sessions with an in-memory catalog, the completed copy is registered again.
    """
    spark = dataset.spark
    if not spark.catalog.tableExists(name):
        snapshot = Table(spark, location, dataset.schema, dataset.layout)
        if "_COPIED" not in snapshot.folder.names():
            snapshot.overwrite(dataset.read())
            snapshot.folder.mark("_COPIED")
        register_table(snapshot, name)
    return spark.table(name).select(*dataset.schema.names)


def _create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folder: Folder,
    partition_cols: list[str],
) -> None:
    location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
    partition_ddl = ", ".join(f"{column} STRING" for column in partition_cols)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toNullable().toDDL()})"
        f" USING parquet PARTITIONED BY ({partition_ddl}) LOCATION '{location}'",
        args={"name": name},
    )
