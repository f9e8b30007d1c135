"""Read a directory of Parquet files whose column names, order and types vary between files."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from spreadloom.files import Folder
from spreadloom.session import run_concurrently

# Above this file count, Parquet footers are read in one distributed job.
FEW_FILES = 16


def read_by_layout(location: Folder) -> list[DataFrame]:
    """Group files by the schema in their Parquet footers and return one DataFrame per group.

    If the files have no ``symbol`` column, it is read as a string from the ``symbol=`` partition directories.
    """
    spark = location.spark
    files = sorted(
        spark.read.schema("symbol string").parquet(location.path).inputFiles()
    )
    if len(files) < 2:
        return [
            spark.read.schema(_read_schema(spark, file)).parquet(location.path)
            for file in files
        ]
    files_by_layout = defaultdict(list)
    for file, layout in zip(files, _layouts(spark, files)):
        files_by_layout[layout].append(file)
    return [
        spark.read.schema(_read_schema(spark, group[0]))
        .option("basePath", location.path)
        .parquet(
            *(
                [location.path]
                if len(files_by_layout) == 1
                else map(_uri_to_path, group)
            )
        )
        for group in files_by_layout.values()
    ]


def _layouts(spark: SparkSession, files: list[str]) -> list[str]:
    """Return a schema fingerprint for each file, shared only by files with the same layout."""
    if len(files) <= FEW_FILES or not _is_arrow_accessible(files[0]):
        schemas = run_concurrently(
            spark,
            *[partial(_read_schema, spark, file) for file in files],
            at_once=FEW_FILES,
        )
        return [schema.json() for schema in schemas]

    def hash_schemas(uris: pa.Array) -> pa.Array:
        return pa.array(map(_footer_digest, uris.to_pylist()), pa.string())

    uris_df = spark.createDataFrame(pa.table({"uri": files})).repartition(
        spark.sparkContext.defaultParallelism
    )
    return (
        uris_df.select("uri", arrow_udf(hash_schemas, "string")("uri"))
        .toArrow()
        .sort_by("uri")[1]
        .to_pylist()
    )


def _footer_digest(uri: str) -> str:
    fs, path = FileSystem.from_uri(uri)
    return hashlib.sha256(
        pq.read_schema(path, filesystem=fs).remove_metadata().serialize()
    ).hexdigest()[:16]


def _is_arrow_accessible(uri: str) -> bool:
    """Check whether PyArrow can read the file's footer.

    Hadoop supports file systems and credentials that PyArrow does not. For those, Spark reads each footer separately.
    """
    try:
        _footer_digest(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _read_schema(spark: SparkSession, uri: str) -> StructType:
    schema = spark.read.parquet(_uri_to_path(uri)).schema
    return (
        schema
        if "symbol" in map(str.lower, schema.names)
        else schema.add("symbol", "string")
    )


def _uri_to_path(uri: str) -> str:
    """Decode a URI and escape glob characters. Spark lists files as encoded URIs, but its readers take glob paths."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
