"""Read tables from a corpus folder.

A corpus contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table. Texts are long, so cap the session's Arrow batches at 4 MB unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 << 20))
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
