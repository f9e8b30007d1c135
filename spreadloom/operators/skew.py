"""Salted joins for skewed join keys.

Spark only splits skewed joins under adaptive query execution, and not when one side is aggregated by the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spreadloom.session import materialize

MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    part_rows: int = 1000,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    Keys are counted first, so ``df`` is read twice. A key is hot if its rows exceed one salt bucket: each row is
    hashed to a bucket, and the key's ``lookup`` rows are replicated to every bucket. The bucket size is ``part_rows``,
    increased as needed to keep the number of hot keys under :data:`MAX_HOT_KEYS`, which bounds the broadcast size.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be salted")
    key_counts = materialize(
        df.groupBy(key).agg(count("*").alias("_n")).where(col("_n") > part_rows)
    )
    part_rows = max(
        part_rows, (key_counts.agg(F.sum("_n")).first()[0] or 0) / MAX_HOT_KEYS
    )
    hot_keys = broadcast(
        key_counts.select(key, ceil(col("_n") / part_rows).alias("_parts")).where(
            "_parts > 1"
        )
    )

    num_salts = coalesce("_parts", lit(1))
    row_hash = xxhash64(*df.columns)
    # Null keys never match, so their rows can go to any partition.
    salt = when(isnull(key), row_hash).otherwise(pmod(row_hash, num_salts))
    salted = df.join(hot_keys, key, "left").withColumn("_part", salt)
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_part", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [key, "_part"], how)
        .drop("_part")
    )
