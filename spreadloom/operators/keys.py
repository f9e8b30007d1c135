"""Key uniqueness checks, needed because Parquet tables cannot enforce unique constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    assert_true,
    concat,
    expr,
    isnull,
    lag,
    lit,
    struct,
    to_json,
)


class UniqueKeyError(ValueError):
    """Raised when a key that must be unique is null or duplicated."""


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys with their ``problem``, ``row_count`` and number of distinct ``versions``."""
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    version_counts = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    return (
        version_counts.groupBy(*keys)
        .agg(expr("sum(_copies) AS row_count"), expr("count(*) AS versions"))
        .where(f"row_count > 1 OR {has_null_key}")
        .selectExpr(
            *keys,
            f"CASE WHEN {has_null_key} THEN 'null_key' WHEN versions > 1 THEN 'conflict' ELSE 'repeat' END AS problem",
            "row_count",
            "versions",
        )
    )


def require_unique_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`UniqueKeyError` with sample violations if any key is null or duplicated."""
    violations = (
        find_key_violations(df.select(*keys), keys).select(*keys, "row_count").take(5)
    )
    if violations:
        raise UniqueKeyError(
            f"null or repeated keys, such as {[row.asDict() for row in violations]}"
        )


def fail_on_duplicate_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy assertion that fails any action if a key is duplicated.

    If ``df`` was just grouped or joined by ``keys``, the check needs no extra shuffle or job.
    """
    message = concat(lit("repeated key "), to_json(struct(*keys)))
    is_duplicate = lag(lit(True)).over(Window.partitionBy(*keys).orderBy(keys[-1]))
    flagged_df = df.withColumn("_repeat", is_duplicate)
    return flagged_df.where(assert_true(isnull("_repeat"), message).isNull()).drop(
        "_repeat"
    )
