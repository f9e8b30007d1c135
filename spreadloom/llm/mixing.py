"""Mix sources to target weights by upsampling and downsampling their documents, using only built-in functions.

Sizes are word counts; null text has size 0. A null source is treated as a source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spreadloom.llm.frames import stored, get_unused_column_name
from spreadloom.llm.words import WORD_PATTERN
from spreadloom.operators.blocks import SeriesSpec, split_evenly
from spreadloom.operators.joins import broadcast_if_small
from spreadloom.operators.ordered import with_position


def word_count() -> Column:
    return zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return ``source_size`` per ``source``: the total word count, or the sum of a custom ``size`` such as tokens."""
    sizes = docs.groupBy("source").agg(
        zeroifnull(F.sum(word_count() if size is None else size)).alias("source_size")
    )
    return stored(sizes, "source-sizes")


def with_cyclic_weights(
    sources: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    series = SeriesSpec((), ("unnamed", "source"), lit(0))
    numbered = with_position(
        *split_evenly(sources.withColumn("unnamed", isnull("source")), series)
    )
    weight = lit([float(value) for value in weights])[
        (col("position") % len(weights)).cast("int")
    ]
    return numbered.select("source", "source_size", weight.alias("weight"))


def with_targets(
    sources: DataFrame, total_fraction: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate``, computed from its ``source_size`` and ``weight``.

    ``total_fraction`` of the total size is allocated by weight. Targets are capped at ``max_repeats`` times the source
    size, and the excess is redistributed until no source exceeds its cap. A null or negative weight counts as 0.
    """
    weighted = stored(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "source-weights"
    )
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= size_per_weight * weight
        aggregates = [
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ]
        n_capped, total_size, capped_size, uncapped_weight = weighted.agg(
            *map(zeroifnull, aggregates)
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (total_fraction * total_size - capped_size) / uncapped_weight,
        )
        prev_n_capped = n_capped
    rate = least(
        lit(float(max_repeats)), zeroifnull(try_divide(size_per_weight * weight, size))
    )
    return weighted.withColumns(
        {"target": least(cap, size_per_weight * weight), "rate": rate}
    )


def with_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add the source's ``source_size``, ``target`` and ``rate``, and the number of ``copies`` of the row in the mix.

    ``copies`` is the rate rounded down, plus one with probability equal to its fractional part. Sampling hashes the
    seed, ``doc_id`` and ``text``, so reruns and duplicate rows agree. A source without a target gets no copies.
    """
    joined, target_col = _join_targets(docs, targets)
    target_fields = {
        name: col(target_col)[name] for name in ("source_size", "target", "rate")
    }
    return joined.withColumns(
        target_fields | {"copies": _sample_copy_count(target_fields["rate"], seed)}
    ).drop(target_col)


def mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated the number of times given by :func:`with_copy_counts`."""
    joined, target_col = _join_targets(docs, targets)
    repeats = array_repeat(lit(True), _sample_copy_count(col(target_col)["rate"], seed))
    return joined.withColumn(target_col, explode(repeats)).drop(target_col)


def _join_targets(docs: DataFrame, targets: DataFrame) -> tuple[DataFrame, str]:
    target_col = get_unused_column_name(docs)
    lookup_df = broadcast_if_small(
        targets.select(
            struct("source", "source_size", "target", "rate").alias(target_col)
        )
    )
    return (
        docs.join(
            lookup_df, col("source").eqNullSafe(col(target_col)["source"]), "left"
        ),
        target_col,
    )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform_sample = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53
    )
    return zeroifnull(floor(rate) + (uniform_sample < rate % 1).cast("int")).cast("int")
