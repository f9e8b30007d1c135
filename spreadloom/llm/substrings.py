"""Exact substring deduplication using the super-k-mer partitioning of genomic k-mer counters.

A window's minimiser is the minimum hash of its shorter n-grams, so identical windows always share a minimiser and
adjacent windows usually do. Consecutive windows with the same minimiser are shuffled to its bucket as one string, a
super-k-mer, and counted there by sorting their words. Hashes only route data, so collisions cause no false matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    expr,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from spreadloom.llm.frames import (
    ddl_to_arrow_schema,
    map_slices,
    row_key,
    iter_slices,
    stored,
    get_unused_column_name,
    with_computed_columns,
)
from spreadloom.llm.words import (
    TokenizedTexts,
    hash_strings,
    find_run_bounds,
    window_hashes,
    window_ranks,
)

_PACKED_SCHEMA = (
    "minimiser long, n_salts long, doc_id long, key long, start long, text string"
)
_WINDOW_COUNT_SCHEMA = (
    "doc_id long, key long, start long, stop long, n long, window string"
)


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    minimiser_words: int = 8,
    bucket_words: int = 20_000,
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, which holds the remaining words joined by single spaces.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere, in the same text or
    another. All occurrences are removed, including the first, so duplicate rows are all emptied. Texts shorter than
    ``window`` keep all their words, and null texts are treated as empty.
    """
    spans_df = find_repeated_spans(docs, window, minimiser_words, bucket_words)
    key_col = get_unused_column_name(docs, "_key")
    spans_col = get_unused_column_name(docs, "_spans")
    spans_by_key_df = spans_df.groupBy(col("key").alias(key_col)).agg(
        collect_set(struct("doc_id", "start", "stop")).alias(spans_col)
    )
    joined_df = docs.withColumn(key_col, row_key()).join(
        spans_by_key_df.hint("merge"), key_col, "left"
    )
    doc_spans = F.filter(
        spans_col, lambda span: span["doc_id"].eqNullSafe(col("doc_id"))
    )
    return with_computed_columns(
        joined_df,
        _remove_spans,
        "n_words long, n_removed long, kept_text string",
        doc_spans,
    ).drop(key_col, spans_col)


def find_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    minimiser_words: int = 8,
    bucket_words: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``key`` and the word range [``start``, ``stop``) for each span of repeated windows.

    Spans may overlap. Minimisers are counted first so that super-k-mers with a unique minimiser are never shuffled,
    which prunes most of them in a corpus with little duplication. Buckets larger than ``bucket_words`` are salted,
    and their window counts are then summed across salts. ``minimiser_words`` and ``bucket_words`` affect only
    performance.
    """
    if min(window, minimiser_words, bucket_words) < 1:
        raise ValueError("windows, minimisers and buckets need at least one word")
    splitter = _SuperKmerSplitter(window, min(minimiser_words, window))
    keyed_df = docs.select(col("doc_id").cast("long"), "text", row_key().alias("key"))

    occurrences_df = map_slices(
        keyed_df.drop("doc_id"),
        splitter.describe,
        "key long, minimiser long, n long, n_words long",
    )
    occurrences_df = stored(occurrences_df, "minimisers")
    totals_df = occurrences_df.groupBy("minimiser").agg(
        F.sum("n").alias("n"), F.sum("n_words").alias("n_words")
    )
    shared_minimisers_df = totals_df.where("n > 1").select(
        "minimiser", ceil(col("n_words") / bucket_words).alias("n_salts")
    )
    candidates_df = occurrences_df.join(
        stored(shared_minimisers_df, "shared-minimisers"), "minimiser"
    )
    candidates_by_key_df = candidates_df.groupBy("key").agg(
        expr("collect_set(struct(minimiser, n_salts)) AS wanted")
    )

    packed_df = map_slices(
        keyed_df.join(stored(candidates_by_key_df, "suspects").hint("merge"), "key"),
        splitter.pack,
        _PACKED_SCHEMA,
    )
    buckets_df = packed_df.repartition(
        "minimiser", pmod(xxhash64("key", "start"), "n_salts")
    )
    count_windows = partial(
        _count_bucket_windows,
        window=window,
        schema=ddl_to_arrow_schema(_WINDOW_COUNT_SCHEMA),
    )
    counts_df = buckets_df.sortWithinPartitions("minimiser").mapInArrow(
        count_windows, _WINDOW_COUNT_SCHEMA
    )
    # Confirmed duplicate spans have a null window and always pass the filter. Partition them by key to avoid skew.
    window_spec = Window.partitionBy("window", when(isnull("window"), col("key")))
    return (
        counts_df.withColumn("n", F.sum("n").over(window_spec))
        .where("n > 1")
        .drop("n", "window")
    )


@dataclass(frozen=True)
class _SuperKmerSplitter:
    window: int
    minimiser_words: int

    def describe(self, batch: pa.RecordBatch) -> dict:
        """Return one metadata row per super-k-mer, without text. ``n`` is 2 if its minimiser repeats within it."""
        words = TokenizedTexts.of(batch["text"])
        minimisers, starts, stops, has_repeat = self._split(words)
        keys = batch["key"].take(words.owners[starts])
        return {
            "key": keys,
            "minimiser": minimisers,
            "n": 1 + has_repeat,
            "n_words": stops - starts,
        }

    def pack(self, batch: pa.RecordBatch) -> dict:
        """Return the super-k-mers whose minimiser is in the ``wanted`` column, each as a single string."""
        words = TokenizedTexts.of(batch["text"])
        minimisers, starts, stops, _ = self._split(words)
        candidates = batch["wanted"].flatten()
        match_indices = pc.index_in(minimisers, candidates.field("minimiser"))
        is_candidate = np.asarray(match_indices.is_valid())
        return {
            "minimiser": minimisers[is_candidate],
            "n_salts": candidates.field("n_salts").take(match_indices.drop_null()),
            "text": words.phrases(starts[is_candidate], stops[is_candidate]),
            **_resolve_word_positions(batch, words, starts[is_candidate]),
        }

    def _split(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each super-k-mer's minimiser, start, stop, and whether the minimiser repeats within it."""
        hashes = window_hashes(
            hash_strings(words.vocabulary)[words.ids], self.minimiser_words
        ).view(np.int64)
        # Pack the position into the low 32 bits, so the sliding minimum breaks ties leftmost and carries its position.
        minima = hashes << 32 | np.arange(len(hashes))
        span_length = 1
        while (
            step := min(
                span_length, self.window - self.minimiser_words + 1 - span_length
            )
        ) > 0:
            minima = np.minimum(minima[:-step], minima[step:])
            span_length = span_length + step
        starts = words.window_starts(self.window)
        positions = minima[starts] & 0xFFFFFFFF
        first, last = find_run_bounds(hashes[positions], words.owners[starts])
        return (
            hashes[positions[first]],
            starts[first],
            starts[last] + self.window,
            positions[first] != positions[last],
        )


def _resolve_word_positions(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    positions: np.ndarray,
    offsets: np.ndarray | None = None,
) -> dict:
    """Map each batch position to its document and word index. ``offsets`` gives each text's start in its document."""
    row_indices = words.owners[positions]
    starts = (
        positions
        - words.bounds[row_indices]
        + (0 if offsets is None else offsets[row_indices])
    )
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "key": batch["key"].take(row_indices),
        "start": starts,
    }


def _count_bucket_windows(
    batches: Iterator[pa.RecordBatch], window: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within a bucket, plus a partial count for each distinct window of a salted bucket."""
    for batch in _rebatch_by_bucket(batches):
        words = TokenizedTexts.of(batch["text"])
        offsets = batch["start"].to_numpy()
        starts = words.window_starts(window)
        ranks = window_ranks(words.ids, window)[starts]
        counts = np.bincount(ranks)[ranks]

        repeated_starts = starts[counts > 1]
        first, last = find_run_bounds(
            repeated_starts - np.arange(len(repeated_starts)),
            words.owners[repeated_starts],
        )
        spans = _resolve_word_positions(batch, words, repeated_starts[first], offsets)
        spans |= {
            "stop": spans["start"] + last - first + window,
            "n": counts[counts > 1][first],
        }
        yield pa.record_batch(
            spans | {"window": pa.nulls(len(first), pa.string())}, schema
        )

        salted_indices = np.flatnonzero(
            batch["n_salts"].to_numpy()[words.owners[starts]] > 1
        )
        distinct_indices = salted_indices[
            np.unique(ranks[salted_indices], return_index=True)[1]
        ]
        for chunk in np.array_split(
            distinct_indices, len(distinct_indices) // 10_000 + 1
        ):
            spans = _resolve_word_positions(batch, words, starts[chunk], offsets)
            spans |= {"stop": spans["start"] + window, "n": counts[chunk]}
            yield pa.record_batch(
                spans
                | {"window": words.phrases(starts[chunk], starts[chunk] + window)},
                schema,
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by minimiser so that only salted buckets can be split across batches."""
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows = pa.concat_batches([*pending, batch[row_slice]])
            minimisers = rows["minimiser"].to_numpy()
            split_index = (
                len(rows)
                if rows["n_salts"][-1].as_py() > 1
                else np.searchsorted(minimisers, minimisers[-1])
            )
            pending = [rows[split_index:]]
            yield rows[:split_index]
    yield from pending


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = TokenizedTexts.of(texts)
    offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        offsets + spans.flatten().field(name).to_numpy() for name in ("start", "stop")
    )
    kept_words = words.where(~words.covered(starts, stops))
    kept_text = kept_words.phrases(kept_words.bounds[:-1], kept_words.bounds[1:])
    return {
        "n_words": words.counts,
        "n_removed": words.counts - kept_words.counts,
        "kept_text": kept_text,
    }
