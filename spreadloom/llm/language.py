"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: each cell holds one bit per language, so a single lookup returns a bitmask of all
languages that contain an n-gram. The predicted language is the one that matches the most n-grams in the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from spreadloom.llm.frames import map_slices, stored, with_computed_columns
from spreadloom.llm.words import (
    TokenizedTexts,
    concat_ranges,
    prefix_sums,
    mix_bits,
    window_hashes,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 3, 4)
MAX_LANGUAGES = 256
_N_PROBES = 3
_NGRAM_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, most frequent language first. Bit ``i`` of each cell maps to ``languages[i]``."""

    languages: list[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one bitmask row per hashed n-gram, marking the languages that may contain it."""
        return np.bitwise_and.reduce(
            self.cells.take(_compute_probe_indices(ngrams, len(self.cells)), axis=0)
        )


def fit_language_filters(
    docs: DataFrame,
    n_cells: int = 1 << 21,
    min_freq: float = 2e-6,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Fit the filters on the ``text`` and ``lang`` columns. Rows with a null in either contribute no n-grams.

    In large corpora, documents often quote other languages. An n-gram is therefore added to a filter only if its
    relative frequency in that language is at least ``min_freq``, and at least ``min_ratio`` times its highest
    relative frequency in any language. This limits each filter to ``1 / min_freq`` entries. The model uses
    ``n_cells`` bits per language and supports up to 256 languages.
    """
    labelled = docs.select("text", "lang").where("lang IS NOT NULL")
    doc_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in doc_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    partial_counts = map_slices(
        labelled,
        lambda batch: _count_ngrams(batch, languages),
        "lang_no long, gram long, n long",
    )
    counts = stored(
        partial_counts.groupBy("lang_no", "gram").agg(F.sum("n").alias("n")),
        "gram-counts",
    )
    totals = dict(counts.groupBy("lang_no").sum("n").collect())
    total = lit([float(totals.get(lang_no, 0)) for lang_no in range(len(languages))])[
        col("lang_no").cast("int")
    ]
    frequent = counts.withColumn("share", col("n") / total).where(
        col("share") >= min_freq
    )
    with_max_freq = frequent.withColumn(
        "top_share", F.max("share").over(Window.partitionBy("gram"))
    )
    selected = with_max_freq.where(col("share") >= min_ratio * col("top_share")).select(
        "lang_no", "gram"
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(n_cells, bool)
        bits[
            _compute_probe_indices(ngrams["gram"].to_numpy().view(np.uint64), n_cells)
        ] = True
        return pa.table(
            {"lang_no": ngrams["lang_no"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = sorted(
        selected.groupBy("lang_no")
        .applyInArrow(build_filter, "lang_no long, bits binary")
        .collect()
    )
    cells = np.zeros((n_cells, (len(filters) + 7) // 8), np.uint8)
    fp_rates = np.zeros(len(filters))
    for bit, (_, packed) in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=n_cells)
        cells[:, bit // 8] |= bits << bit % 8
        fp_rates[bit] = bits.mean() ** _N_PROBES
    return LanguageFilters(
        [languages[lang_no] for lang_no, _ in filters], cells, fp_rates
    )


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from the full ``text`` and no other column.

    The score is the fraction of the text's n-grams found in the language's filter, corrected for false positives.
    Ties go to the more frequent language. The result is ``und`` with score 0 if the text is null or has no letters,
    or if the model contains no languages.
    """
    broadcast_cells = docs.sparkSession.sparkContext.broadcast(filters.cells)
    languages = filters.languages
    fp_rates = filters.false_positive_rates

    def predict(texts: pa.Array) -> dict:
        return _predict(
            texts, LanguageFilters(languages, broadcast_cells.value, fp_rates)
        )

    return with_computed_columns(docs, predict, "lang_pred string, score double")


def _hash_char_ngrams(vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each word's lowercased, space-padded letters. Return the hashes and their word indices."""
    normalized = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " "), " "
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(normalized)], normalized), "  "
    )[0].as_py()
    code_points = np.frombuffer(f" {joined} ".encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(normalized).to_numpy() + 2
    word_starts = prefix_sums(lengths)[:-1]
    hashes, word_idx = [], []
    for width in NGRAM_LENGTHS:
        skipped_padding = int(width == 1)
        counts = np.maximum(lengths - width + 1 - 2 * skipped_padding, 0)
        hashes.append(
            window_hashes(code_points, width)[
                concat_ranges(word_starts + skipped_padding, counts)
            ]
        )
        word_idx.append(np.repeat(np.arange(len(normalized)), counts))
    return np.concatenate(hashes), np.concatenate(word_idx)


def _compute_probe_indices(ngrams: np.ndarray, n_cells: int) -> np.ndarray:
    offsets = np.arange(_N_PROBES, dtype=np.uint64)[:, None] * mix_bits(ngrams)
    return (((ngrams + offsets) >> 32) * np.uint64(n_cells) >> 32).view(np.int64)


def _count_ngrams(batch: pa.RecordBatch, languages: list[str]) -> dict[str, np.ndarray]:
    parts = []
    for language in batch["lang"].unique():
        words = TokenizedTexts.of(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        hashes, word_idx = _hash_char_ngrams(words.vocabulary)
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), np.bincount(words.ids)[word_idx]
        ).astype(np.int64)
        parts.append(
            [
                np.full(len(counts), languages.index(language.as_py())),
                encoded.dictionary.to_numpy(),
                counts,
            ]
        )
    return dict(zip(("lang_no", "gram", "n"), np.concatenate(parts, axis=1)))


def _predict(texts: pa.Array, filters: LanguageFilters) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    hashes, word_idx = _hash_char_ngrams(words.vocabulary)
    masks = np.concatenate(
        [
            filters.masks(batch)
            for batch in np.array_split(hashes, len(hashes) // _NGRAM_BATCH_SIZE + 1)
        ]
    )

    def count_per_text(ngram_word_idx: np.ndarray) -> np.ndarray:
        return words.sums(
            np.bincount(ngram_word_idx, minlength=len(words.vocabulary))[words.ids]
        )

    ngram_counts = np.maximum(count_per_text(word_idx), 1)
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    scores = np.full((len(filters.languages) + 1, len(texts)), -np.inf)
    for bit, fp_rate in enumerate(filters.false_positive_rates):
        hit_rate = (
            count_per_text(word_idx[masks[:, bit // 8] >> bit % 8 & 1 > 0])
            / ngram_counts
        )
        scores[bit + 1, has_letter] = ((hit_rate - fp_rate) / max(1 - fp_rate, 1e-9))[
            has_letter
        ]
    labels = pa.array([UNDETERMINED, *filters.languages])
    return {
        "lang_pred": labels.take(scores.argmax(axis=0)),
        "score": scores.max(axis=0).clip(0, 1),
    }
