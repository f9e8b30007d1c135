"""Detect exact and fuzzy benchmark matches in training text by seeding on rare n-grams, then aligning locally.

Words are lowercased and stripped of non-alphanumeric characters before comparison. Words left empty are skipped and
do not count towards word positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from spreadloom.llm.frames import (
    join_documents,
    map_slices,
    row_key,
    stored,
    with_computed_columns,
    with_struct_fields,
)
from spreadloom.llm.words import (
    TokenizedTexts,
    byte_lengths,
    hash_strings,
    prefix_sums,
    find_run_bounds,
    window_hashes,
)
from spreadloom.operators.joins import broadcast_if_small

MATCH, MISMATCH, GAP = 2, -1, -1
# Caps each Bloom filter at 32 MB. An overloaded filter just passes more false positives to the exact join.
_MAX_FILTER_CELLS = 1 << 22
_PASSAGE_SCHEMA = "doc_id long, key long, offset long, words array<long>, hits array<struct<pos long, gram long>>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seed n-grams and accepting alignments as matches."""

    seed_words: int = 3
    # Given the corpus word frequencies, a seed occurs by chance at most once per 2 ** min_seed_bits positions.
    min_seed_bits: float = 24.0
    # N-grams that appear in more items than this are treated as benchmark boilerplate.
    max_items_per_seed: int = 20
    # Always use this many of an item's rarest n-grams as seeds, regardless of the thresholds above.
    min_seeds: int = 8
    # A match must reach this fraction of the exact-match score, or the score of sure_words exactly matching words.
    min_similarity: float = 0.5
    sure_words: int = 25
    # A match must also reach the score of this many exactly matching words. Shorter items must match exactly.
    min_words: int = 8
    # An exact run of this many words is a match regardless of item length, unless it overlaps a boilerplate phrase.
    run_words: int = 13
    # A boilerplate phrase has this many words and appears in more than max_items_per_seed items.
    phrase_words: int = 8


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the passages in ``docs`` that match a benchmark item (``item_id``, ``text``).

    Columns: ``doc_id``, ``key``, ``item_id``, the Smith-Waterman ``score``, ``similarity`` (fraction of the
    exact-match score), and the word range [``start``, ``stop``) in the document. Items with identical words are
    deduplicated, keeping the lowest id. Null texts and items shorter than a seed never match. Duplicate rows are
    reported once. A verbatim excerpt of ``run_words`` words also matches, however little of the item it covers.

    Texts are scanned twice and never shuffled. Only passages around seeds are shuffled, and identical passages are
    aligned once.
    """
    width = config.seed_words
    widths = {
        "grams": width,
        "phrases": config.phrase_words,
        "excerpts": config.run_words,
    }
    ddl = ", ".join(f"{name} array<long>" for name in ("words", *widths))
    encoded = with_computed_columns(
        benchmark.select("item_id", "text"), partial(_encode_items, widths=widths), ddl
    )
    deduped = (
        encoded.where("size(grams) > 0")
        .groupBy("words", *widths)
        .agg(F.min("item_id").alias("item_id"))
    )
    items = stored(
        deduped.selectExpr("*", "xxhash64(words) AS item", "size(words) AS length"),
        "benchmark-items",
    )
    seeds = _find_rare_seeds(docs, items, config).withColumn("is_excerpt", lit(False))
    seeds = stored(
        seeds.unionByName(
            _find_excerpt_seeds(items, config).withColumn("is_excerpt", lit(True))
        ),
        "seeds",
    )

    # The gap penalty is half the match score, so a matching passage is at most twice as long as its item.
    margin = 2 * (items.agg(F.max("length")).first()[0] or 0)
    may_be_seed = _build_bloom_filter(seeds, "gram")
    extract = partial(
        _extract_passages,
        widths=(width, config.run_words),
        margin=margin,
        may_be_seed=may_be_seed,
    )
    keyed_docs = docs.select(col("doc_id").cast("long"), row_key().alias("key"), "text")
    passages = map_slices(keyed_docs, extract, _PASSAGE_SCHEMA)
    passages = stored(
        passages.withColumn("passage", xxhash64("words")), "seeded-passages"
    )

    matches = stored(
        _align_candidates(passages, seeds, items, config), "aligned-passages"
    )
    doc_matches = (
        passages.select("doc_id", "key", "offset", "passage")
        .distinct()
        .join(matches, "passage")
    )
    return doc_matches.selectExpr(
        "doc_id",
        "key",
        "item_id",
        "score",
        "similarity",
        "offset + start AS start",
        "offset + stop AS stop",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and the best match's columns (or nulls) per input row.

    The best match has the highest similarity. Ties are broken by highest score, then by highest ``item_id``.
    """
    match_struct = struct("similarity", "score", "item_id", "start", "stop")
    by_row = find_benchmark_matches(docs, benchmark, config).groupBy(
        struct("doc_id", "key").alias("row")
    )
    match_stats = by_row.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max(match_struct).alias("best"),
    )
    doc_keys = docs.select(
        struct(
            col("doc_id").cast("long").alias("doc_id"), row_key().alias("key")
        ).alias("row")
    )
    return doc_keys.join(match_stats, "row", "left").selectExpr(
        "row.doc_id",
        "best IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that do not match any benchmark item."""
    return join_documents(
        docs, find_benchmark_matches(docs, benchmark, config), "left_anti"
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and stop in the passage. Ties go to the shorter range."""
    # Pack the score into the high 32 bits and the alignment start into the low 32, so taking a max propagates both.
    zero_row = np.arange(len(passage) + 1)
    gap_penalties = zero_row * GAP << 32
    row, best = zero_row, (0, 0, 0)
    for word in item:
        cells = np.maximum(zero_row, row + (GAP << 32))
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        stop = int(row.argmax())
        score, start = divmod(int(row[stop]), 1 << 32)
        if score > best[0]:
            best = score, start, stop
    return best


def _find_rare_seeds(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``gram``, ``item`` and ``length`` for the n-grams that are unlikely to occur by chance.

    Rarity is estimated from corpus-wide unigram frequencies. Using the n-gram's own count would discard the seeds
    of the most heavily leaked items.
    """
    tokens = items.select("item", "length", posexplode(arrays_zip("words", "grams")))
    tokens = tokens.selectExpr(
        "item", "length", "pos", "col.words AS word", "col.grams AS gram"
    )
    count_words = partial(
        _count_words, may_be_wanted=_build_bloom_filter(tokens, "word")
    )
    partial_counts = map_slices(docs.select("text"), count_words, "word long, n long")
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    # Pad the total word count, since rarity estimates from a small corpus are unreliable.
    total_words = (word_counts.agg(F.sum("n")).first()[0] or 0) + 100_000

    ngram_window = (
        Window.partitionBy("item").orderBy("pos").rowsBetween(0, config.seed_words - 1)
    )
    surprisal = F.round(
        F.sum(log2(total_words / (zeroifnull("n") + 1))).over(ngram_window), 6
    )
    scored = tokens.join(word_counts, "word", "left").select(
        "gram", "item", "length", surprisal.alias("bits")
    )
    ngrams = stored(scored.where("gram IS NOT NULL").distinct(), "item-grams")
    boilerplate = (
        ngrams.groupBy("gram").count().where(col("count") > config.max_items_per_seed)
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(
            asc_nulls_first("count"), desc("bits"), "gram"
        )
    )
    is_rare = isnull("count") & (col("bits") >= config.min_seed_bits)
    ranked = ngrams.join(boilerplate, "gram", "left").withColumn("rank", rank)
    return ranked.where(is_rare | (col("rank") <= config.min_seeds)).select(
        "gram", "item", "length"
    )


def _find_excerpt_seeds(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``gram``, ``item`` and ``length`` for excerpts that do not overlap boilerplate, regardless of rarity."""
    ngrams = items.select(
        "item", "length", posexplode(arrays_zip("phrases", "excerpts"))
    )
    ngrams = ngrams.selectExpr(
        "item", "length", "pos", "col.phrases AS phrase", "col.excerpts AS gram"
    )
    phrase_counts = ngrams.select("phrase", "item").distinct().groupBy("phrase").count()
    boilerplate = broadcast_if_small(
        phrase_counts.where(col("count") > config.max_items_per_seed)
    )
    item_window = Window.partitionBy("item").orderBy("pos")
    overlap_count = count("count").over(
        item_window.rowsBetween(1 - config.phrase_words, config.run_words - 1)
    )
    with_overlaps = ngrams.join(boilerplate, "phrase", "left").withColumn(
        "n_common", overlap_count
    )
    return (
        with_overlaps.where("gram IS NOT NULL AND n_common = 0")
        .select("gram", "item", "length")
        .distinct()
    )


def _align_candidates(
    passages: DataFrame, seeds: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Align each distinct (passage, item) pair in the region around its shared seeds and return the matches."""
    hits = passages.select("passage", inline("hits")).join(
        broadcast_if_small(seeds), "gram"
    )
    candidates = hits.groupBy("passage", "item").agg(
        expr("int(greatest(min(pos - 2 * length), 0)) AS low"),
        expr("int(max(pos + 2 * length)) AS high"),
        expr("bool_or(is_excerpt) AS has_excerpt"),
    )
    regions = candidates.join(
        passages.select("passage", "words").distinct(), "passage"
    ).selectExpr(
        "passage",
        "item",
        "low",
        "has_excerpt",
        "slice(words, low + 1, high - low) AS around",
    )

    def align(item_words: pa.Array, passage_words: pa.Array) -> pa.Array:
        pairs = zip(
            item_words.to_numpy(zero_copy_only=False),
            passage_words.to_numpy(zero_copy_only=False),
        )
        results = np.array([smith_waterman(*pair) for pair in pairs], np.int64).reshape(
            -1, 3
        )
        return pa.StructArray.from_arrays(list(results.T), ["score", "start", "stop"])

    alignment = arrow_udf(align, "score long, start long, stop long")("words", "around")
    aligned = with_struct_fields(
        regions.join(items, "item"), alignment, ["score", "start", "stop"]
    )
    length = col("length")
    required_words = least(length * config.min_similarity, lit(config.sure_words))
    meets_threshold = col("score") >= MATCH * greatest(
        required_words, least(length, lit(config.min_words))
    )
    matches = aligned.where(meets_threshold | col("has_excerpt"))
    similarity = f"score / ({MATCH} * length) AS similarity"
    return matches.selectExpr(
        "passage",
        "item_id",
        "score",
        similarity,
        "low + start AS start",
        "low + stop AS stop",
    )


def _build_bloom_filter(
    rows: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a blocked Bloom filter of the column's hashes and return a membership test with few false positives."""
    n_cells = min(16 << rows.count().bit_length(), _MAX_FILTER_CELLS)
    shifts = (32, 40, 48, 56)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))" for shift in shifts
    )
    cell_masks = (
        rows.groupBy(col(column).bitwiseAND(n_cells - 1))
        .agg(expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    broadcast_cells = rows.sparkSession.sparkContext.broadcast(cells)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bits = broadcast_cells.value[hashes & n_cells - 1]
        return (
            np.bitwise_and.reduce([bits >> (hashes >> shift & 63) for shift in shifts])
            & 1
            > 0
        )

    return might_contain


def _hash_normalized_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words that contain a letter or digit, and their hashes ignoring case and punctuation."""
    words = TokenizedTexts.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    is_nonempty = (byte_lengths(normalized) > 0)[words.ids]
    return (
        words.where(is_nonempty),
        hash_strings(normalized).view(np.int64)[words.ids[is_nonempty]],
    )


def _hash_ngrams(
    words: TokenizedTexts, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = words.window_starts(width)
    return starts, window_hashes(hashes.view(np.uint64), width).view(np.int64)[starts]


def _encode_items(texts: pa.Array, widths: dict[str, int]) -> dict[str, pa.Array]:
    words, hashes = _hash_normalized_words(texts)
    encoded = {"words": pa.ListArray.from_arrays(words.bounds, hashes)}
    for name, width in widths.items():
        starts, ngrams = _hash_ngrams(words, hashes, width)
        encoded[name] = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), ngrams
        )
    return encoded


def _count_words(
    rows: pa.RecordBatch, may_be_wanted: Callable
) -> dict[str, np.ndarray]:
    """Count the words that pass ``may_be_wanted``. All others are grouped under hash 0 to preserve the total."""
    hashes = _hash_normalized_words(rows["text"])[1]
    words, counts = np.unique(
        np.where(may_be_wanted(hashes), hashes, 0), return_counts=True
    )
    return {"word": words, "n": counts}


def _extract_passages(
    rows: pa.RecordBatch, widths: tuple[int, ...], margin: int, may_be_seed: Callable
) -> dict:
    """Extract the passages within ``margin`` words of a seed, each with its ``hits`` as (position, n-gram) pairs."""
    words, hashes = _hash_normalized_words(rows["text"])
    starts, ngrams = map(
        np.concatenate, zip(*(_hash_ngrams(words, hashes, width) for width in widths))
    )
    hit_idx = np.flatnonzero(may_be_seed(ngrams))
    hit_idx = hit_idx[np.argsort(starts[hit_idx], kind="stable")]
    hits = starts[hit_idx]
    doc_idx = words.owners[starts[hit_idx]]
    lows = np.maximum(hits - margin, words.bounds[doc_idx])
    highs = np.minimum(hits + margin, words.bounds[doc_idx + 1])
    word_idx = np.flatnonzero(words.covered(lows, highs))
    first, last = find_run_bounds(
        word_idx - np.arange(len(word_idx)), words.owners[word_idx]
    )
    passage_starts = word_idx[first]
    doc_idx = words.owners[word_idx[first]]
    hit_bounds = np.append(np.searchsorted(hits, passage_starts), len(hits))
    positions = hits - np.repeat(passage_starts, np.diff(hit_bounds))
    hit_structs = pa.StructArray.from_arrays(
        [positions, ngrams[hit_idx]], ["pos", "gram"]
    )
    return {
        "doc_id": rows["doc_id"].take(doc_idx),
        "key": rows["key"].take(doc_idx),
        "offset": passage_starts - words.bounds[doc_idx],
        "words": pa.ListArray.from_arrays(
            prefix_sums(last - first + 1), hashes[word_idx]
        ),
        "hits": pa.ListArray.from_arrays(hit_bounds, hit_structs),
    }
