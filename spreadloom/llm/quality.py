"""Quality filtering with fixed length and repetition thresholds, and an isolation forest over text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    floor,
    lit,
    struct,
)

from spreadloom.llm.frames import collect_bounded_sample, stored, with_computed_columns
from spreadloom.llm.isolation import IsolationForest
from spreadloom.llm.words import (
    TokenizedTexts,
    byte_lengths,
    pair_ranks,
    prefix_sums,
    window_ranks,
)
from spreadloom.operators.joins import MAX_BROADCAST_ROWS

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_upper_words",
    "n_letterless_words",
    "n_short_words",
    "n_doubled_words",
)
# Numerator -> denominator for each of the isolation forest's ratio features.
_RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_punctuation": "word_chars",
    "n_words": "word_chars",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_upper_words": "n_words",
    "n_letterless_words": "n_words",
    "n_short_words": "n_words",
    "n_doubled_words": "n_words",
}
# A ratio within this margin of the good documents' values is not anomalous, even if those have zero variance.
_MARGIN = 0.02
_MIN_FITTED_ROWS = 8
_UNCALIBRATED_THRESHOLD = 0.7
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Documents that score ``threshold`` or more are rejected. Without a forest, every document scores 0."""

    forest: IsolationForest | None
    threshold: float


def assess_quality(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed``, ``anomaly_score`` and ``kept`` for each input row.

    ``labels`` maps some ``doc_id`` values to a ``quality`` of 1 (good) or 0. Null or empty text has all-zero statistics
    and fails the base rules. Duplicate rows are preserved and get the same prediction.
    """
    statistics = stored(
        with_statistics(docs.select("doc_id", "text")).drop("text"), "rule-statistics"
    )
    return with_quality_predictions(
        statistics, _fit(statistics, statistics, labels, sample_size)
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`assess_quality` keeps. Scoring is map-side, so no text is shuffled."""
    model = fit_quality_model(docs, labels, sample_size)
    packed_df = docs.select(struct("*").alias("row"), "text")
    return (
        with_quality_predictions(with_statistics(packed_df), model)
        .where("kept")
        .select("row.*")
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`STATISTICS` columns, computed over each document's full text.

    ``word_chars`` counts code points. Blank lines are ignored, and ``n_dup_lines`` counts duplicates of an earlier
    line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    return with_computed_columns(
        docs, _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Fit the forest on at most ``sample_size`` good rows, and calibrate the threshold on all labelled rows.

    Only rows that pass the base rules are used. Null labels are ignored, and conflicts resolve to the lowest label.
    With too few good rows the forest is fitted on all rows instead. If there are still too few, no forest is fitted.
    """
    all_docs = examples = docs.select("doc_id", "text")
    # If the labels are too large to broadcast, they are joined after all rows have been reduced to their statistics.
    if labels.count() <= MAX_BROADCAST_ROWS:
        examples = all_docs.join(
            broadcast(labels.select("doc_id")), "doc_id", "left_semi"
        )
    return _fit(
        with_statistics(examples), with_statistics(all_docs), labels, sample_size
    )


def with_quality_predictions(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly_score`` and ``kept`` to a DataFrame that has the statistics columns."""
    score = (
        _compute_anomaly_score(model.forest, _build_ratio_features())
        if model.forest
        else lit(0.0)
    )
    scored = statistics.withColumns(
        {"base_failed": _fails_base_rules(), "anomaly_score": score}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") < model.threshold)
    )


def _fit(
    example_statistics: DataFrame,
    all_statistics: DataFrame,
    labels: DataFrame,
    sample_size: int,
) -> QualityModel:
    """Fit the model. ``example_statistics`` must cover at least the labelled rows, and ``all_statistics`` every row."""

    def select_valid_features(statistics: DataFrame) -> DataFrame:
        return statistics.where(~_fails_base_rules()).select(
            "doc_id", _build_ratio_features().alias("shares")
        )

    resolved_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("min(quality) > 0 AS good"))
    )
    labelled = stored(
        select_valid_features(example_statistics).join(resolved_labels, "doc_id"),
        "labelled-statistics",
    )
    if forest := _fit_isolation_forest(labelled.where("good"), sample_size):
        return QualityModel(forest, _select_threshold(labelled, forest))
    return QualityModel(
        _fit_isolation_forest(select_valid_features(all_statistics), sample_size),
        _UNCALIBRATED_THRESHOLD,
    )


def _fails_base_rules() -> Column:
    return expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _build_ratio_features() -> Column:
    # Smooth the denominator by 5 so that one unusual word or line in a short text does not inflate the ratio.
    return array(
        *[
            col(numerator) / (col(denominator) + 5)
            for numerator, denominator in _RATIO_DENOMINATORS.items()
        ]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(_RATIO_DENOMINATORS))


def _fit_isolation_forest(df: DataFrame, sample_size: int) -> IsolationForest | None:
    sample = collect_bounded_sample(df, sample_size)
    return (
        IsolationForest.fit(_to_feature_matrix(sample["shares"]), _MARGIN)
        if len(sample) >= _MIN_FITTED_ROWS
        else None
    )


def _compute_anomaly_score(forest: IsolationForest, features: Column) -> Column:
    def score_batch(batch: pa.Array) -> pa.Array:
        chunks = np.array_split(_to_feature_matrix(batch), len(batch) // 1000 + 1)
        return pa.array(np.concatenate([forest.scores(chunk) for chunk in chunks]))

    return arrow_udf(score_batch, "double")(features)


def _select_threshold(labelled: DataFrame, forest: IsolationForest) -> float:
    """Return the median of the thresholds that misclassify the fewest rows."""
    binned = labelled.select(
        floor(_compute_anomaly_score(forest, col("shares")) * _SCORE_BINS).alias("bin"),
        "good",
    )
    gains = np.zeros(_SCORE_BINS + 1, np.int64)
    for score_bin, gain in (
        binned.groupBy("bin").agg(expr("sum(if(good, 1, -1))")).collect()
    ):
        gains[score_bin] = gain
    cumulative_gains = prefix_sums(gains)
    best_bins = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_BINS


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    vocabulary_statistics = {
        "word_chars": lengths,
        "n_symbols": _count_ascii(vocabulary, SYMBOLS),
        "n_punctuation": _count_ascii(vocabulary, string.punctuation),
        "n_upper_words": np.asarray(pc.utf8_is_upper(vocabulary)) & (lengths > 1),
        "n_letterless_words": ~np.asarray(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_short_words": lengths <= 3,
    }
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": words.sums(_in_repeated_window(words)),
        "n_doubled_words": words.sums(repeats_previous),
        **{
            name: words.sums(values[words.ids])
            for name, values in vocabulary_statistics.items()
        },
        **_compute_line_statistics(texts),
    }


def _count_ascii(strings: pa.StringArray, characters: str) -> np.ndarray:
    offsets = prefix_sums(byte_lengths(strings))
    is_match = np.isin(
        np.frombuffer(strings.buffers()[2], np.uint8, offsets[-1]),
        list(characters.encode()),
    )
    return np.diff(prefix_sums(is_match)[offsets])


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_ids = pair_ranks(
        words.owners[starts], window_ranks(words.ids, REPEAT_WINDOW)[starts]
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return words.covered(repeated_starts, repeated_starts + REPEAT_WINDOW)


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = byte_lengths(pc.ascii_trim_whitespace(raw_lines.values)) > 0
    lines = TokenizedTexts(raw_lines.values, raw_lines.offsets.to_numpy()).where(
        has_word
    )
    distinct_counts = np.bincount(
        np.unique(lines.owners << 32 | lines.ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": lines.counts, "n_dup_lines": lines.counts - distinct_counts}
