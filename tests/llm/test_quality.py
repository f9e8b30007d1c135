"""Tests for quality filtering, using synthetic low-quality documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from spreadloom.llm import quality
from spreadloom.llm.corpus import read_corpus_table
from spreadloom.llm.isolation import IsolationForest
from tests.llm.support import make_documents, edge_case_rows, random_text, split_words
from tests.support import assert_same_rows, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"
BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_base_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_implementation(spark):
    texts = [
        "a b c d e",
        "a b c d e",
        "a a a a a a",
        "x\n\n \nx\nx \n \nx",
        "#1 <b> a|b 5%",
        "a b c d e f a b c d e",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = quality.with_statistics(make_documents(spark, rows)).select(
        "doc_id", *BASE_STAT_COLUMNS
    )
    assert_same_rows(
        result, [(doc_id, *compute_base_statistics(text)) for doc_id, text in rows]
    )


def test_base_rules_reject_documents_just_past_thresholds(spark):
    phrase = "a b c d e"
    texts = [
        random_text(9, 0),
        random_text(10, 0),
        f"{phrase} {random_text(40, 1)} {phrase}",
        f"{phrase} {random_text(39, 1)} {phrase}",
        None,
    ]
    result = quality.assess_quality(
        make_documents(spark, enumerate(texts)), make_df(spark, [], LABELS_SCHEMA)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result.select("doc_id", "base_failed", "kept"))
    ] == [(failed, not failed) for failed in (True, False, False, True, True)]


def test_anomaly_score_increases_with_distance_beyond_training_range():
    forest = IsolationForest.fit(
        np.random.default_rng(0).normal(size=(1000, 2)), margin=0.01
    )
    scores = forest.scores(np.array([[0.0, 0.0], [2.0, 0.0], [6.0, 0.0], [60.0, 0.0]]))
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5 < scores[2] < 1


def test_labels_determine_whether_outliers_are_filtered(spark):
    normal_rows = [(doc_id, random_text(80, doc_id)) for doc_id in range(300)]
    uppercase_rows = [
        (doc_id, random_text(80, doc_id).upper()) for doc_id in range(300, 304)
    ]
    docs = make_documents(spark, normal_rows + uppercase_rows + edge_case_rows())

    def get_retained_ids(*extra_labels: tuple) -> set[int]:
        labels = [(doc_id, 1) for doc_id in range(200)] + [
            (None, 0),
            (5, None),
            (999, 0),
            *extra_labels,
        ]
        filtered = quality.filter_by_quality(
            docs, make_df(spark, labels, LABELS_SCHEMA)
        )
        assert filtered.columns == docs.columns
        return {doc_id for (doc_id,) in collect_sorted_rows(filtered.select("doc_id"))}

    assert get_retained_ids((300, 0), (301, 0), (301, 1)) == {*range(300), None, -6, -9}
    assert get_retained_ids((300, 1)) == {*range(304), None, -6, -9}


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = quality.assess_quality(docs, labels.where("doc_id % 2 = 0")).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        collect_sorted_rows(
            predictions.selectExpr("quality", "double(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.95


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.filter_by_quality(
            make_documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
        ).count()
        == 0
    )
