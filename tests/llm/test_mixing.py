from __future__ import annotations

import re
from collections import Counter

import pytest

from spreadloom.llm import mixing
from tests.llm.support import make_documents, edge_case_rows, split_words
from tests.support import assert_same_rows, make_df, collect_sorted_rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
SOURCES_SCHEMA = "source string, source_size long, weight double"


def compute_default_targets(docs):
    return mixing.with_targets(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(docs))
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "s10", "s2", "\uffff", "😀", None]
    sources = make_df(
        spark,
        [(name, 1) for name in reversed(names)],
        "source string, source_size long",
    )
    weights = dict(
        collect_sorted_rows(
            mixing.with_cyclic_weights(sources).select("source", "weight")
        )
    )
    assert [weights[name] for name in names] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of the 1200 total, "c" is capped at 30. That raises "b" from 400 to 780, over its 450 cap, so "a" gets the rest.
    sources = [
        ("a", 1000, 1.0),
        ("b", 150, 2.0),
        ("c", 10, 3.0),
        ("empty", 0, 5.0),
        ("unwanted", 40, None),
    ]
    targets = mixing.with_targets(make_df(spark, sources, SOURCES_SCHEMA)).select(
        "source", "target", "rate"
    )
    expected = [
        ("a", 720.0, 0.72),
        ("b", 450.0, 3.0),
        ("c", 30.0, 3.0),
        ("empty", 0.0, 0.0),
        ("unwanted", 0.0, 0.0),
    ]
    assert_same_rows(targets, expected)


def test_sampling_approximates_targets_and_is_deterministic_per_seed(spark):
    docs = make_documents(
        spark,
        [
            (doc_id, "w " * (doc_id % 7), "aaabc"[doc_id % 5])
            for doc_id in range(20_000)
        ],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    targets = compute_default_targets(docs)
    mixed = mixing.mix(docs, targets)
    expected_sizes = dict(collect_sorted_rows(targets.select("source", "target")))
    assert dict(
        collect_sorted_rows(mixing.compute_source_sizes(mixed))
    ) == pytest.approx(expected_sizes, rel=0.04)
    assert set(
        collect_sorted_rows(
            mixing.with_copy_counts(docs, targets).select("source", "copies")
        )
    ) == {("a", 0), ("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 3)}
    assert collect_sorted_rows(mixed) == collect_sorted_rows(
        mixing.mix(docs.repartition(7), targets)
    )
    assert collect_sorted_rows(mixed) != collect_sorted_rows(
        mixing.mix(docs, targets, seed=1)
    )


def test_edge_case_rows_are_sized_and_mixed_unchanged_without_python_udfs(
    spark, capsys
):
    rows = [(*row, None if i % 2 else "a") for i, row in enumerate(edge_case_rows())]
    docs = make_documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    sizes = {
        name: sum(len(split_words(text)) for _, text, source in rows if source == name)
        for name in ("a", None)
    }
    targets = compute_default_targets(docs)
    assert dict(collect_sorted_rows(targets.select("source", "source_size"))) == sizes

    mixed = mixing.mix(docs, targets)
    expected = Counter()
    for *row, copies in collect_sorted_rows(
        mixing.with_copy_counts(docs, targets).select(
            "doc_id", "text", "source", "copies"
        )
    ):
        expected[*row, "extra"] += copies
    assert mixed.columns == docs.columns
    assert (
        Counter(collect_sorted_rows(mixed.select("doc_id", "text", "source", "rate")))
        == expected
    )
    mixed.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [], DOCS_WITH_SOURCE_SCHEMA)
    assert mixing.mix(docs, compute_default_targets(docs)).count() == 0
