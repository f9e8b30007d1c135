"""Decontamination tests using synthetic benchmark items and edited copies of them."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from spreadloom.llm import decontamination
from spreadloom.llm.decontamination import smith_waterman
from tests.llm.support import make_documents, edge_case_rows, random_text
from tests.support import make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
ITEM_WORDS = random_text(40, 1).split()
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_on_full_passage_and_returned_span(
    item, passage
):
    score, start, stop = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:stop])
    )


def test_matches_edited_copies_but_not_shared_phrases(spark):
    passages = [
        ITEM_WORDS,
        [f"“{word.upper()},”" for word in ITEM_WORDS],
        ["changed" if i % 4 == 3 else word for i, word in enumerate(ITEM_WORDS)],
        ITEM_WORDS[:10] + ["put", "in"] + ITEM_WORDS[10:25] + ITEM_WORDS[28:],
        ITEM_WORDS[:12],
        sorted(ITEM_WORDS),
    ]
    rows = [
        (i, f"{random_text(100, i + 9)} {' '.join(words)} {random_text(9, 0)}")
        for i, words in enumerate(passages)
    ]
    matches = decontamination.find_benchmark_matches(
        make_documents(spark, rows),
        make_df(spark, [(7, " ".join(ITEM_WORDS))], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(matches.drop("key")) == [
        (0, 7, 80, 1.0, 100, 140),
        (1, 7, 80, 1.0, 100, 140),
        (2, 7, 51, 51 / 80, 100, 139),
        (3, 7, 69, 69 / 80, 100, 139),
    ]


def test_flags_frequently_leaked_item_and_ignores_boilerplate(spark):
    prompt = "which of the following answers is the right one"
    items = [(item_id, f"{prompt} {random_text(20, item_id)}") for item_id in range(30)]
    rows = [
        (
            doc_id,
            f"{random_text(30, -doc_id - 1)} {prompt if doc_id % 3 else items[4][1]}",
        )
        for doc_id in range(3000)
    ]
    flagged = decontamination.flag_contaminated(
        make_documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(flagged.select("doc_id", "n_items", "item_id")) == [
        (doc_id, 0, None) if doc_id % 3 else (doc_id, 1, 4) for doc_id in range(3000)
    ]


def test_verbatim_excerpt_matches_regardless_of_item_length_unless_boilerplate(spark):
    prompt = random_text(15, -1)
    common_words = random_text(13, -2).split()
    items = [(item_id, f"{prompt} {random_text(60, item_id)}") for item_id in range(30)]
    items.append(
        (30, f"{random_text(30, 30)} {' '.join(common_words)} {random_text(30, 31)}")
    )
    item_words = random_text(60, 4).split()
    passages = [
        item_words[20:33],
        item_words[:24],
        common_words,
        item_words[20:32],
        [prompt, item_words[0]],
        sorted(common_words * 3000),
    ]
    rows = [
        (i, f"{random_text(10, -i - 9)} {' '.join(words)} {random_text(9, -3)}")
        for i, words in enumerate(passages)
    ]
    matches = decontamination.find_benchmark_matches(
        make_documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    matched_spans = matches.select("doc_id", "item_id", "start", "stop")
    assert collect_sorted_rows(matched_spans) == [
        (0, 4, 10, 23),
        (1, 4, 10, 34),
        (2, 30, 10, 23),
    ]


def test_handles_edge_case_documents_and_items(spark):
    end_of_long_text = " ".join(dict(edge_case_rows())[-6].split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, random_text(50, -7)),
        (5, end_of_long_text),
        *[(6, random_text(50, -9))] * 2,
    ]
    docs = make_documents(spark, edge_case_rows())
    benchmark = make_documents(spark, items, ITEMS_SCHEMA)
    flagged = decontamination.flag_contaminated(docs, benchmark)
    assert flagged.count() == len(edge_case_rows())
    contaminated_docs = flagged.where("contaminated").select("doc_id", "item_id")
    assert collect_sorted_rows(contaminated_docs) == [
        (None, None),
        (-9, 6),
        (-9, 6),
        (-6, 5),
    ]
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert (
        clean_docs.columns == docs.columns
        and clean_docs.count() == len(edge_case_rows()) - 4
    )


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, " ".join(ITEM_WORDS))]
    assert (
        decontamination.drop_contaminated(
            make_documents(spark, rows), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        decontamination.flag_contaminated(
            make_documents(spark, []), make_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
