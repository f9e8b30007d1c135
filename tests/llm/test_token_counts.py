from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from spreadloom.llm.token_counts import apply_edits, with_edits, with_token_trees
from tests.llm.support import make_documents, edge_case_rows, random_text
from tests.support import assert_same_rows, make_df, collect_sorted_rows

EDIT_LOG_SCHEMA = (
    "doc_id long, edit_no long, start long, length long, replacement string"
)
# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\u00a0",
    "\x1c",
    "'",
    "s",
    "'ll",
    "the",
    "ing",
    "7",
    ".",
    ",",
    "/",
]
TEXT_FRAGMENTS += ["é", "漢", "。", "😀"]


def test_token_counts_match_full_text_encoding(spark, tokenizer):
    token_counts = with_token_trees(
        make_documents(spark, edge_case_rows()), tokenizer
    ).select("doc_id", "n_tokens")
    assert_same_rows(
        token_counts,
        [
            (doc_id, len(tokenizer.encode(text or "")))
            for doc_id, text in edge_case_rows()
        ],
    )


def test_persisted_trees_keep_exact_counts_after_random_edits(
    spark, tokenizer, tmp_path
):
    rng = random.Random(0)

    def generate_text(fragment_limit: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(fragment_limit)))

    texts = {doc_id: generate_text(900) for doc_id in range(200)}
    state = with_token_trees(make_documents(spark, texts.items()), tokenizer)
    for day in range(3):
        edit_log = []
        for edit_no in range(3000):
            text = texts[doc_id := rng.randrange(200)]
            start = rng.randint(0, len(text))
            length = rng.choice([0, 1, 2, 5, 400])
            replacement = generate_text(rng.choice([1, 3, 3, 3, 400]))
            texts[doc_id] = text[:start] + replacement + text[start + length :]
            edit_log.append((doc_id, edit_no, start, length, replacement))
        apply_edits(
            with_edits(state, make_df(spark, edit_log[::-1], EDIT_LOG_SCHEMA)),
            tokenizer,
        ).write.parquet(f"{tmp_path}/{day}")
        state = spark.read.parquet(f"{tmp_path}/{day}")
        expected = [
            (doc_id, text, tokenizer.count(text)) for doc_id, text in texts.items()
        ]
        assert (
            collect_sorted_rows(state.select("doc_id", "text", "n_tokens")) == expected
        )


def test_small_edit_to_long_text_reencodes_few_characters(spark, tokenizer):
    state = with_token_trees(
        make_documents(spark, [(1, random_text(50_000, 1)), (2, random_text(50, 2))]),
        tokenizer,
    )
    edited = apply_edits(
        with_edits(state, make_df(spark, [(1, 0, 100_000, 3, "new")], EDIT_LOG_SCHEMA)),
        tokenizer,
    )
    (_, n_encoded_edited), (_, n_encoded_unedited) = collect_sorted_rows(
        edited.select("doc_id", "n_encoded_chars")
    )
    assert 0 < n_encoded_edited < 300 and n_encoded_unedited == 0


def test_handles_null_duplicate_and_out_of_range_edits(spark, tokenizer):
    rows = [
        (1, None),
        (2, None),
        (3, "abc"),
        (3, "abc"),
        (4, "abc"),
        (5, "abc"),
        (None, "abc"),
    ]
    edit_log = [
        (2, 0, 9, 9, "new"),
        *[(3, 0, None, None, "x")] * 2,
        (4, 0, -1, 99, None),
        (None, 0, 0, 1, "x"),
    ]
    edit_log += [(5, 0, 1, -5, "2"), (5, 0, 0, 0, "1"), (6, 0, 0, 0, "x")]
    state = with_token_trees(make_documents(spark, rows), tokenizer)
    edited = apply_edits(
        with_edits(state, make_df(spark, edit_log, EDIT_LOG_SCHEMA)), tokenizer
    )
    texts = [
        (None, "abc"),
        (1, None),
        (2, "new"),
        (3, "xabc"),
        (3, "xabc"),
        (4, ""),
        (5, "12abc"),
    ]
    expected = [(doc_id, text, tokenizer.count(text or "")) for doc_id, text in texts]
    assert collect_sorted_rows(edited.select("doc_id", "text", "n_tokens")) == expected


def test_rejects_stale_token_tree(spark, tokenizer):
    state = with_token_trees(make_documents(spark, [(1, "abc")]), tokenizer).withColumn(
        "text", lit("abcd")
    )
    with pytest.raises(Exception, match="changed after"):
        apply_edits(
            with_edits(state, make_df(spark, [], EDIT_LOG_SCHEMA)), tokenizer
        ).collect()


def test_empty_input_returns_no_rows(spark, tokenizer):
    state = with_token_trees(make_documents(spark, []), tokenizer)
    assert (
        apply_edits(
            with_edits(state, make_df(spark, [], EDIT_LOG_SCHEMA)), tokenizer
        ).collect()
        == []
    )
