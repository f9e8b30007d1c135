from __future__ import annotations

import random
from collections import Counter
from importlib.resources import files

import duckdb
import pytest

from spreadloom.llm import queries
from spreadloom.llm.substrings import remove_repeated_spans
from tests.llm.support import make_documents, edge_case_rows, random_text, split_words
from tests.support import (
    disable_partition_coalescing,
    assert_same_rows,
    session_setting,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def deduplicate_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[str]:
        words = split_words(text)
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    results = []
    for doc_id, text in rows:
        removed_positions = {
            i + offset
            for i, ngram in enumerate(get_ngrams(text))
            if counts[ngram] > 1
            for offset in range(window)
        }
        retained_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(retained_words) + len(removed_positions),
                len(removed_positions),
                " ".join(retained_words),
            )
        )
    return results


def test_removes_repeated_spans_of_at_least_35_words(spark):
    long_span = random_text(35, 1)
    short_span = random_text(34, 2)
    intra_doc_span = random_text(40, 3)
    texts = [
        f"a {long_span} b {short_span} c",
        f"{long_span.replace(' ', chr(10))} {short_span}",
        long_span.upper(),
        f"{intra_doc_span} x {intra_doc_span}",
    ]
    rows = [
        *enumerate([*texts, "la " * 35, "do " * 36, "re mi " * 500]),
        *edge_case_rows(),
    ]
    assert_same_rows(
        remove_repeated_spans(make_documents(spark, rows)).select(*RESULT_COLUMNS),
        deduplicate_brute_force(rows, 35),
    )


@pytest.mark.parametrize(
    ("window", "minimiser_words", "bucket_words"),
    [(1, 1, 9), (9, 2, 10**6), (9, 3, 40), (12, 20, 1)],
)
def test_result_is_independent_of_minimisers_salting_and_batch_size(
    spark, window, minimiser_words, bucket_words
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(150)
    ] + [(150, "d")]
    with disable_partition_coalescing(spark), session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ):
        result = remove_repeated_spans(
            make_documents(spark, rows), window, minimiser_words, bucket_words
        )
        assert_same_rows(
            result.select(*RESULT_COLUMNS), deduplicate_brute_force(rows, window)
        )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        reference_sql = (
            files("spreadloom.llm")
            .joinpath("sql/repeated_passage_removal.sql")
            .read_text()
        )
        expected = connection.sql(reference_sql).to_arrow_table()
    assert_same_rows(queries.repeated_passage_removal(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []
