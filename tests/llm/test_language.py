"""Language identification tests using synthetic languages, each defined by an alphabet."""

from __future__ import annotations

import pytest

from spreadloom.llm import queries
from spreadloom.llm.corpus import read_corpus_table
from spreadloom.llm.language import fit_language_filters, with_language
from tests.llm.support import make_documents, edge_case_rows, random_text
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Ten languages require bitmasks wider than one byte. Adjacent languages share half of their letters.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzαβγδεж漢"[3 * i : 3 * i + 6] for i in range(10)
}


def make_training_rows() -> list[tuple]:
    return [
        (0, random_text(3000, 0, alphabet), language)
        for language, alphabet in ALPHABETS.items()
    ]


def predict_languages(spark, texts: list[str | None], filters) -> list[tuple]:
    predictions = with_language(make_documents(spark, enumerate(texts)), filters)
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions.select("doc_id", "lang_pred", "score")
        )
    ]


def test_predicts_dominant_language_from_full_text(spark):
    # A few foreign-language words in the training text are not added to the filter.
    noisy_row = (1, random_text(20, 1, ALPHABETS["l9"]), "l0")
    filters = fit_language_filters(
        make_documents(spark, [*make_training_rows(), noisy_row], LABELLED_SCHEMA)
    )
    texts = [random_text(30, 1, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts.append(
        f"{random_text(2000, 2, ALPHABETS['l0'])} {random_text(3000, 2, ALPHABETS['l8'])}"
    )
    predictions = predict_languages(spark, texts, filters)
    assert [language for language, _ in predictions] == [*ALPHABETS, "l8"]
    assert min(score for _, score in predictions[:-1]) > 0.95 and predictions[-1][
        1
    ] == pytest.approx(0.6, abs=0.03)


def test_score_is_corrected_for_filter_false_positive_rate(spark):
    filters = fit_language_filters(
        make_documents(spark, make_training_rows()[:1], LABELLED_SCHEMA), n_cells=4096
    )
    [(_, score)] = predict_languages(
        spark, [random_text(5000, 3, "".join(map(chr, range(0x4E00, 0x5000))))], filters
    )
    assert filters.false_positive_rates[0] > 0.3 and score < 0.05


def test_texts_without_letters_are_undetermined_and_ties_prefer_more_frequent_language(
    spark,
):
    rows = [
        *make_training_rows()[:2],
        (1, "def", "l1"),
        (2, "qqq", None),
        (3, None, "empty"),
        (None, "123", "digits"),
    ]
    filters = fit_language_filters(make_documents(spark, rows, LABELLED_SCHEMA))
    assert filters.languages == ["l1", "l0"]
    assert predict_languages(spark, [None, "", "12 + 3 = 15 😀", "qqq"], filters) == [
        ("und", 0.0)
    ] * 3 + [("l1", 0.0)]
    predictions = collect_sorted_rows(
        with_language(make_documents(spark, edge_case_rows()), filters).select(
            "lang_pred", "score"
        )
    )
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in predictions
    )


def test_handles_empty_inputs(spark):
    filters = fit_language_filters(make_documents(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, ["text"], filters) == [("und", 0.0)]
    assert predict_languages(spark, [], filters) == []


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    held_out = queries.language_predictions(spark, sample_dir).where("held_out")
    labelled_predictions = held_out.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    count, accuracy = labelled_predictions.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count > 200 and accuracy > 0.98
