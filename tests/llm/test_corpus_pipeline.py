"""Pipeline tests on a synthetic corpus with low-quality documents, duplicates and a leaked benchmark item."""

from __future__ import annotations

import corpus_pipeline
from spreadloom.llm import shards
from tests.llm.support import make_documents, edge_case_rows, random_text
from tests.support import collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def corpus(spark, folder, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        make_documents(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tokenizer, tmp_path):
    clean_docs = [
        (doc_id, random_text(600, doc_id), "ab"[doc_id % 2]) for doc_id in range(40)
    ]
    benchmark_item = random_text(30, 999)
    bad_docs = [
        (50, random_text(100, 50).replace(" ", "### "), "a"),
        (51, "spam " * 100, "a"),
        (52, clean_docs[0][1], "b"),
        (53, f"{clean_docs[1][1]} more", "b"),
        (54, f"{random_text(100, 54)} {benchmark_item}", "a"),
    ]
    edge_case_docs = [
        (doc_id, text, None) for doc_id, text in edge_case_rows() if doc_id != -6
    ]
    labels = [(doc_id, 1) for doc_id in range(30)] + [(50, 0)]
    folder = corpus(
        spark,
        tmp_path,
        documents=clean_docs + bad_docs + edge_case_docs,
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )

    docs, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        assert spark.read.parquet(f"{folder}/{name}").schema == docs.schema
        docs = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
        )
    retained_ids = [None, None, -9, -9, *range(40)]
    assert ids_by_stage[:3] == [
        [None, None, -9, *retained_ids[2:], 52, 53, 54],
        [*retained_ids, 54],
        retained_ids,
    ]
    assert set(ids_by_stage[3]) < set(retained_ids) and ids_by_stage[3].count(-9) == 6

    index = corpus_pipeline.run(spark, folder, f"{folder}/shards")
    n_tokens = sum(
        tokenizer.count(text) + 1
        for (text,) in collect_sorted_rows(docs.select("text"))
    )
    assert index.groupBy().sum("n_tokens").first()[0] == n_tokens
    assert shards.read_manifest(f"{folder}/shards").n_sequences == index.count()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path)).count() == 0
