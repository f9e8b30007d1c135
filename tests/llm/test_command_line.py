from __future__ import annotations

import pytest

from spreadloom.llm.__main__ import main
from spreadloom.llm.corpus import read_corpus_table


@pytest.mark.parametrize(
    ("name", "holds"),
    [
        (
            "simhash_groups",
            "fingerprint RLIKE '^[0-9a-f]{16}$' AND component_id <= doc_id",
        ),
        ("benchmark_contamination", "contaminated = (n_items > 0)"),
        ("source_mix", "taken <= 3 * size AND target <= 3 * source_size"),
        ("quality_verdicts", "NOT (kept AND base_failed)"),
    ],
)
def test_query_writes_one_valid_row_per_document(
    spark, sample_dir, tmp_path, name, holds
):
    main([name, sample_dir, f"{tmp_path}/result"], spark)
    valid_rows = spark.read.parquet(f"{tmp_path}/result").where(holds)
    assert (
        valid_rows.count() == read_corpus_table(spark, sample_dir, "documents").count()
    )
