"""From raw documents to training shards: quality rules, near duplicates, benchmark leaks, mixing and token output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
return rows of the ``documents`` table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from spreadloom.llm import decontamination, mixing, quality, shards, simhash
from spreadloom.llm.corpus import read_corpus_table
from spreadloom.llm.frames import stored
from spreadloom.llm.tokenizer import Tokenizer
from spreadloom.session import build_session, new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are rejected by the isolation forest."""
    return quality.filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping one row per group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to match cyclic weights of 1, 2 and 3. Copies keep their ``doc_id``."""
    return mixing.mix(
        docs,
        mixing.with_targets(
            mixing.with_cyclic_weights(mixing.compute_source_sizes(docs))
        ),
    )


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards to ``output`` (a new scratch directory by default) and return the sequence index."""
    return shards.write_shards(
        docs, output or new_scratch_path(spark, "training-shards"), Tokenizer(spark)
    )


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing intermediate results as Parquet, and return the sequence index."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return write_shards(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="unused folder for the shards")
    options = parser.parse_args()
    print(
        f"wrote {run(build_session(), options.corpus, options.output).count()} sequences to {options.output}"
    )
