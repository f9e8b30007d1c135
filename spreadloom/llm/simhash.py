"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct

from spreadloom.llm.frames import join_documents, row_key, stored, with_computed_columns
from spreadloom.llm.vantage import find_spanning_edges
from spreadloom.llm.words import TokenizedTexts, hash_strings, concat_ranges
from spreadloom.operators.components import connected_components
from spreadloom.operators.skew import salted_join

SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 18


def with_fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit ``fingerprint`` with the bits that are set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words get fingerprint 0.
    """
    return with_computed_columns(
        docs, partial(_compute_fingerprints, width=shingle_words), "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. The search is exact, and fingerprint 0 gets
    no special handling. ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if
    all of its ids are null. ``is_first`` flags that document and its exact duplicate rows. Fingerprints are
    deduplicated before the search, and salted joins spread large groups across tasks.
    """
    keyed_df = docs.select("doc_id", row_key().alias("key"), "text")
    fingerprints_df = stored(
        with_fingerprint(keyed_df, shingle_words).drop("text"), "fingerprints"
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    edges_df = stored(
        find_spanning_edges(distinct_df, max_distance), "fingerprint-links"
    )
    roots_df = connected_components(edges_df, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components_df = stored(components_df, "rooted-fingerprints")
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    groups_df = stored(
        salted_join(components_df.drop("first"), canonical_df, "root").drop("root"),
        "fingerprint-groups",
    )
    return salted_join(fingerprints_df, groups_df, "fingerprint").selectExpr(
        "doc_id",
        "key",
        "fingerprint",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AND key = first.key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, dropping its exact duplicates too."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    counts_df = groups_df.groupBy("doc_id", "key", "is_first").count()
    duplicates_df = stored(
        counts_df.where("NOT is_first OR count > 1"), "near-duplicates"
    )
    unique_df = join_documents(docs, duplicates_df, "left_anti")
    repeated_canonical_df = duplicates_df.where("is_first")
    if repeated_canonical_df.isEmpty():
        return unique_df
    return unique_df.union(
        join_documents(docs, repeated_canonical_df, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts = shingle_starts[offset : offset + _SHINGLE_BATCH_SIZE]
        row_indices = words.owners[starts]
        hashes = hash_strings(
            words.phrases(
                starts, np.minimum(starts + width, words.bounds[row_indices + 1])
            ),
            SHINGLE_SEED,
        )
        for byte_index, byte_values in enumerate(
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                256 * row_indices + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ byte_to_bits
    majority_bits = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
