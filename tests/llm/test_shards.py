from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from spreadloom.llm import shards
from tests.llm.support import make_documents, edge_case_rows, random_text
from tests.support import collect_sorted_rows


def read_shard_files(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.bin"))}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(shards.permute(np.arange(size), size, seed=1)) == list(range(size))


def test_permutation_is_deterministic_per_seed_and_decorrelates_indices():
    indices = np.arange(10_000)
    slots, other_slots = (
        shards.permute(indices, len(indices), seed) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots, other_slots, np.roll(slots, 1)]) - np.eye(4)
        ).max()
        < 0.04
    )
    assert (shards.permute(indices[77:99], len(indices), 1) == slots[77:99]).all()


def test_shard_round_trip_recovers_all_documents(
    spark, tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "_STREAM_BYTES", 300_000)
    rows = [
        (doc_id, random_text(doc_id, doc_id)) for doc_id in range(1, 150)
    ] + edge_case_rows()
    output_dir = tmp_path / "a b%20"
    index = collect_sorted_rows(
        shards.write_shards(
            make_documents(spark, rows), str(output_dir), tokenizer, 128, 1000, seed=5
        )
    )
    manifest = shards.read_manifest(str(output_dir))
    sequences = list(shards.read_sequences(str(output_dir)))

    assert [row[:3] for row in index] == [
        (slot, slot // 1000, slot % 1000 * 256) for slot in range(len(sequences))
    ]
    assert [row[-1] for row in index] == [
        hashlib.sha256(sequence).hexdigest() for sequence in sequences
    ]
    *full_shard_sizes, last_shard_size = map(len, read_shard_files(output_dir).values())
    assert (
        len(full_shard_sizes) > 3
        and set(full_shard_sizes) == {256_000}
        and sum(full_shard_sizes) + last_shard_size
        == manifest.n_sequences * manifest.stride
    )

    slots = shards.permute(
        np.arange(manifest.n_sequences), manifest.n_sequences, manifest.seed
    )
    token_stream = np.concatenate([sequences[slot][: index[slot][3]] for slot in slots])
    tokenized_docs = np.split(
        token_stream, np.flatnonzero(token_stream == tokenizer.end_id) + 1
    )[:-1]
    expected = Counter(tuple(tokenizer.encode(text)) for _, text in rows if text)
    assert Counter(tuple(tokens[:-1]) for tokens in tokenized_docs) == expected
    assert {doc_id for row in index for doc_id in row[4]} == {
        doc_id for doc_id, text in rows if text
    }

    for slot in (1, 999, 1000, 2345, len(sequences), len(sequences) + 5000):
        assert list(map(bytes, shards.read_sequences(str(output_dir), slot))) == list(
            map(bytes, sequences[slot:])
        )


def test_shard_files_depend_on_seed_but_not_partitioning_or_batching(
    spark, tokenizer, tmp_path
):
    docs = make_documents(
        spark, [(doc_id % 40, random_text(30, doc_id % 40)) for doc_id in range(60)]
    )
    for name, df, seed, n_batches in (
        ("first", docs, 0, 1),
        ("again", docs.repartition(7), 0, 2),
        ("other", docs, 1, 1),
    ):
        shards.write_shards(
            df, str(tmp_path / name), tokenizer, 32, 50, seed, n_batches
        )
    assert (
        read_shard_files(tmp_path / "first")
        == read_shard_files(tmp_path / "again")
        != read_shard_files(tmp_path / "other")
    )
    with pytest.raises(FileExistsError):
        shards.write_shards(docs, str(tmp_path / "first"), tokenizer)


def test_empty_input_writes_readable_output_with_no_shards(spark, tokenizer, tmp_path):
    assert (
        shards.write_shards(make_documents(spark, []), str(tmp_path), tokenizer).count()
        == 0
    )
    assert (
        list(shards.read_sequences(str(tmp_path))) == []
        and read_shard_files(tmp_path) == {}
    )
