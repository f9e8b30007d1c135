from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from spreadloom.llm import simhash
from spreadloom.llm.vantage import VantageTree, find_spanning_edges
from tests.llm.support import make_documents, edge_case_rows, random_text
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    bits = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_connected_components(nodes: list[int], edges) -> set[frozenset[int]]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
    return set(map(frozenset, component_by_node.values()))


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    unsigned = np.array(fingerprints, np.int64).view(np.uint64)
    index_pairs = np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    )
    return [(fingerprints[i], fingerprints[j]) for i, j in index_pairs]


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(0, 50), (3, 50), (4, 20), (4, 10_000), (7, 200)]
)
def test_vp_tree_components_match_all_pairs_search(spark, distance, shard_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(1000)] + list(range(512))
    for _ in range(2000):
        bits_to_flip = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )

    edges = find_spanning_edges(
        make_df(spark, zip(fingerprints), "fingerprint long"),
        distance,
        shard_size,
        sample_size=500,
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges)
    ) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_distance_bounds_prune_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    tree = VantageTree.fit(points, np.arange(64), n_leaves=4096)
    assert len(tree.reach(points[:1000], 4, mutual=True)[0]) < 0.05 * 1000 * 4096


def test_groups_match_brute_force_and_are_deduplicated(spark):
    base = random_text(3000, 0)
    texts = [
        base,
        base.upper(),
        f"{base} more",
        random_text(3000, 1),
        "a b c",
        "A  b\nC",
        "É",
        "é",
        "a b c d e",
    ]
    rows = [*enumerate(texts), *[(100 + i, base) for i in range(30)], *edge_case_rows()]
    fingerprints = {
        text: reference_simhash(text) for text in {text for _, text in rows}
    }
    nodes = sorted(set(fingerprints.values()))
    component_by_node = {
        node: component
        for component in find_connected_components(
            nodes, find_pairs_within_distance(nodes, 4)
        )
        for node in component
    }

    def get_component_id(text: str | None) -> int | None:
        ids = [
            doc_id
            for doc_id, other_text in rows
            if doc_id is not None
            and fingerprints[other_text] in component_by_node[fingerprints[text]]
        ]
        return min(ids, default=None)

    docs = make_documents(spark, rows)
    result = simhash.find_near_duplicate_groups(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        result,
        [(doc_id, fingerprints[text], get_component_id(text)) for doc_id, text in rows],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    retained_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated.select("doc_id"))
    ]
    assert retained_ids == [None, None, -9, -9, -6, -5, -4, -3, 0, 3, 4, 6, 7, 8]


def test_group_split_across_tasks_has_single_component_id(spark):
    rows = [
        (doc_id, random_text(12, doc_id if doc_id % 3 == 0 else 1))
        for doc_id in range(4500)
    ]
    result = simhash.find_near_duplicate_groups(make_documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(result) == [
        (doc_id, doc_id if doc_id % 3 == 0 else 1) for doc_id in range(4500)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).count() == 0
