"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree whose leaves are runs of complete pre-tokens. Every node stores the character and
token counts of its subtree. An edit locates the affected leaves by character offset, re-encodes only those, and
updates their ancestors. The tree is a regular column, so it can be persisted with the text and reused by a later job.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_set, struct

from spreadloom.llm.frames import get_unused_column_name, with_computed_columns
from spreadloom.llm.tokenizer import Tokenizer

LEAF_CHARS = 128
# Split leaves only where two adjacent characters guarantee a pre-token boundary regardless of context: before
# whitespace that follows non-whitespace, or before punctuation that follows a letter or digit.
_LEAF_PATTERN = re.compile(
    rf".{{1,{LEAF_CHARS}}}.*?(?:(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;:!?/，。、])|\Z)",
    re.DOTALL,
)
_TOKEN_COUNT_SCHEMA = (
    "token_tree struct<chars: array<int>, tokens: array<int>>, n_tokens long"
)


def with_token_trees(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_tree`` and the total token count ``n_tokens``, which is 0 for null or empty text."""

    def build_trees(texts: pa.Array) -> dict:
        return _trees_to_columns(
            [
                _SegmentTree.over(_build_leaves(text or "", tokenizer.count))
                for text in texts.to_pylist()
            ]
        )

    return with_computed_columns(docs, build_trees, _TOKEN_COUNT_SCHEMA)


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add ``edits``, an array of each document's entries in ``edit_log``, ordered by ``edit_no``.

    The log has the columns ``doc_id``, ``edit_no``, ``start``, ``length`` and ``replacement``. Entries are
    deduplicated, ties in ``edit_no`` are broken by the remaining columns, and a null ``doc_id`` never matches.
    """
    key_col = get_unused_column_name(docs)
    edits = array_sort(collect_set(struct("edit_no", "start", "length", "replacement")))
    edits_by_doc_df = (
        edit_log.where("doc_id IS NOT NULL")
        .groupBy(col("doc_id").alias(key_col))
        .agg(edits.alias("edits"))
    )
    return (
        docs.drop("edits")
        .join(edits_by_doc_df, col("doc_id") == col(key_col), "left")
        .drop(key_col)
    )


def apply_edits(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply each row's ``edits`` to update ``text``, ``token_tree`` and ``n_tokens``, then drop ``edits``.

    An edit replaces ``length`` code points at ``start`` with ``replacement``. Offsets are zero-based and refer to the
    text after all preceding edits. Ranges are clamped to the text, and nulls are treated as 0 or empty. Rows without
    edits keep their text, even if null. The new ``n_encoded_chars`` column counts the re-encoded characters.
    """

    def apply_batch_edits(
        texts: pa.Array, old_trees: pa.Array, edits_by_row: pa.Array
    ) -> dict:
        node_counts = [
            old_trees.field(name).to_numpy(zero_copy_only=False)
            for name in ("chars", "tokens")
        ]
        trees = [
            _SegmentTree(chars.tolist(), tokens.tolist())
            for chars, tokens in zip(*node_counts)
        ]
        edited_texts = texts.to_pylist()
        n_encoded_chars = [0] * len(texts)
        for i, edits in enumerate(edits_by_row.to_pylist()):
            if trees[i].chars[1] != len(edited_texts[i] or ""):
                raise ValueError("a text was changed after its token tree was built")
            for edit in filter(None, edits or []):
                edited_texts[i], n_chars = _apply_edit(
                    edited_texts[i] or "", trees[i], edit, tokenizer.count
                )
                n_encoded_chars[i] += n_chars
        return {
            "text": edited_texts,
            "n_encoded_chars": n_encoded_chars,
            **_trees_to_columns(trees),
        }

    ddl = f"text string, {_TOKEN_COUNT_SCHEMA}, n_encoded_chars long"
    return with_computed_columns(
        docs, apply_batch_edits, ddl, "token_tree", "edits"
    ).drop("edits")


@dataclass
class _SegmentTree:
    """Array-backed segment tree of character and token counts.

    Node 1 is the root, and node ``n`` sums nodes ``2n`` and ``2n + 1``. The second half of each array holds the
    leaves, some of which may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> _SegmentTree:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(
            list,
            zip(*[(0, 0)] * capacity, *leaves, *[(0, 0)] * (capacity - len(leaves))),
        )
        for node in range(capacity - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (the nearest leaf if out of range) and its start offset."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace leaves ``first`` through ``last`` inclusive, rebuilding the tree if the new leaves do not fit."""
        n_spare = last + 1 - first - len(leaves)
        if n_spare < 0:
            nodes = list(zip(self.chars, self.tokens))
            rebuilt = _SegmentTree.over(
                [
                    leaf
                    for leaf in nodes[len(nodes) // 2 : first]
                    + leaves
                    + nodes[last + 1 :]
                    if leaf[0]
                ]
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (chars, tokens) in enumerate(leaves + [(0, 0)] * n_spare, first):
            char_delta = chars - self.chars[node]
            token_delta = tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def _build_leaves(
    text: str, count_tokens: Callable[[str], int]
) -> list[tuple[int, int]]:
    return [(len(leaf), count_tokens(leaf)) for leaf in _LEAF_PATTERN.findall(text)]


def _apply_edit(
    text: str, tree: _SegmentTree, edit: dict, count_tokens: Callable[[str], int]
) -> tuple[str, int]:
    """Update the tree in place, and return the edited text and the number of re-encoded characters."""
    start = edit["start"] or 0
    start, stop = (
        min(max(bound, 0), len(text))
        for bound in (start, start + max(edit["length"] or 0, 0))
    )
    # Include one character of context on each side, so the region's edges remain valid pre-token boundaries.
    first_leaf, region_start = tree.locate(start - 1)
    last_leaf, last_leaf_start = tree.locate(stop)
    region_stop = last_leaf_start + tree.chars[last_leaf]
    region = (
        text[region_start:start] + (edit["replacement"] or "") + text[stop:region_stop]
    )
    tree.replace(first_leaf, last_leaf, _build_leaves(region, count_tokens))
    return text[:region_start] + region + text[region_stop:], len(region)


def _trees_to_columns(trees: list[_SegmentTree]) -> dict:
    return {
        "token_tree": [vars(tree) for tree in trees],
        "n_tokens": [tree.tokens[1] for tree in trees],
    }
