from __future__ import annotations

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadloom.llm.tokenizer import DEFAULT_RANKS_FILE

GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
] + ["\u180e", "\u200b", "\ufeff"]
COMMON_FRAGMENTS = [" ", "\n", "a", "'s", "1", ".", "<|endoftext|>", "<", ">", "< >"]
FRAGMENT_STRATEGY = (
    st.sampled_from(COMMON_FRAGMENTS)
    | st.sampled_from(WHITESPACE_CHARS)
    | st.text(max_size=2)
)


@pytest.fixture(scope="module")
def plain() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_reference_ids(
    tokenizer, reference_encoding, texts: list[str | None]
) -> None:
    expected = [reference_encoding.encode_ordinary(text or "") for text in texts]
    assert [tokenizer.encode(text or "") for text in texts] == expected
    assert [tokenizer.count(text or "") for text in texts] == list(map(len, expected))
    assert [
        ids.tolist() for ids in tokenizer.encode_all(pa.array(["skipped", *texts])[1:])
    ] == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), max_size=4
    )
)
def test_token_ids_match_gpt2_reference(tokenizer, plain, texts):
    assert_matches_reference_ids(tokenizer, plain, texts)


@pytest.mark.parametrize(
    "shape", ["a\n\n{}b", "a\n\n\n{} b", "a {}  {}\n\n", "a\n\n {} ", "{} {} {}"]
)
def test_whitespace_tokenization_matches_gpt2_reference(tokenizer, plain, shape):
    assert_matches_reference_ids(
        tokenizer, plain, [shape.replace("{}", space) for space in WHITESPACE_CHARS]
    )
