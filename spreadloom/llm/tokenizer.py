"""A byte-level BPE tokenizer for use in Spark tasks, loaded from a tiktoken ranks file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from spreadloom.llm.words import (
    TokenizedTexts,
    byte_lengths,
    concat_ranges,
    prefix_sums,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# GPT-2's pre-tokenization pattern; tokens never cross pre-token boundaries. Its rule that splits off the last
# character of a whitespace run is applied beforehand, because a lookahead would make the whole pattern backtrack.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITESPACE_PAIR_PATTERN = re.compile(f"[{_WHITESPACE}][{_WHITESPACE}][^{_WHITESPACE}]")
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
# Delimits words that are encoded together. It cannot occur within a word, because text is split before such a space.
_SEPARATOR = "< >"
_IN_WORD_WHITESPACE_PAIR_PATTERN = re.compile(
    f"[{_WHITESPACE}][{_WHITESPACE}](?!{_SEPARATOR})[^{_WHITESPACE}]"
)
_MAX_FILE_BYTES = 32 << 20


class Tokenizer:
    """BPE tokenizer that reads its ranks file once and broadcasts it, so executors need no local copy.

    By default the file is loaded from ``TOKENIZER_DIR``. ``end_id`` is the end-of-document token id, one above the
    highest rank in the file. Encoding text never produces it.
    """

    def __init__(self, spark: SparkSession, ranks_file: str | None = None):
        path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        ranks = path.read_bytes()
        self.digest = hashlib.sha256(ranks).hexdigest()
        self.end_id = max(map(int, ranks.split()[1::2])) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encoding"
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        fields = self._ranks.value.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        special_tokens = {_SEPARATOR: self.end_id}
        return tiktoken.Encoding(
            self.digest,
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(
                    self._encoding.encode_ordinary,
                    _pieces(text, _WHITESPACE_PAIR_PATTERN),
                )
            )
        )

    def count(self, text: str) -> int:
        return sum(
            map(
                len,
                map(
                    self._encoding.encode_ordinary,
                    _pieces(text, _WHITESPACE_PAIR_PATTERN),
                ),
            )
        )

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the same ids as :meth:`encode` for each text, encoding each distinct word in the batch only once."""
        words = _split_before_spaces(texts)
        vocab_text = _SEPARATOR.join(
            [*words.vocabulary.to_numpy(zero_copy_only=False), ""]
        )
        pieces = _pieces(vocab_text, _IN_WORD_WHITESPACE_PAIR_PATTERN)
        vocab_tokens = np.concatenate(
            [
                self._encoding.encode_to_numpy(piece, allowed_special="all")
                for piece in pieces
            ]
        )
        word_ends = np.flatnonzero(vocab_tokens == self.end_id)
        token_counts = (np.diff(word_ends, prepend=-1) - 1)[words.ids]
        tokens = vocab_tokens[
            concat_ranges(word_ends[words.ids] - token_counts, token_counts)
        ]
        return [
            tokens[start:stop]
            for start, stop in pairwise(prefix_sums(token_counts)[words.bounds])
        ]


def _pieces(text: str, whitespace_pair_pattern: re.Pattern) -> list[str]:
    offsets = [match.start() + 1 for match in whitespace_pair_pattern.finditer(text)]
    return (
        [text[start:stop] for start, stop in pairwise([0, *offsets, len(text)])]
        if offsets
        else [text]
    )


def _split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split before each space that is followed by non-whitespace, which is always a pre-token boundary."""
    text_offsets = prefix_sums(byte_lengths(texts))
    buffer = pa.concat_arrays([texts.cast(pa.string()).fill_null("")]).buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[:-2] &= ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return TokenizedTexts(
        pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
        ),
        np.searchsorted(word_offsets, text_offsets),
    )
