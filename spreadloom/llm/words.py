"""Vectorized tokenization: the words of a batch of texts as flat arrays, avoiding per-row loops."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` is ``flat[bounds[i]:bounds[i + 1]]``; positions index into ``flat``."""

    flat: pa.StringArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        return cls(tokens.values, tokens.offsets.to_numpy()).where(
            byte_lengths(tokens.values) > 0
        )

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(self.flat.filter(mask), prefix_sums(mask)[self.bounds])

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()

    @property
    def vocabulary(self) -> pa.StringArray:
        """The distinct words, used to compute context-independent features once per word."""
        return self._coded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._coded.indices.to_numpy().astype(np.int64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(prefix_sums(values)[self.bounds])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.StringArray:
        """Join the words in each position range with single spaces."""
        words = self.flat.take(concat_ranges(starts, stops - starts))
        return pc.binary_join(
            pa.ListArray.from_arrays(prefix_sums(stops - starts), words), " "
        )

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any of the position ranges."""
        size = len(self.flat) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run over which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, [seed] * len(values)),
        np.uint64,
        len(values),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += values[offset : offset + n_windows]
    return mix_bits(hashes)


def window_ranks(ids: np.ndarray, width: int) -> np.ndarray:
    """Rank the sliding windows of ``width`` ids by prefix doubling. Only equal windows get equal ranks."""
    ranks, prefix_length = ids, 1
    while prefix_length < width:
        step = min(prefix_length, width - prefix_length)
        ranks = pair_ranks(ranks[:-step], ranks[step:])
        prefix_length += step
    return ranks


def pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique(first << 32 | second, return_inverse=True)[1]
