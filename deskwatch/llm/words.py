"""Vectorized tokenization and hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Expensive operations run once per distinct word, and the results are mapped to occurrences through ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Words:
        """Dictionary-encode the non-empty strings in each list."""
        encoded = lists.flatten().dictionary_encode()
        offsets = np.append(
            0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets).where(
            pc.not_equal(encoded.dictionary, "")
        )

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def where(self, mask: pa.Array | np.ndarray) -> Words:
        """Keep only occurrences of the vocabulary entries selected by ``mask``."""
        mask = np.asarray(mask)
        if mask.all():
            return self
        indices = np.flatnonzero(mask[self.codes])
        return self._replace(
            codes=self.codes[indices], offsets=np.searchsorted(indices, self.offsets)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the text index of each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def sums(self, occurrence_values: np.ndarray) -> np.ndarray:
        """Sum values by text, given one scalar or row of values per word occurrence."""
        totals = np.zeros(
            (len(self.offsets) - 1, *occurrence_values.shape[1:]),
            np.result_type(occurrence_values, np.int64),
        )
        non_empty = self.counts() > 0
        totals[non_empty] = np.add.reduceat(
            occurrence_values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def totals(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum values over each text's word occurrences, given one value per vocabulary entry."""
        return self.sums(np.asarray(vocab_values)[self.codes])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """Hash the elements at ``places`` (ascending offsets) in every sliding window that fits within ``values``."""
    n_windows = max(len(values) - places[-1], 0)
    hashes = mix64(
        np.array([sum(1 << offset % 64 for offset in places) % 2**64], np.uint64)
    ).repeat(n_windows)
    for offset in places:
        hashes *= _GOLDEN_GAMMA
        hashes += values[offset : offset + n_windows]
    return mix64(hashes)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
