"""Word shingle sets, and signatures for cheaply pruning dissimilar pairs.

The *distance* between two sets is the size of their symmetric difference. A Jaccard threshold gives an upper bound on
it, and every signature here gives a lower bound, so pruning produces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskwatch.errors import ConfigurationError
from deskwatch.llm.words import Words, mix64, window_hashes

BITMAP_BITS = 4096

# Band b covers set sizes from 4 ** b to 4 ** (b + 1) - 1.
_BITS_PER_BAND = 2
# Fraction of extra partitions above the pigeonhole minimum, so that a set can skip its empty and unselective ones.
_SPARE_PARTS = 0.5


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty sets."""
    return np.count_nonzero(
        second.take(np.searchsorted(second, first), mode="clip") == first
    )


def _size_band(size: int) -> int:
    return (size.bit_length() - 1) // _BITS_PER_BAND


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their sets of ``width``-word shingles is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words forms a single
    shingle; a text without words has no shingles and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ConfigurationError(
                "Shingles need at least one word, and a threshold above 0 and at most 1."
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold counts as similar."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingles as a sorted array of distinct 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = window_hashes(hashes, range(self.width))
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.width:
                yield _sorted_unique(shingles[start : end - self.width + 1])
            else:
                yield window_hashes(hashes[start:end], range(max(end - start, 1)))

    def smallest_partner(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum size of a set that can be similar to one of this size."""
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def largest_partner(self, size: int) -> int:
        """Return the maximum size of a set that can be similar to one of this size."""
        numerator, denominator = self._ratio
        return size * denominator // numerator

    def max_distance(self, size: int, other_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum distance at which sets of these sizes are similar."""
        numerator, denominator = self._ratio
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def is_enough(
        self,
        n_shared: int | np.ndarray,
        size: int | np.ndarray,
        other_size: int | np.ndarray,
    ):
        """Return whether sets of these sizes meet the threshold with ``n_shared`` shingles in common."""
        return size + other_size - 2 * n_shared <= self.max_distance(size, other_size)

    def holds(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two sorted, non-empty sets are similar, using their exact intersection."""
        return self.is_enough(overlap(first, second), len(first), len(second))

    def band_keys(self, shingles: np.ndarray, is_rare: np.ndarray) -> np.ndarray:
        """Return blocking keys. Two similar, non-identical sets share at least one, in the smaller set's size band.

        Each band hash-partitions the shingles, and a key encodes the band, the partition and the set's shingles in
        it. Sets at distance ``d`` differ in at most ``d`` partitions, so in any common order their first ``d + 1`` keys
        intersect (Arasu, Ganti and Kaushik, 2006). Partitions with many rare shingles sort first: unrelated texts
        almost never collide on one, however large the corpus. ``is_rare`` must depend only on the shingle.
        """
        size = len(shingles)
        selected_keys = [shingles[:0]]
        for band in (
            range(_size_band(self.smallest_partner(size)), _size_band(size) + 1)
            if size
            else ()
        ):
            band_max = (1 << _BITS_PER_BAND * (band + 1)) - 1
            distance = self.max_distance(
                size, band_max if size > band_max else self.largest_partner(size)
            )
            if distance == 0:
                continue
            n_parts = int(
                (1 + _SPARE_PARTS)
                * (self.max_distance(band_max, self.largest_partner(band_max)) + 1)
            )
            part_ids = ((shingles >> 32) * np.uint64(n_parts) >> 32).view(np.int64)
            keys = mix64(
                np.arange(n_parts, dtype=np.uint64) + np.uint64(band + 1 << 48)
            )
            np.add.at(keys, part_ids, shingles)
            n_rare = np.bincount(part_ids[is_rare], minlength=n_parts)
            n_total = np.bincount(part_ids, minlength=n_parts)
            selected_keys.append(keys[np.lexsort((-n_total, -n_rare))[: distance + 1]])
        return np.concatenate(selected_keys)


def bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap signature in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020).

    Shared shingles flip the same bits, so the Hamming distance between two signatures is at most their sets' distance.
    """
    flip_counts = np.bincount(
        (shingles % BITMAP_BITS).view(np.int64), minlength=BITMAP_BITS
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()
