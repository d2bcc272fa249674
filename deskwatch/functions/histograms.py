"""Executor-side kernels that pack blocks of binned training rows and build histograms per tree node."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import starmap
from operator import ior
from typing import NamedTuple

import numpy as np

BINS = 32
# Sentinel split threshold for leaf nodes. No bin index exceeds it.
NO_SPLIT = 255

# Features are packed into codes of this many bits, so one histogram of a code covers all of its features.
_CODE_BITS = 11
# Above this feature count, store a feature sparsely if its most frequent bin holds at least this fraction of rows.
_FEW_INPUTS, _SPARSE_SHARE = 64, 0.8
# Residuals are quantized to this step so that float64 sums are exact and independent of row order.
_RESIDUAL_STEP = 2.0**-24
# Up to this depth, per-node row bitmaps are cheaper than looking up each row's split.
_BITMAP_LEVELS = 7


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. ``take`` is twice as fast in wrap mode."""
    return values.take(places, mode="wrap")


class Block(NamedTuple):
    """Packed rows of one class. Row ``i`` has a random key and sparse entries ``slots[starts[i]:starts[i + 1]]`` (CSR).

    Slot ``s`` identifies a (feature, bin) pair and occurs in rows ``holders[firsts[s]:firsts[s + 1]]`` (CSC).
    Blocks are serialized as plain tuples because executors may not have this package to unpickle the class.
    """

    label: int
    keys: np.ndarray
    codes: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    firsts: np.ndarray

    def draws(self, salt: int) -> np.ndarray:
        """Return one uniform pseudorandom 32-bit integer per row, seeded by ``salt``."""
        return (self.keys ^ np.uint32(salt)) * np.uint32(salt | 1)


class Splits(NamedTuple):
    """A tree's splits. The root is node 1; node n routes bins <= ``cut`` to node 2n and the rest to 2n + 1."""

    feature: np.ndarray
    cut: np.ndarray


class BitPacking(NamedTuple):
    """Per-feature layout: ``code`` index (-1 if sparse), offset ``shift``, width ``bits``, default bin ``usual``."""

    code: np.ndarray
    shift: np.ndarray
    bits: np.ndarray
    usual: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> BitPacking:
        """Build a layout from a binned sample that covers every bin. The layout affects speed, not results."""
        counts = np.array([np.bincount(column, minlength=BINS) for column in sample.T])
        bits = np.array([int(max_bin).bit_length() for max_bin in sample.max(axis=0)])
        is_sparse = (counts.max(axis=1) >= _SPARSE_SHARE * len(sample)) & (
            len(bits) > _FEW_INPUTS
        )
        code = np.full(len(bits), -1)
        shift = np.zeros_like(bits)
        used_bits = np.zeros_like(bits)
        for feature in sorted(np.flatnonzero(~is_sparse), key=lambda i: -bits[i]):
            code[feature] = np.argmax(used_bits + bits[feature] <= _CODE_BITS)
            shift[feature] = used_bits[code[feature]]
            used_bits[code[feature]] += bits[feature]
        return cls(
            code.astype(np.int32),
            *(arr.astype(np.uint8) for arr in (shift, bits, counts.argmax(axis=1))),
        )

    def code_bits(self) -> list[int]:
        """Return the number of bits used in each code."""
        is_dense = self.code >= 0
        return (
            np.bincount(self.code[is_dense], self.bits[is_dense]).astype(int).tolist()
        )

    def pack(self, label: int, keys: np.ndarray, bins: np.ndarray) -> Block:
        codes = np.zeros((self.code.max() + 1, len(bins)), np.uint16)
        for feature in np.flatnonzero(self.code >= 0):
            codes[self.code[feature]] |= (
                bins[:, feature].astype(np.uint16) << self.shift[feature]
            )
        rows, features = np.nonzero((bins != self.usual) & (self.code < 0))
        slots = (features * BINS + bins[rows, features]).astype(
            np.min_scalar_type(len(self.code) * BINS)
        )
        row_offsets = np.searchsorted(
            rows, np.arange(len(bins) + 1 if len(rows) else 0)
        ).astype(np.int32)
        rows_by_slot = rows[slots.argsort(kind="stable")].astype(
            np.min_scalar_type(len(bins) - 1)
        )
        slot_offsets = np.append(
            0, np.bincount(slots, minlength=len(self.code) * BINS).cumsum()
        ).astype(np.int32)
        return Block(
            label,
            keys.astype(np.uint32),
            codes,
            slots,
            row_offsets,
            rows_by_slot,
            slot_offsets,
        )

    def column(self, block: Block, idx: int) -> np.ndarray:
        """Unpack each row's bin for feature ``idx``."""
        if self.code[idx] >= 0:
            return (block.codes[self.code[idx]] >> self.shift[idx]).astype(np.uint8) & (
                (1 << self.bits[idx]) - 1
            )
        bins = np.full(len(block.keys), self.usual[idx])
        slot_offsets = block.firsts[idx * BINS : (idx + 1) * BINS + 1]
        bins[block.holders[slot_offsets[0] : slot_offsets[-1]]] = np.repeat(
            np.arange(BINS), np.diff(slot_offsets)
        )
        return bins

    def goes_left(self, block: Block, idx: int, threshold: int) -> np.ndarray:
        """Return a mask of rows whose bin for feature ``idx`` is at most ``threshold``, without unpacking."""
        if self.code[idx] >= 0:
            shift = int(self.shift[idx])
            return block.codes[self.code[idx]] & (
                ((1 << int(self.bits[idx])) - 1) << shift
            ) <= (threshold << shift)
        default_left = self.usual[idx] <= threshold
        start, end = (threshold + 1, BINS) if default_left else (0, threshold + 1)
        left_mask = np.full(len(block.keys), default_left)
        opposite_rows = block.holders[
            block.firsts[idx * BINS + start] : block.firsts[idx * BINS + end]
        ]
        left_mask[opposite_rows.astype(np.intp)] = not default_left
        return left_mask

    def node_reached(self, block: Block, splits: Splits, node: int = 1) -> np.ndarray:
        """Return each row's leaf id in a tree of at most 255 nodes."""
        if splits.cut[node] == NO_SPLIT:
            return np.ones(len(block.keys), np.uint8) if node == 1 else np.uint8(node)
        left, right = (
            self.node_reached(block, splits, child)
            for child in (2 * node, 2 * node + 1)
        )
        leaf_ids = self.goes_left(
            block, splits.feature[node], int(splits.cut[node])
        ).view(np.uint8)
        leaf_ids *= left ^ right
        leaf_ids ^= right
        return leaf_ids


def find_split_points(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return edges for at most ``BINS`` bins of roughly equal weight, at midpoints between adjacent values."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    midpoints = np.where(midpoints < distinct[1:], midpoints, distinct[:-1])
    if len(distinct) <= BINS:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    steps = np.arange(1, BINS)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        steps * cum_weights[-1] / BINS,
        "right",
    )
    split_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[split_indices[split_indices < len(midpoints)]]


def to_bins(features: np.ndarray, bin_edges: list[np.ndarray]) -> np.ndarray:
    """Map each value in a feature matrix to its bin index. Values on an edge fall in the lower bin."""
    if len(bin_edges) <= _FEW_INPUTS:
        columns = zip(np.ascontiguousarray(features.T), bin_edges)
        return np.column_stack(
            [
                (column > edges[:, None]).sum(axis=0, dtype=np.uint8)
                for column, edges in columns
            ]
        )
    padded_edges = np.full((len(bin_edges), BINS), np.inf)
    for row, edges in zip(padded_edges, bin_edges):
        row[: len(edges)] = edges
    # Wide rows are mostly zeros, so look up only nonzero values, with one binary search across all features.
    bins = np.tile((padded_edges < 0).sum(axis=1).astype(np.uint8), (len(features), 1))
    nonzero_indices = np.flatnonzero(features != 0)
    values = features.take(nonzero_indices)
    edge_indices = nonzero_indices % len(bin_edges) * BINS
    for step in BINS >> np.arange(1, BINS.bit_length()):
        edge_indices += step * (
            padded_edges.ravel()[step - 1 :].take(edge_indices) < values
        )
    bins.ravel()[nonzero_indices] = edge_indices % BINS
    return bins


def residual_histograms(
    blocks: Iterable[tuple[tuple, np.ndarray | None]],
    packing: BitPacking,
    splits: Splits,
    nodes: np.ndarray,
    positive_weight: float,
    row_share: float,
    salt: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aggregate negative counts, positive counts and weighted residuals by node, feature and bin.

    Takes (block, margins) pairs and yields the flat indices and values of the nonzero sums.
    """
    n_features = len(packing.code)
    # For each class, the real part sums residuals and the imaginary part counts rows, so one pass updates both.
    code_sums = [
        np.zeros((2, len(nodes), 1 << bits), complex) for bits in packing.code_bits()
    ]
    slot_sums = np.zeros((3, len(nodes) * n_features * BINS))
    totals = np.zeros((3, len(nodes)))
    sparse_idx = np.flatnonzero(packing.code < 0)
    node_to_idx = np.zeros(len(splits.cut), np.intp)
    node_to_idx[nodes] = np.arange(len(nodes))
    code_sizes = {sums.shape[2] for sums in code_sums}

    def accumulate(
        sums: np.ndarray, label: int, indices: np.ndarray, weights: np.ndarray
    ) -> None:
        sums[label] += np.bincount(indices, minlength=sums.shape[1])
        sums[2] += np.bincount(indices, weights, sums.shape[1])

    for block_fields, margins in blocks:
        block = Block(*block_fields)
        leaf_ids = packing.node_reached(block, splits)
        row_mask = reduce(ior, (leaf_ids == node for node in nodes.tolist()))
        if row_share < 1:
            row_mask &= block.draws(salt) < int(row_share * 2**32)
        rows = np.flatnonzero(row_mask)
        all_rows_in_one_node = len(rows) == len(leaf_ids) and len(nodes) == 1
        select_rows = (
            np.asarray
            if len(rows) == len(leaf_ids)
            else partial(_take_unchecked, places=rows)
        )
        sign, weight = (1, positive_weight) if block.label else (-1, 1.0)
        # The first tree fits labels encoded as -1 and 1; later trees fit the negative log-loss gradient.
        magnitudes = (
            np.ones(len(rows))
            if margins is None
            else 4 / (1 + np.exp(2 * sign * select_rows(margins)))
        )
        residuals = (
            np.rint(magnitudes * (sign * weight / _RESIDUAL_STEP)) * _RESIDUAL_STEP
        )
        node_idx = (
            _take_unchecked(node_to_idx, select_rows(leaf_ids))
            if len(nodes) > 1
            else np.zeros_like(rows)
        )
        increments = residuals + 1j
        cell_indices = np.empty_like(rows)
        offsets = {
            size: (node_idx * size).astype(np.min_scalar_type(len(nodes) * size))
            for size in code_sizes
        }
        for sums, column in zip(code_sums, block.codes):
            cell_indices[:] = offsets[sums.shape[2]] + select_rows(column)
            np.add.at(sums[block.label].ravel(), cell_indices, increments)
        if len(sparse_idx):
            accumulate(totals, block.label, node_idx, residuals)
        if len(block.slots) and all_rows_in_one_node:
            counts = np.diff(block.firsts)
            nonempty = np.flatnonzero(counts > 0)
            slot_sums[block.label] += counts
            slot_sums[2, nonempty] += np.add.reduceat(
                _take_unchecked(residuals, block.holders), block.firsts[nonempty]
            )
        elif len(block.slots):
            ends = _take_unchecked(block.starts[1:], rows)
            lengths = ends - _take_unchecked(block.starts, rows)
            entry_indices = np.repeat(ends - lengths.cumsum(), lengths)
            entry_indices += np.arange(len(entry_indices))
            flat_indices = np.repeat(node_idx * (n_features * BINS), lengths)
            flat_indices += _take_unchecked(block.slots, entry_indices)
            accumulate(
                slot_sums, block.label, flat_indices, np.repeat(residuals, lengths)
            )

    sums = slot_sums.reshape(3, len(nodes), n_features, BINS)
    sums[:, :, sparse_idx, packing.usual[sparse_idx]] = (
        totals[:, :, None] - sums.sum(axis=3)[:, :, sparse_idx]
    )
    for code, (negative, positive) in enumerate(code_sums):
        joint_sums = np.stack(
            [negative.imag, positive.imag, negative.real + positive.real]
        )
        for feature in np.flatnonzero(packing.code == code):
            n_bins = 1 << int(packing.bits[feature])
            stride = 1 << int(packing.shift[feature])
            sums[:, :, feature, :n_bins] = np.einsum(
                "snabc->snb", joint_sums.reshape(3, len(nodes), -1, n_bins, stride)
            )
    nonzero_indices = np.flatnonzero(sums != 0)
    yield nonzero_indices.astype(np.int32), sums.take(nonzero_indices)


def merge_histograms(
    partials: Iterable[tuple[np.ndarray, np.ndarray]], nodes: int, n_features: int
) -> np.ndarray:
    """Sum the partial results of ``residual_histograms`` into one dense histogram."""
    indices, values = map(np.concatenate, zip(*partials))
    return (
        np.bincount(indices, values, 3 * nodes * n_features * BINS)
        .astype(float)
        .reshape(3, nodes, n_features, BINS)
    )


def next_margins(
    pair: tuple[tuple, np.ndarray | None],
    packing: BitPacking,
    splits: Splits,
    values: np.ndarray,
) -> np.ndarray:
    """Return a block's margins after adding a tree whose per-node predictions are ``values``."""
    block, margins = Block(*pair[0]), pair[1]
    return _take_unchecked(values, packing.node_reached(block, splits)) + (
        0.0 if margins is None else margins
    )


def _build_bin_bitmaps(bins: np.ndarray) -> np.ndarray:
    """Build a bitmap of the rows above each bin of each feature. Bitmaps from a feature's max bin on are empty."""
    bin_bitmaps = np.zeros((len(bins), BINS, math.ceil(bins.shape[1] / 8)), np.uint8)
    for feature_bitmaps, column in zip(bin_bitmaps, bins):
        thresholds = np.arange(column.max(initial=0), dtype=np.uint8)
        feature_bitmaps[: len(thresholds)] = np.packbits(
            column > thresholds[:, None], axis=1
        )
    return bin_bitmaps


def _assign_nodes(bitmaps: np.ndarray, splits: Splits, depth: int) -> np.ndarray:
    """Return each row's node id at ``depth`` (at most 7), using the output of ``_build_bin_bitmaps``."""
    node_ids = np.ones(8 * bitmaps.shape[2], np.uint8)
    node_masks = np.full((1, bitmaps.shape[2]), 255, np.uint8)
    nodes = np.array([1])
    for level in range(1, depth + 1):
        right = bitmaps[splits.feature[nodes], np.minimum(splits.cut[nodes], BINS - 1)]
        right &= node_masks
        node_ids += node_ids
        node_ids += np.unpackbits(np.bitwise_or.reduce(right))
        if level < depth:
            nodes = np.append(2 * nodes, 2 * nodes + 1)
            node_masks = np.concatenate([node_masks ^ right, right])
    return node_ids


def class_histograms(
    blocks: Iterable[tuple],
    packing: BitPacking,
    trees: dict[int, tuple[Splits, np.ndarray, int | None]],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's negative and positive counts by deepest-level node, candidate feature and bin.

    Each entry in ``trees`` holds the splits, those nodes' candidate features, and a salt if bootstrapping is used.
    """
    # A row's count in a bootstrap sample follows a Poisson distribution with mean 1.
    poisson_cdf = (
        np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]) * 2**32
    ).astype(np.uint32)
    histograms = {
        tree_id: np.zeros((2, *candidates.T.shape, BINS))
        for tree_id, (_, candidates, _) in trees.items()
    }
    for block in starmap(Block, blocks):
        n_rows = len(block.keys)
        bins = np.array(
            [packing.column(block, idx) for idx in range(len(packing.code))]
        )
        bitmaps = _build_bin_bitmaps(bins)
        for tree_id, (splits, candidates, salt) in trees.items():
            if salt is None:
                rows, weights = np.arange(n_rows), None
            else:
                draws = block.draws(salt)
                rows = np.flatnonzero(draws >= poisson_cdf[0])
                draws = _take_unchecked(draws, rows)
                thresholds = poisson_cdf[
                    : np.searchsorted(poisson_cdf, draws.max(initial=0), "right")
                ]
                weights = (
                    (draws >= thresholds[:, None])
                    .view(np.uint8)
                    .sum(axis=0, dtype=np.uint8)
                    .astype(float)
                )
            depth = len(candidates).bit_length() - 1
            node_ids = _take_unchecked(
                _assign_nodes(bitmaps, splits, min(depth, _BITMAP_LEVELS)), rows
            ).astype(np.intp)
            for _ in range(_BITMAP_LEVELS, depth):
                flat_indices = _take_unchecked(splits.feature * n_rows, node_ids)
                flat_indices += rows
                goes_right = _take_unchecked(bins, flat_indices) > _take_unchecked(
                    splits.cut, node_ids
                )
                node_ids += node_ids
                node_ids += goes_right
            node_ids -= len(candidates)
            node_offsets = (node_ids * BINS).astype(
                np.min_scalar_type(len(candidates) * BINS)
            )
            for features, counts in zip(candidates.T, histograms[tree_id][block.label]):
                flat_indices = _take_unchecked(features * n_rows, node_ids)
                flat_indices += rows
                flat_indices[:] = node_offsets + _take_unchecked(bins, flat_indices)
                counts += np.bincount(flat_indices, weights, counts.size).reshape(
                    counts.shape
                )
    for tree_id, counts in histograms.items():
        yield tree_id, counts.swapaxes(1, 2)
