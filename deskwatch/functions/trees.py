"""Vectorized inference for stored gradient-boosted trees: margins and exact Shapley values per Arrow batch.

Spark ML can neither load trees from a table nor explain a prediction, and thousands of splits are too many
for one generated SQL expression. Each split is therefore evaluated as one array comparison over the batch.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from deskwatch.functions.arrays import to_matrix

# Adjacent leaves that depend on at most this many splits share a lookup table covering all split outcomes.
_MAX_LOOKUP_SPLITS = 8
# Lookup tables are cached for about this many nodes at a time. Larger forests are explained in groups of trees.
NODES_PER_GROUP = 100_000
# Splits recur across trees, so cache this many split results per batch. Each costs one byte per row.
_SPLIT_CACHE_SIZE = 512


class Node(NamedTuple):
    """A split on the input at index ``feature``, or a leaf if ``feature`` is None. Children are list indices."""

    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: int


class PackedTrees(Sequence[list[Node]]):
    """Trees stored in one flat Arrow array at 36 bytes per node. Each tree is unpacked on access."""

    def __init__(self, nodes: pa.StructArray, offsets: np.ndarray):
        self.nodes, self.offsets = nodes, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> list[Node]:
        start = self.offsets[:-1][index]
        end = self.offsets[1:][index]
        fields = (
            field.to_numpy(zero_copy_only=False).tolist()
            for field in self.nodes[start:end].flatten()
        )
        return [
            Node(None if feature < 0 else feature, *rest)
            for feature, *rest in zip(*fields)
        ]


class Forest(NamedTuple):
    """Trees in boosting order. The margin, in log-odds, is ``base_margin`` plus one leaf value per tree."""

    inputs: tuple[str, ...]
    base_margin: float
    trees: Sequence[list[Node]]
    round_numbers: list[int]


class DeepTree(NamedTuple):
    """A tree as one array per field. ``children`` holds each node's right and left child; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray


def sum_leaf_values(
    trees: Sequence[DeepTree], depth: int, inputs: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values across trees. All rows traverse one tree at a time for CPU cache locality."""
    flat_inputs = inputs.ravel()
    row_offsets = np.arange(len(inputs)) * inputs.shape[1]
    total = np.zeros(len(inputs))
    take = partial(np.ndarray.take, mode="wrap")
    for tree in trees:
        node = np.zeros(1, np.intp)
        for _ in range(depth):
            goes_left = take(
                flat_inputs, row_offsets + take(tree.feature, node)
            ) <= take(tree.threshold, node)
            node = take(tree.children, node + node + goes_left)
        total += take(tree.value, node)
    return total


def _to_feature_columns(forest: Forest, rows: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(to_matrix(rows, len(forest.inputs)).T)


def _goes_left(columns: np.ndarray, feature: int, threshold: float) -> np.ndarray:
    return (columns[feature] <= threshold).view(np.uint8)


def _find_leaf(
    tree: list[Node], goes_left: Callable[[int, float], np.ndarray], node_index: int = 0
) -> np.ndarray:
    node = tree[node_index]
    if node.feature is None:
        return np.uint8(node_index) if len(tree) <= 256 else np.int32(node_index)
    left = _find_leaf(tree, goes_left, node.left)
    right = _find_leaf(tree, goes_left, node.right)
    # Branchless select between left and right, many times faster than np.where.
    return right ^ (goes_left(node.feature, node.threshold) * (left ^ right))


def predict_staged_margins(forest: Forest, rows: pa.Array) -> Iterator[np.ndarray]:
    """Yield the margins before the first tree and after each tree. The same array is updated in place."""
    goes_left = lru_cache(_SPLIT_CACHE_SIZE)(
        partial(_goes_left, _to_feature_columns(forest, rows))
    )
    margin = np.full(len(rows), forest.base_margin)
    yield margin
    for tree in forest.trees:
        margin += np.array([node.value or 0.0 for node in tree]).take(
            _find_leaf(tree, goes_left)
        )
        yield margin


def predict_margins(forest: Forest, rows: pa.Array) -> np.ndarray:
    """Predict each row's margin using all trees."""
    *_, margin = predict_staged_margins(forest, rows)
    return margin


def compute_base_value(forest: Forest) -> float:
    """Return the expected margin with no features known: the base margin plus the cover-weighted leaf values."""
    return forest.base_margin + sum(
        node.value * node.cover / tree[0].cover
        for tree in forest.trees
        for node in tree
        if node.feature is None
    )


def _iter_leaf_paths(
    tree: list[Node], path: tuple[int, ...] = (0,)
) -> Iterator[tuple[int, ...]]:
    """Yield the node indices of each root-to-leaf path."""
    node = tree[path[-1]]
    if node.feature is None:
        yield path
    else:
        yield from _iter_leaf_paths(tree, (*path, node.left))
        yield from _iter_leaf_paths(tree, (*path, node.right))


def _iter_path_groups(
    tree: list[Node],
) -> Iterator[tuple[list[int], list[tuple[int, ...]]]]:
    """Yield ``(splits, paths)`` for each group of adjacent root-to-leaf paths."""
    splits, paths = set(), []
    for path in _iter_leaf_paths(tree):
        if paths and len(splits.union(path[:-1])) > _MAX_LOOKUP_SPLITS:
            yield sorted(splits), paths
            splits, paths = set(), []
        splits.update(path[:-1])
        paths.append(path)
    if splits:
        yield sorted(splits), paths


def build_explainer(
    forest: Forest, nodes_per_group: int = NODES_PER_GROUP
) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that computes path-dependent Shapley values for a batch of rows (Lundberg et al., 2020)."""
    group_ids = np.cumsum([len(tree) for tree in forest.trees]) // nodes_per_group

    @lru_cache(maxsize=1)
    def get_group_explainer(group: int) -> Callable[[np.ndarray], np.ndarray]:
        return _build_group_explainer(
            forest.trees[index] for index in np.flatnonzero(group_ids == group)
        )

    def explain(rows: pa.Array) -> np.ndarray:
        columns = _to_feature_columns(forest, rows)
        return sum(
            (get_group_explainer(group)(columns) for group in np.unique(group_ids)),
            np.zeros_like(columns),
        ).T

    return explain


def _build_group_explainer(
    trees: Iterable[list[Node]],
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps feature columns to per-feature Shapley values for a group of trees.

    A leaf's weight is a product with one factor per feature on its path: 1 or 0 if the feature is known, its
    cover fraction otherwise. The Shapley value of such a product is the integral from 0 to 1 of a polynomial
    (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    quadrature = cache(np.polynomial.legendre.leggauss)

    def compute_shapley_values(
        tree: list[Node], paths: list[tuple[int, ...]], goes_left: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        values = defaultdict(float)
        for path in paths:
            follows_path = defaultdict(lambda: True)
            cover_fractions = defaultdict(lambda: 1.0)
            for parent, child in pairwise(path):
                node = tree[parent]
                follows_path[node.feature] &= goes_left[parent] == (child == node.left)
                cover_fractions[node.feature] *= tree[child].cover / node.cover
            points, weights = quadrature((len(follows_path) + 1) // 2)
            fractions = np.array([*cover_fractions.values()])[:, None]
            deltas = np.array([*follows_path.values()]) - fractions
            factors = fractions + deltas * ((points + 1) / 2)[:, None, None]
            integrals = np.einsum(
                "q,qir->ir", weights / 2, factors.prod(axis=1, keepdims=True) / factors
            )
            for feature, value in zip(
                follows_path, tree[path[-1]].value * deltas * integrals
            ):
                values[feature] += value
        return values

    groups = []
    for tree in trees:
        for splits, paths in _iter_path_groups(tree):
            lookup = None
            if len(splits) <= _MAX_LOOKUP_SPLITS:
                outcomes = np.arange(1 << len(splits))
                lookup = compute_shapley_values(
                    tree,
                    paths,
                    {split: outcomes >> bit & 1 for bit, split in enumerate(splits)},
                )
            groups.append((tree, splits, paths, lookup))

    def explain(columns: np.ndarray) -> np.ndarray:
        totals = np.zeros_like(columns)
        for tree, splits, paths, lookup in groups:
            goes_left = {
                split: _goes_left(columns, tree[split].feature, tree[split].threshold)
                for split in splits
            }
            if lookup is None:
                for feature, values in compute_shapley_values(
                    tree, paths, goes_left
                ).items():
                    totals[feature] += values
            else:
                outcome = sum(
                    goes_left[split] * (1 << bit) for bit, split in enumerate(splits)
                ).astype(np.intp)
                for feature, values in lookup.items():
                    totals[feature] += values[outcome]
        return totals

    return explain
