"""Tree training for datasets too large for Spark ML, which stores and rescans several objects per row and tree.

Rows are binned once and cached in compact blocks. Each tree level is a single aggregation over all blocks, and tasks
emit only histograms (sums per node, feature and bin). Follows Spark ML's algorithm and produces a Spark ML model.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.serializers import CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.errors import ModelError
from deskwatch.functions import histograms
from deskwatch.functions.arrays import to_matrix
from deskwatch.functions.histograms import BINS, NO_SPLIT, BitPacking, Splits
from deskwatch.session import ensure_shared_folder
from deskwatch.sources.tree_models import MODEL_CLASSES, build_tree_model

# Sample size for computing bin boundaries, as in Spark ML. Binning and training still use every row.
BIN_SAMPLE_ROWS = 10_000

_BLOCK_ROWS, _BLOCK_NUMBERS = 2**16, 2**25
_TREES_PER_PASS = 50
_TREES_PER_CHECKPOINT = 10
# Above this many partitions, partial histograms are merged on the executors first.
_DIRECT_SUMS = 32
# The split search processes nodes in batches of about this many bins, so each batch fits in the CPU cache.
_BINS_PER_SEARCH = 2**13
# Gains below this are floating-point noise in a pure node.
_MIN_GAIN = 1e-18
# A residual falls by 8p(1 - p) per unit of margin, but per-row probabilities are more extreme than the node-level p.
_RESIDUAL_SLOPE = 5.0
# More GC-tracked objects than this means the worker's loaded modules have not been frozen yet.
_TRACKED_OBJECTS = 20_000
_FIXED_SETTINGS = {
    "maxBins": BINS,
    "minInfoGain": 0,
    "minWeightFractionPerNode": 0,
    "validationIndicatorCol": None,
}


def _cache_blocks(rows: RDD) -> RDD:
    """Persist blocks with an unbatched serializer. Batched blocks would be pickled again on every ``zip``."""
    return rows._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _map_blocks(blocks: RDD, func: Callable[[Iterator], Iterator]) -> RDD:
    """Apply ``mapPartitions`` with reduced GC overhead, for jobs that run thousands of short passes.

    A Python worker runs garbage collection after every task, and scanning the loaded modules takes longer than the
    pass itself. The modules are never unloaded, so the first pass in each worker excludes them with ``gc.freeze``.
    """

    def process_partition(partition: Iterator) -> Iterator:
        if len(gc.get_objects()) > _TRACKED_OBJECTS:
            gc.collect()
            gc.freeze()
        return func(partition)

    return blocks.mapPartitions(process_partition)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], packing: BitPacking
) -> Iterator[pa.RecordBatch]:
    width, buffers = len(packing.code), {0: [], 1: []}

    def flush_block(label: int) -> pa.RecordBatch:
        keys, bins = map(np.concatenate, zip(*buffers[label]))
        buffers[label].clear()
        return pa.RecordBatch.from_pydict(
            {"block": [pickle.dumps(tuple(packing.pack(label, keys, bins)))]}
        )

    for batch in batches:
        bins = np.frombuffer(
            b"".join(batch["bins"].to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(-1, width)
        for label, chunks in buffers.items():
            if (label_mask := batch["label"].to_numpy() == label).any():
                chunks.append((batch["key"].to_numpy()[label_mask], bins[label_mask]))
            if sum(len(keys) for keys, _ in chunks) >= min(
                _BLOCK_ROWS, _BLOCK_NUMBERS / width
            ):
                yield flush_block(label)
    yield from (flush_block(label) for label, chunks in buffers.items() if chunks)


@dataclass(frozen=True)
class BinnedRows:
    """The training set as cached blocks, with each feature's bin boundaries and the positive class weight."""

    spark: SparkSession
    blocks: RDD[tuple]
    bounds: list[np.ndarray]
    packing: BitPacking
    weight: float

    @classmethod
    def of(
        cls, train_df: DataFrame, row_hash: Column, weight: float, partitions: int
    ) -> BinnedRows:
        """Bin and cache rows with ``ticket_id``, ``inputs`` and a 0/1 ``label``, sampling by ``row_hash``.

        Sampling is hash-based and all sums are exact, so the model does not depend on the partitioning.
        """
        features, labels = _sample_for_binning(train_df.withColumn("draw", row_hash))
        bounds = [
            histograms.find_split_points(column, np.where(labels == 1, weight, 1.0))
            for column in features.T
        ]
        packing = BitPacking.of(histograms.to_bins(features, bounds))

        @F.arrow_udf("binary")
        def bin_features(rows: pa.Array) -> pa.Array:
            matrix = to_matrix(rows, len(bounds))
            if not np.isfinite(matrix).all():
                raise ModelError("Every input must be a finite number.")
            buffer = pa.py_buffer(histograms.to_bins(matrix, bounds))
            return pa.Array.from_buffers(
                pa.binary(len(bounds)), len(rows), [None, buffer]
            ).cast(pa.binary())

        # Distribute duplicate rows round-robin across partitions and number them, so each is sampled independently.
        row_count, salt = F.col("count"), F.col("share")
        packed_df = (
            train_df.select("ticket_id", bin_features("inputs").alias("bins"), "label")
            .groupBy("ticket_id", "bins", "label")
            .count()
            .withColumn(
                "share",
                F.explode(
                    F.sequence(F.lit(0), F.least(row_count, F.lit(partitions)) - 1)
                ),
            )
            .repartitionById(
                partitions,
                F.pmod(F.hash("bins", "ticket_id") + salt, F.lit(partitions)).cast(
                    "int"
                ),
            )
            .withColumn(
                "copy", F.explode(F.sequence(salt, row_count - 1, F.lit(partitions)))
            )
            .select(
                F.xxhash64("ticket_id", "bins", "label", "copy").alias("key"),
                "bins",
                "label",
            )
            .mapInArrow(partial(_pack_blocks, packing=packing), "block binary")
        )
        # Margins are matched to rows by position, so a lost block must be recovered with the same row order.
        blocks = _cache_blocks(packed_df.rdd.map(lambda row: pickle.loads(row.block)))
        ensure_shared_folder(train_df.sparkSession)
        blocks.checkpoint()
        blocks.count()
        return cls(train_df.sparkSession, blocks, bounds, packing, weight)


def _sample_for_binning(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for the lowest row hashes, deduplicated so repeated rows can't dominate the sample.

    Tickets are sampled first to avoid computing features for all other rows.
    """
    ticket_hash = F.xxhash64("ticket_id")
    lowest_hashes_df = (
        train_df.select(ticket_hash.alias("ticket"))
        .distinct()
        .orderBy("ticket")
        .limit(BIN_SAMPLE_ROWS)
    )
    candidates_df = train_df.where(
        ticket_hash <= lowest_hashes_df.agg(F.max("ticket")).first()[0]
    )
    deduplicated_df = candidates_df.groupBy("draw").agg(
        F.min(F.struct("inputs", "label")).alias("row")
    )
    sample = (
        deduplicated_df.orderBy("draw").limit(BIN_SAMPLE_ROWS).select("row.*").toArrow()
    )
    features = sample["inputs"].combine_chunks()
    return to_matrix(features, len(features[0])), sample["label"].to_numpy()


class _Tree:
    """A tree being trained. Stores each node's split, gain, negative and positive counts, and weighted target sum."""

    def __init__(self, tree_id: int, params: Mapping, weight: float):
        size = 2 << params["maxDepth"]
        self.splits = Splits(np.zeros(size, np.intp), np.full(size, NO_SPLIT, np.uint8))
        self.gains = np.zeros(size)
        self.sums = np.zeros((3, size))
        self.weight = weight
        self.least_rows = params["minInstancesPerNode"]
        self.strategy = params.get("featureSubsetStrategy", "all")
        self.chance = np.random.default_rng([params["seed"], tree_id])
        self.salt = int(self.chance.integers(2**32))

    def draw_candidates(self, nodes: int, width: int) -> np.ndarray:
        """Sample the candidate split features for each node. ``nodes`` is the number of nodes."""
        subset_size = {"all": width, "sqrt": math.sqrt(width)}.get(
            self.strategy
        ) or float(self.strategy) * width
        return np.sort(
            self.chance.random((nodes, width)).argsort()[:, : math.ceil(subset_size)]
        )

    def weight_and_mean(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = sums[0] + self.weight * sums[1]
        return weights, sums[2] / np.where(weights > 0, weights, 1)

    def split(
        self, nodes: np.ndarray, candidates: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Split nodes to maximise variance reduction and return a mask of those that were split.

        ``sums`` holds the histogram sums per node, candidate feature and bin.
        """
        batch_size = max(_BINS_PER_SEARCH // (candidates.shape[1] * BINS), 1)
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            self._split_together(nodes[batch], candidates[batch], sums[:, batch])
        return self.splits.cut[nodes] != NO_SPLIT

    def _split_together(
        self, nodes: np.ndarray, candidates: np.ndarray, sums: np.ndarray
    ) -> None:
        left = sums.cumsum(axis=3).reshape(3, len(nodes), -1)
        self.sums[:, nodes] = left[:, :, -1]
        right = left[:, :, -1:] - left
        (left_weight, left_mean), (right_weight, right_mean) = map(
            self.weight_and_mean, (left, right)
        )
        node_weight = left_weight[:, -1:]
        gains = (
            left_weight
            * right_weight
            * ((left_mean - right_mean) / np.where(node_weight > 0, node_weight, 1))
            ** 2
        )
        gains *= np.minimum(left[0] + left[1], right[0] + right[1]) >= self.least_rows
        indices = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
        parents = nodes[indices]
        best = gains.argmax(axis=1)[indices]
        self.splits.feature[parents], self.splits.cut[parents] = (
            candidates[indices, best // BINS],
            best % BINS,
        )
        self.gains[parents] = gains[indices, best]
        self.sums[:, 2 * parents], self.sums[:, 2 * parents + 1] = (
            left[:, indices, best],
            right[:, indices, best],
        )

    def rows(self) -> np.ndarray:
        return self.sums[0] + self.sums[1]

    def nodes(self, bounds: list[np.ndarray]) -> pa.Table:
        """Return the node table in the format ``build_tree_model`` expects."""
        nodes = np.union1d(1, np.flatnonzero(self.rows()))
        features = self.splits.feature[nodes]
        cuts = self.splits.cut[nodes]
        is_leaf = cuts == NO_SPLIT
        weights, means = self.weight_and_mean(self.sums[:, nodes])
        thresholds = [
            None if cut == NO_SPLIT else bounds[feature][cut]
            for feature, cut in zip(features, cuts)
        ]
        columns = {
            "id": np.arange(len(nodes)),
            "rows": self.rows()[nodes],
            "weight": weights,
            "mean": means,
            "gain": pa.array(self.gains[nodes], mask=is_leaf),
            "left_child": pa.array(np.searchsorted(nodes, 2 * nodes), mask=is_leaf),
            "feature": pa.array(features, mask=is_leaf),
            "threshold": pa.array(thresholds, pa.float64()),
        }
        return pa.table(columns)


def _total(parts: RDD, nodes: int, width: int) -> np.ndarray:
    if parts.getNumPartitions() <= _DIRECT_SUMS:
        return histograms.merge_histograms(parts.collect(), nodes, width)
    return parts.map(
        lambda part: histograms.merge_histograms([part], nodes, width)
    ).treeReduce(add)


def _estimate_residual_change(
    tree: _Tree, nodes: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Estimate the residual change per feature and bin from adding these nodes' means to their rows' margins."""
    weights, means = tree.weight_and_mean(tree.sums[:, nodes])
    negative_fraction = tree.sums[0, nodes] / np.where(weights > 0, weights, 1)
    slopes = -_RESIDUAL_SLOPE * np.array(
        [(1 - negative_fraction) ** 2, tree.weight * negative_fraction**2]
    )
    return np.einsum("cn,cnib->ib", slopes * means, sums[:2])


def _grow_on_residuals(
    tree: _Tree,
    data: BinnedRows,
    blocks_with_margins: RDD,
    params: Mapping,
    step: float,
    forecast: np.ndarray | None,
) -> np.ndarray:
    """Fit a tree to the residuals in at most one pass per level, and return a forecast of the next root histogram.

    Only the smaller child of each split is aggregated; its sibling is derived by histogram subtraction.

    The root is aggregated as the two children of a speculative split chosen from ``forecast``. If the exact
    histogram selects the same split, the next level needs no pass.
    """
    width, nodes = len(data.bounds), np.array([1])
    kwargs = {
        "positive_weight": data.weight,
        "row_share": params["subsamplingRate"],
        "salt": tree.salt,
    }

    def compute_histograms(splits: Splits, node_ids: np.ndarray) -> np.ndarray:
        func = partial(
            histograms.residual_histograms,
            packing=data.packing,
            splits=splits,
            nodes=node_ids,
            **kwargs,
        )
        return _total(_map_blocks(blocks_with_margins, func), len(node_ids), width)

    candidates = tree.draw_candidates(1, width)
    speculative = _Tree(0, params, data.weight)
    # Sparse features are aggregated column-wise, which requires an unsplit root.
    if forecast is not None and (data.packing.code >= 0).all():
        speculative.split(nodes, candidates, forecast[:, :, candidates[0]])
    root_parts = compute_histograms(
        speculative.splits,
        nodes if speculative.splits.cut[1] == NO_SPLIT else np.array([2, 3]),
    )
    sums = root_parts.sum(axis=1, keepdims=True)
    forecast = sums.copy()
    for level in range(1, params["maxDepth"] + 1):
        is_split = tree.split(
            nodes, candidates, sums[:, np.arange(len(nodes))[:, None], candidates]
        )
        is_final = ~is_split | (level == params["maxDepth"])
        forecast[2, 0] += step * _estimate_residual_change(
            tree, nodes[is_final], sums[:, is_final]
        )
        if is_final.all():
            break
        left = 2 * nodes[is_split]
        parent_sums = sums[:, is_split]
        smaller = left + (tree.rows()[left + 1] < tree.rows()[left])
        can_reuse = level == 1 and all(
            exact[1] == guess[1]
            for exact, guess in zip(tree.splits, speculative.splits)
        )
        child_sums = (
            root_parts[:, smaller - 2]
            if can_reuse
            else compute_histograms(tree.splits, smaller)
        )
        nodes = np.append(smaller, smaller ^ 1)
        sums = np.concatenate([child_sums, parent_sums - child_sums], axis=1)
        candidates = tree.draw_candidates(len(nodes), width)
    return forecast


def _fit_boosted_trees(
    data: BinnedRows, params: Mapping, steps: list[float]
) -> list[_Tree]:
    """Fit one tree per boosting step. Row margins are cached alongside the blocks and checkpointed periodically."""
    trees, checkpoint_path, forecast = [], None, None
    previous_margins = None
    margins = _cache_blocks(data.blocks.map(lambda block: None))

    def delete_checkpoint() -> None:
        if checkpoint_path:
            path = data.spark._jvm.org.apache.hadoop.fs.Path(checkpoint_path)
            path.getFileSystem(data.spark._jsc.hadoopConfiguration()).delete(path, True)

    try:
        for tree_id, step in enumerate(steps, 1):
            if tree_id % _TREES_PER_CHECKPOINT == 0:
                margins.checkpoint()
            tree, blocks_with_margins = _Tree(
                tree_id, params, data.weight
            ), data.blocks.zip(margins)
            forecast = _grow_on_residuals(
                tree, data, blocks_with_margins, params, step, forecast
            )
            trees.append(tree)
            if previous_margins is not None:
                previous_margins.unpersist()
            if tree_id % _TREES_PER_CHECKPOINT == 0:
                delete_checkpoint()
                checkpoint_path = margins.getCheckpointFile()
            margin_deltas = step * tree.weight_and_mean(tree.sums)[1]
            update_fn = partial(
                histograms.next_margins,
                packing=data.packing,
                splits=tree.splits,
                values=margin_deltas,
            )
            previous_margins, margins = margins, _cache_blocks(
                _map_blocks(blocks_with_margins, partial(map, update_fn))
            )
    finally:
        for cached_rdd in filter(None, (previous_margins, margins)):
            cached_rdd.unpersist()
        delete_checkpoint()
    return trees


def _grow_level(
    data: BinnedRows, trees: dict[int, _Tree], level: int, bootstrap: bool
) -> None:
    """Grow independent trees by one level in one pass. Histograms are reduced by tree and splits chosen on executors."""
    candidates = {
        tree_id: tree.draw_candidates(1 << level, len(data.bounds))
        for tree_id, tree in trees.items()
    }
    tree_specs = {
        i: (tree.splits, candidates[i], tree.salt if bootstrap else None)
        for i, tree in trees.items()
    }

    def find_splits(tree_counts: tuple[int, np.ndarray]) -> tuple:
        tree_id, counts = tree_counts
        tree = trees[tree_id]
        active_indices = np.flatnonzero(
            tree.rows()[1 << level : 2 << level] if level else counts.any()
        )
        sums = np.concatenate([counts, tree.weight * counts[1:]])
        tree.split(
            (1 << level) + active_indices,
            candidates[tree_id][active_indices],
            sums[:, active_indices],
        )
        return tree_id, tuple(tree.splits), tree.gains, tree.sums

    partials = _map_blocks(
        data.blocks,
        partial(histograms.class_histograms, packing=data.packing, trees=tree_specs),
    )
    totals = partials.reduceByKey(add, min(len(trees), partials.getNumPartitions()))
    for tree_id, splits, gains, sums in totals.map(find_splits).collect():
        trees[tree_id].splits, trees[tree_id].gains, trees[tree_id].sums = (
            Splits(*splits),
            gains,
            sums,
        )


def _fit_bagged_trees(data: BinnedRows, params: Mapping) -> Iterator[_Tree]:
    for tree_ids in batched(range(params.get("numTrees", 1)), _TREES_PER_PASS):
        trees = {tree_id: _Tree(tree_id, params, data.weight) for tree_id in tree_ids}
        for level in range(params["maxDepth"]):
            _grow_level(data, trees, level, params.get("bootstrap", False))
        yield from trees.values()


def _extract_params(estimator: Estimator) -> dict[str, object]:
    return {param.name: value for param, value in estimator.extractParamMap().items()}


def can_fit(estimator: Estimator) -> bool:
    """Return whether ``fit`` supports the estimator and all of its params."""
    params = _extract_params(estimator)
    is_boosted = isinstance(estimator, GBTClassifier)
    strategy = params.get("featureSubsetStrategy", "all")
    return (
        type(estimator) in MODEL_CLASSES
        and 1 <= params["maxDepth"] <= (7 if is_boosted else 10)
        and (is_boosted or params.get("subsamplingRate", 1) == 1)
        and (strategy in ("all", "sqrt") or strategy.startswith("0."))
        and all(params.get(name) == value for name, value in _FIXED_SETTINGS.items())
    )


def fit(estimator: Estimator, data: BinnedRows) -> Transformer:
    """Train the estimator's gradient-boosted classifier, random forest regressor or decision tree regressor."""
    params = _extract_params(estimator)
    if isinstance(estimator, GBTClassifier):
        tree_weights = [1.0] + [params["stepSize"]] * (params["maxIter"] - 1)
        trees = _fit_boosted_trees(data, params, tree_weights)
    else:
        trees = list(_fit_bagged_trees(data, params))
        tree_weights = [1.0] * len(trees)
    node_tables = [tree.nodes(data.bounds) for tree in trees]
    return build_tree_model(
        data.spark, estimator, params, node_tables, tree_weights, len(data.bounds)
    )
