"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.frames import materialize
from deskwatch.operators.joins import salted_join

# Contraction continues until the remaining edges fit comfortably in one task.
EDGES_PER_TASK = 500_000


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach each edge's larger root to its smaller root and compress paths, until no edge connects two roots."""
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``mapping``, leaving unmapped nodes unchanged."""
    joined = salted_join(df, mapping.toDF(column, "renamed"), column, "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``. A component's ID is one of its nodes.

    Each round maps every node to the node with the smallest hash among itself and its neighbors. On average this
    shrinks any graph by a constant factor, so long chains take as few rounds as stars. Skew from high-degree nodes
    is handled by pre-aggregation and salting.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while edges.count() > edges_per_task:
        min_endpoint = F.least(
            *(
                F.struct(F.xxhash64(end, F.lit(len(mappings))), F.col(end).alias("to"))
                for end in "ab"
            )
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("choice")
        )
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(F.min("choice")["to"].alias("component"))
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    components = materialize(
        edges.coalesce(1).mapInArrow(_run_union_find, "node long, component long")
    )
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "component", components))
    return components
