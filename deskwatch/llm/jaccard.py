"""Exact Jaccard self-join over word shingles, returning all similar pairs or just their connected components.

1. Deduplicate documents with identical shingle sets to one representative.
2. Bucket representatives by *band keys*, which similar sets are guaranteed to share (``Similarity.band_keys``).
3. Split each bucket into tiles of bounded size. Within a tile, compare each set with those of a compatible size,
   using the popcount of their bitmaps as an upper bound on the overlap.
4. Verify the remaining candidate pairs by intersecting their sorted arrays.

Grouping only needs links between different components. Each set therefore first proposes only its nearest neighbor,
which merges a cluster of near-duplicates in linear time, and a final round compares every pair not yet connected.
"""

from collections.abc import Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.components import connected_components
from deskwatch.llm.rows import (
    document_key,
    join_by_document,
    document_sort_key,
    unique_column_name,
)
from deskwatch.llm.shingles import BITMAP_BITS, Similarity, bitmap, overlap
from deskwatch.llm.tasks import (
    Columns,
    reduce_to_array,
    add_arrow_columns,
    flat_map_arrow,
    broadcast_model,
)
from deskwatch.operators.frames import create_local_dataframe, materialize
from deskwatch.operators.joins import salted_join, broadcast_or_salted_join

TILE_ROWS = 256
SKETCH_COUNTERS = 2**20

_NEAREST_ROUNDS = 2
# At or below this many unresolved pairs per member, comparing them all is cheaper than another round.
_FEW_PAIRS_PER_MEMBER = 8
_PAIR_BATCH_SIZE = 2**16


def _sketch_index(shingles: np.ndarray) -> np.ndarray:
    return ((shingles >> 12) % SKETCH_COUNTERS).view(np.int64)


def _find_rare_counters(docs: DataFrame, similarity: Similarity) -> np.ndarray:
    """Return a mask of the shingle sketch counters free of boilerplate. Affects performance only, not the result."""

    def update_sketch(counters: np.ndarray, texts: pa.Array) -> None:
        np.add.at(counters, _sketch_index(np.concatenate([*similarity.sets(texts)])), 1)

    counters = reduce_to_array(
        docs.select("text"), update_sketch, SKETCH_COUNTERS, np.int64
    )
    return counters <= 2 * np.median(counters) + 8


def _build_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a unique ``node`` id per row, with its shingle set's ``size``, 128-bit ``digest`` and band ``keys``."""
    rare_bc = broadcast_model(docs.sparkSession, _find_rare_counters(docs, similarity))

    def profile_batch(texts: pa.Array) -> Columns:
        sets = [*similarity.sets(texts)]
        return {
            "size": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_hexdigest(shingles) for shingles in sets],
            "keys": [
                similarity.band_keys(s, rare_bc.value[_sketch_index(s)]).view(np.int64)
                for s in sets
            ],
        }

    keyed = docs.select("doc_id", document_key().alias("document"), "text")
    profiles = add_arrow_columns(
        keyed, profile_batch, ["text"], "size long, digest string, keys array<long>"
    ).drop("text")
    return materialize(profiles.withColumn("node", F.monotonically_increasing_id()))


def _with_representative(profiles: DataFrame) -> DataFrame:
    by_digest = (
        profiles.where(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("node").alias("representative"), F.count("*"))
    )
    duplicates = by_digest.where(F.col("count(1)") > 1).select(
        "digest", "representative"
    )
    joined = broadcast_or_salted_join(profiles, duplicates, "digest", "left")
    return joined.withColumn("representative", F.coalesce("representative", "node"))


def _build_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return ``(key, node)`` rows that bucket the sets to be compared with each other.

    Near-duplicates share many band keys, whose buckets have almost the same members. Deduplicate identical buckets
    and merge those with the same minimum node hash, so a cluster is not compared again for every key.
    """
    postings = representatives.select(F.explode("keys").alias("key"), "node")
    node_hash = F.xxhash64("node")
    bucket_aggs = (
        F.count("*").alias("size"),
        F.min(node_hash).alias("first"),
        F.bit_xor(node_hash).alias("all"),
    )
    shared_keys = postings.groupBy("key").agg(*bucket_aggs).where(F.col("size") > 1)
    buckets = (
        shared_keys.groupBy("size", "first", "all")
        .agg(F.min("key").alias("key"))
        .select("key", "first")
    )
    return materialize(
        broadcast_or_salted_join(postings, buckets, "key")
        .selectExpr("first AS key", "node")
        .distinct()
    )


def _build_signatures(
    docs: DataFrame, profiles: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, size, bitmap, shingles)``, only for the sets that share a bucket with another."""

    def signature_batch(texts: pa.Array) -> Columns:
        sets = [*similarity.sets(texts)]
        return {
            "size": [*map(len, sets)],
            "bitmap": [*map(bitmap, sets)],
            "shingles": [s.tobytes() for s in sets],
        }

    member_docs = profiles.join(
        members.select("node").distinct(), "node", "left_semi"
    ).select("document", "node")
    texts = (
        join_by_document(docs.select("doc_id", "text"), member_docs, "inner")
        .select("node", "text")
        .distinct()
    )
    return materialize(
        add_arrow_columns(
            texts,
            signature_batch,
            ["text"],
            "size long, bitmap binary, shingles binary",
        ).drop("text")
    )


def _find_unresolved_keys(members: DataFrame) -> DataFrame:
    """Return keys spanning multiple components, with the largest (``main``) and member counts in and outside it."""
    component_sizes = members.groupBy("key", "component").count()
    count = F.col("count")
    return (
        component_sizes.groupBy("key")
        .agg(
            F.max_by("component", count).alias("main"),
            F.max(count).alias("insiders"),
            (F.sum(count) - F.max(count)).alias("outsiders"),
            ((F.sum(count) ** 2 - F.sum(count**2)) / 2).alias("pairs"),
        )
        .where(F.col("outsiders") > 0)
    )


def _assign_block(n_blocks: Column, attempt: int) -> Column:
    return F.pmod(F.xxhash64("key", "node", F.lit(attempt)), n_blocks)


def _build_diagonal_tiles(
    members: DataFrame, tile_rows: int, attempt: int
) -> DataFrame:
    """Hash-partition each key's members into blocks and pair every block with itself."""
    block = _assign_block(
        F.ceil((F.col("insiders") + F.col("outsiders")) / tile_rows), attempt
    )
    return members.withColumns({"block": block, "other_block": block})


def _build_covering_tiles(
    members: DataFrame, tile_rows: int, attempt: int
) -> DataFrame:
    """Pair blocks to cover every pair of a key's members, except pairs within the main component."""
    n_other = F.ceil(F.col("outsiders") / tile_rows)
    n_main = F.ceil(F.col("insiders") / tile_rows)
    in_main = F.col("component") == F.col("main")
    block = F.when(in_main, n_other + _assign_block(n_main, attempt)).otherwise(
        _assign_block(n_other, attempt)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main, n_other).otherwise(n_other + n_main) - 1
    )
    return members.withColumn("block", block).withColumn(
        "other_block", F.explode(paired_blocks)
    )


def _prefilter_pairs(
    tiles: pa.ListArray, similarity: Similarity, nearest_only: bool
) -> Iterator[tuple]:
    """Yield ``(a, b, distance lower bound)`` for pairs passing size and bitmap filters. Tiles are sorted by size."""
    rows = tiles.flatten()
    size, node, component, block = (
        rows.field(name).to_numpy() for name in ("size", "node", "component", "block")
    )
    bitmaps = np.frombuffer(
        b"".join(rows.field("bitmap").to_numpy(False)), np.uint64
    ).reshape(-1, BITMAP_BITS // 64)
    for start, end in pairwise(np.append(0, np.cumsum(tiles.value_lengths())).tolist()):
        is_diagonal = (block[start:end] == block[start]).all()
        window_starts = start + np.searchsorted(
            size[start:end], similarity.smallest_partner(size[start:end])
        )
        for row, window_start in enumerate(window_starts[1:].tolist(), start + 1):
            window = slice(window_start, row)
            is_candidate = (component[window] != component[row]) & (
                is_diagonal | (block[window] != block[row])
            )
            candidates = window_start + np.flatnonzero(is_candidate)
            distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            neighbors = np.flatnonzero(
                distances <= similarity.max_distance(size[row], size[candidates])
            )
            for idx in (
                [neighbors[distances[neighbors].argmin()]]
                if nearest_only and len(neighbors)
                else neighbors
            ):
                yield node[candidates[idx]], node[row], distances[idx]


def _find_candidate_pairs(
    tiled: DataFrame, signatures: DataFrame, similarity: Similarity, nearest_only: bool
) -> DataFrame:
    def prefilter_batch(tiles: pa.ListArray) -> Iterator[Columns]:
        for pairs in batched(
            _prefilter_pairs(tiles, similarity, nearest_only), _PAIR_BATCH_SIZE
        ):
            yield dict(zip(("a", "b", "distance"), np.array(pairs, np.int64).T.copy()))

    tiles = (
        tiled.join(signatures.select("node", "size", "bitmap"), "node")
        .groupBy(
            "key", F.least("block", "other_block"), F.greatest("block", "other_block")
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("size", "node", "component", "block", "bitmap"))
            ).alias("rows")
        )
    )
    pairs = flat_map_arrow(
        tiles.select("rows"), prefilter_batch, "a long, b long, distance long"
    )
    if nearest_only:
        return pairs.groupBy("b").agg(F.min_by("a", "distance").alias("a"))
    return pairs.select("a", "b").distinct()


def _links(
    candidates: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(a, b, n_shared, jaccard)`` for the candidate pairs that meet the similarity threshold."""

    def verify_pairs(a: pa.Array, b: pa.Array, *sides: pa.Array) -> Iterator[Columns]:
        sets = (
            (np.frombuffer(packed.as_buffer(), np.uint64) for packed in side)
            for side in sides
        )
        shared = np.fromiter(map(overlap, *sets), np.int64)
        sizes = [
            pc.binary_length(side).to_numpy().astype(np.int64) // np.uint64().itemsize
            for side in sides
        ]
        linked = similarity.is_enough(shared, *sizes)
        jaccard = shared / (sum(sizes) - shared)
        yield {
            "a": a.filter(linked),
            "b": b.filter(linked),
            "n_shared": shared[linked],
            "jaccard": jaccard[linked],
        }

    pairs = materialize(candidates)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    node_shingles = broadcast_or_salted_join(
        signatures.select("node", "shingles"), nodes, "node", "left_semi"
    )
    for side in "ab":
        pairs = salted_join(pairs, node_shingles.toDF(side, f"{side}_shingles"), side)
    schema = "a long, b long, n_shared long, jaccard double"
    return flat_map_arrow(
        pairs.select("a", "b", "a_shingles", "b_shingles"), verify_pairs, schema
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = broadcast_or_salted_join(rows, components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_components(
    members: DataFrame, signatures: DataFrame, similarity: Similarity, tile_rows: int
) -> DataFrame:
    """Return ``(node, component)`` for the representatives with at least one link."""
    components = create_local_dataframe(
        members.sparkSession, [], "node long, component long"
    )
    for attempt in range(_NEAREST_ROUNDS + 1):
        labelled = _with_component(members, components)
        unresolved_keys = materialize(_find_unresolved_keys(labelled))
        n_pairs, n_members = unresolved_keys.agg(
            F.sum("pairs"), F.sum(F.col("insiders") + F.col("outsiders"))
        ).first()
        if not n_pairs:
            break
        is_last = (
            attempt == _NEAREST_ROUNDS or n_pairs <= _FEW_PAIRS_PER_MEMBER * n_members
        )
        build_tiles = _build_covering_tiles if is_last else _build_diagonal_tiles
        tiled = build_tiles(
            broadcast_or_salted_join(labelled, unresolved_keys, "key"),
            tile_rows,
            attempt,
        )
        links = _links(
            _find_candidate_pairs(tiled, signatures, similarity, not is_last),
            signatures,
            similarity,
        )
        components = connected_components(links.select("a", "b").union(components))
        if is_last:
            break
    return components


class SimilarityJoin(NamedTuple):
    """All similar pairs in a corpus. Rows with equal sets form a *class*, keyed by its first row's ``document_key``.

    ``members`` has ``doc_id``, ``class_key``, ``class_size`` and ``n_shingles`` for every input row. ``pairs`` has one
    row per pair of similar classes: structs ``a`` and ``b`` (first ``doc_id``, ``class_key`` and ``class_size``), the
    ``n_shared`` shingle count and the ``jaccard`` index. ``a`` has the smaller id, nulls last.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other rows similar to each, including exact duplicates."""
        edges = (
            F.struct(F.col(f"{src}.class_key"), F.col(f"{dst}.class_size"))
            for src, dst in ("ab", "ba")
        )
        neighbors = self.pairs.select(F.inline(F.array(*edges))).groupBy("class_key")
        counts = neighbors.agg(F.sum("class_size").alias("n_links"))
        joined = broadcast_or_salted_join(self.members, counts, "class_key", "left")
        return joined.withColumn(
            "n_links", F.coalesce("n_links", F.lit(0)) + F.col("class_size") - 1
        )


def similarity_join(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_rows: int = TILE_ROWS
) -> SimilarityJoin:
    """Find all pairs of similar texts with their exact similarity. Exact duplicates are listed, not paired.

    Rows are matched on text only, regardless of null or duplicate ids. A row without words has a null ``class_key``,
    a ``class_size`` of 1 and no links. Other columns are ignored. A cluster of distinct near-duplicates produces a
    link for every pair, computed in bounded tiles. If only group membership is needed, ``similarity_groups`` handles
    such clusters in linear time.
    """
    profiles = _build_profiles(docs, similarity)
    assigned = _with_representative(profiles)
    members = _build_bucket_members(
        assigned.where(F.col("node") == F.col("representative"))
    )
    signatures = _build_signatures(docs, profiles, members, similarity)
    singletons = members.withColumn("component", F.col("node"))
    tiled = _build_covering_tiles(
        broadcast_or_salted_join(singletons, _find_unresolved_keys(singletons), "key"),
        tile_rows,
        attempt=0,
    )
    links = materialize(
        _links(
            _find_candidate_pairs(tiled, signatures, similarity, False),
            signatures,
            similarity,
        )
    )

    summary = F.struct(
        F.min(document_sort_key()).alias("first"), F.count("*").alias("size")
    ).alias("class")
    classes = materialize(
        assigned.where(F.col("size") > 0).groupBy("representative").agg(summary)
    )
    for side in "ab":
        links = salted_join(links, classes.toDF(side, f"{side}_class"), side)

    def class_columns(col: Column) -> tuple[Column, Column]:
        return col["first"]["document"].alias("class_key"), F.coalesce(
            col["size"], F.lit(1)
        ).alias("class_size")

    ordered = {
        "a": F.least("a_class", "b_class"),
        "b": F.greatest("a_class", "b_class"),
    }
    sides = (
        F.struct(col["first"]["doc_id"].alias("doc_id"), *class_columns(col)).alias(
            side
        )
        for side, col in ordered.items()
    )
    rows = salted_join(
        assigned.select("doc_id", "size", "representative"),
        classes,
        "representative",
        "left",
    )
    return SimilarityJoin(
        members=rows.select(
            "doc_id", *class_columns(F.col("class")), F.col("size").alias("n_shingles")
        ),
        pairs=links.select(*sides, "n_shared", "jaccard"),
    )


def similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``group_size``, ``is_first`` and ``document`` for each row.

    A group is a connected component of the similarity graph. ``component_id`` is its smallest ``doc_id``, and is null
    only if all its ids are. ``is_first`` flags the document with that id; ``document`` is the row's ``document_key``.
    Rows are matched on text only: repeated rows are duplicates, but rows that only share an id are not. A row
    without words forms its own group. Shingles are compared by 64-bit hash. The result is exact at any threshold,
    but below about 0.6 the band keys lose selectivity and the cost becomes quadratic in the number of rows.
    """
    profiles = _build_profiles(docs, similarity)
    assigned = _with_representative(profiles)
    members = _build_bucket_members(
        assigned.where(F.col("node") == F.col("representative"))
    )
    components = _find_components(
        members,
        _build_signatures(docs, profiles, members, similarity),
        similarity,
        tile_rows,
    )
    rows = assigned.select(
        "doc_id", "document", "size", F.col("representative").alias("node")
    )
    rows = materialize(_with_component(rows, components))
    groups = rows.groupBy("component").agg(
        F.min(document_sort_key()).alias("first"), F.count("*").alias("group_size")
    )
    first_doc = F.coalesce("first", document_sort_key())
    return broadcast_or_salted_join(
        rows, groups.where(F.col("group_size") > 1), "component", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        first_doc["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (first_doc["document"] == F.col("document")).alias("is_first"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unchanged row per ``similarity_groups`` group: the one with the smallest ``doc_id``."""
    keep_col = unique_column_name(docs, "stays")
    duplicates = similarity_groups(docs, similarity).where(F.col("group_size") > 1)
    keep_flags = duplicates.groupBy("document").agg(
        F.every("is_first").alias(keep_col), F.count("*").alias("rows")
    )
    # Only flag documents to drop, and retained documents that have duplicate rows.
    flagged = join_by_document(
        docs,
        keep_flags.where(~F.col(keep_col) | (F.col("rows") > 1)).drop("rows"),
        "left",
    )
    deduplicated = flagged.where(F.col(keep_col)).dropDuplicates(["doc_id", "text"])
    return flagged.where(F.isnull(keep_col)).union(deduplicated).drop(keep_col)
