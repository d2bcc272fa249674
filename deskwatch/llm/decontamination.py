"""Detect benchmark text in training documents with spaced seeds, allowing substitutions (Ma, Tromp and Li, 2002).

A *seed* is a hash of the words selected by a fixed mask, which skips some positions. Document seeds are joined
with benchmark seeds, and each hit is verified by comparing the surrounding words. A Bloom filter of the
benchmark seeds removes nearly all of the corpus before the join.

Text is split on whitespace into words, which are lowercased and stripped of everything but letters and digits.
Words that end up empty are dropped. Words are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.errors import ConfigurationError
from deskwatch.functions.arrays import from_matrix
from deskwatch.llm.rows import document_key, join_by_document
from deskwatch.llm.tasks import (
    Columns,
    reduce_to_array,
    flat_map_arrow,
    broadcast_model,
)
from deskwatch.llm.words import Words, mix64, window_hashes
from deskwatch.operators.frames import materialize, with_columns_no_inline
from deskwatch.operators.joins import broadcast_or_salted_join

# The Bloom filter grows with the benchmark up to this size. Beyond it, more false positives reach the join,
# but no matches are lost.
MAX_FILTER_BITS = 2**28
_BITS_PER_SEED = 128
_BLOOM_PROBES = 3
_SEED_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SeedConfig:
    """Overlap criteria and the seed masks used to detect overlaps.

    Two texts overlap if an aligned run of ``window`` words has at most ``substitutions`` mismatches. The masks are
    validated to hit every such window, wherever the substitutions occur, so no overlap is missed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "11001110011")

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window <= 32
            for mask in self.masks
        ):
            raise ConfigurationError(
                "Masks must begin and end with 1 and fit in a window of at most 32 words."
            )
        shifted_masks = [
            {shift + offset for offset in offsets}
            for offsets in self.places
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(offsets.isdisjoint(mismatches) for offsets in shifted_masks):
                raise ConfigurationError(
                    f"The masks miss a window with substitutions at {mismatches}."
                )

    @property
    def places(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def context(self) -> range:
        """The offsets, relative to a seed's first word, that a window containing the seed can span."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of_lists(pc.utf8_split_whitespace(texts))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    return words._replace(vocabulary=normalized).where(pc.not_equal(normalized, ""))


def _generate_seeds(
    ids: pa.Array,
    texts: pa.Array,
    config: SeedConfig,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> Iterator[Columns]:
    """Yield batches of the seeds at the indices returned by ``select_seeds``, with their context word hashes."""
    words = _normalize_words(texts)
    text_indices = words.owners()
    # Pad each text with a window of zeros on both sides so that no context extends into another text.
    positions = np.arange(len(text_indices)) + (text_indices + 1) * config.window
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * config.window, np.uint64)
    padded[positions] = words.hashes() | 1
    for mask in config.places:
        seeds = window_hashes(padded, mask)
        selected = select_seeds(seeds)
        selected = selected[(padded[selected] > 0) & (padded[selected + mask[-1]] > 0)]
        for batch_start in range(0, len(selected), _SEED_BATCH_SIZE):
            starts = selected[batch_start : batch_start + _SEED_BATCH_SIZE]
            word_indices = np.searchsorted(positions, starts)
            yield {
                "id": ids.take(text_indices[word_indices]),
                "seed": seeds[starts].view(np.int64),
                "place": word_indices - words.offsets[text_indices[word_indices]],
                "n_words": words.counts()[text_indices[word_indices]],
                "context": from_matrix(
                    padded[starts[:, None] + config.context].view(np.int64)
                ),
            }


def _build_seed_table(
    rows: DataFrame,
    config: SeedConfig,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    (_, id_type), _ = rows.dtypes
    schema = f"id {id_type}, seed long, place long, n_words long, context array<long>"
    return materialize(
        flat_map_arrow(
            rows,
            lambda ids, texts: _generate_seeds(ids, texts, config, select_seeds),
            schema,
        )
    )


def _bloom_positions(
    seeds: np.ndarray, bloom: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's byte index and bitmask in the Bloom filter."""
    return ((seeds >> 3) & (len(bloom) - 1)).view(np.int64), np.uint8(1) << (
        seeds.astype(np.uint8) & 7
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    def insert(bloom: np.ndarray, column: pa.Array) -> None:
        probes = column.to_numpy().view(np.uint64)
        for _ in range(_BLOOM_PROBES):
            np.bitwise_or.at(bloom, *_bloom_positions(probes, bloom))
            probes = mix64(probes)

    n_bits = min(
        1 << (_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    return reduce_to_array(
        seeds.select("seed"), insert, n_bits // 8, np.uint8, np.bitwise_or
    )


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    indices = np.arange(len(seeds))
    for _ in range(_BLOOM_PROBES):
        byte_index, bitmask = _bloom_positions(seeds, bloom)
        is_set = bloom[byte_index] & bitmask > 0
        indices = indices[is_set]
        seeds = mix64(seeds[is_set])
    return indices


def _match_bitmask(config: SeedConfig) -> Column:
    """Build a bitmask of the context positions where the document and benchmark item have the same word."""
    doc_context = F.col("context")
    item_context = F.col("item_context")
    matches = (
        (doc_context[i] == item_context[i]) & (doc_context[i] != 0)
        for i in range(len(config.context))
    )
    return reduce(
        add,
        (F.shiftleft(is_match.cast("long"), i) for i, is_match in enumerate(matches)),
    )


def _verify_matches(agreement: Column, config: SeedConfig) -> Column:
    """Keep only the bits of ``agreement`` that fall in a window with the required number of matches."""
    shifts = range(len(config.context) - config.window + 1)
    windows = [
        agreement.bitwiseAND((2**config.window - 1) << shift) for shift in shifts
    ]
    verified_windows = [
        F.when(F.bit_count(window) >= F.col("needed"), window).otherwise(0)
        for window in windows
    ]
    return reduce(lambda acc, window: acc.bitwiseOR(window), verified_windows)


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig
) -> DataFrame:
    items = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "text")
    )
    item_seeds = _build_seed_table(
        items, config, lambda seeds: np.arange(len(seeds))
    ).select(
        "seed",
        F.col("id").alias("item_id"),
        F.col("context").alias("item_context"),
        F.least("n_words", F.lit(config.window - config.substitutions)).alias("needed"),
    )
    bloom = broadcast_model(docs.sparkSession, _build_bloom_filter(item_seeds))
    keyed_docs = docs.select(
        F.struct("doc_id", document_key().alias("document")).alias("id"), "text"
    )
    doc_seeds = _build_seed_table(
        keyed_docs, config, lambda seeds: _probe_bloom_filter(seeds, bloom.value)
    )
    hits = broadcast_or_salted_join(
        doc_seeds, item_seeds, "seed", value_bytes=8 * len(config.context)
    )
    hits = with_columns_no_inline(hits, agreement=_match_bitmask(config))
    hits = with_columns_no_inline(
        hits, bits=_verify_matches(F.col("agreement"), config)
    )
    bits = F.col("bits")
    context_start = F.col("place") + config.context.start
    return hits.where(bits != 0).select(
        "id.*",
        "item_id",
        (context_start + F.bit_count(bits.bitwiseAND(-bits) - 1)).alias("first_word"),
        (context_start + F.length(F.bin(bits)) - 1).alias("last_word"),
    )


def _overlap_bounds() -> list[Column]:
    return [
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, last_word)`` for each overlapping document and benchmark item pair.

    ``benchmark`` must have ``item_id`` and ``text``. ``first_word`` and ``last_word`` are zero-based, inclusive word
    indices spanning all of the document's overlaps with the item. An item too short for a window must match in
    full. An item too short for any mask, such as a null or empty one, is not evidence of contamination and never
    matches. Items are deduplicated by text, keeping the smallest ID, and duplicate documents are reported once.
    """
    hits = _find_verified_hits(docs, benchmark, config)
    return (
        hits.groupBy("document", "doc_id", "item_id")
        .agg(*_overlap_bounds())
        .drop("document")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Add ``n_items``, ``first_word``, ``last_word`` (null if clean) and ``contaminated``; see ``find_overlaps``.

    Each row is evaluated on its own text, even if its ID is null or duplicated.
    """
    hits = _find_verified_hits(docs, benchmark, config)
    overlaps = hits.groupBy("document").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), *_overlap_bounds()
    )
    flagged = join_by_document(
        docs, overlaps.withColumn("contaminated", F.lit(True)), "left"
    )
    return flagged.withColumns(
        {
            "n_items": F.coalesce("n_items", F.lit(0)),
            "contaminated": F.isnotnull("contaminated"),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, leaving the rest unchanged; see ``find_overlaps``."""
    return join_by_document(
        docs,
        _find_verified_hits(docs, benchmark, config).select("document").distinct(),
        "left_anti",
    )
