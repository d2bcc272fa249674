"""Train a maximum-entropy language model on a corpus and use it to score whole texts.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. The most frequent tokens each
get a dedicated ``MaxentModel`` slot. All others are hashed by prefix into shared slots, whose probability is split
in proportion to add-one smoothed training counts, with one count reserved for unseen words. Every corpus word thus
has its own probability, and token probabilities sum to 1 in any context. Slots are shared only for outputs; context
words are represented by a hash of the full word.

The vocabulary grows with the corpus, so it stays a DataFrame. Only its bounded head is broadcast; the tail is joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.errors import ConfigurationError
from deskwatch.llm.maxent import MaxentModel
from deskwatch.llm.rows import columns_except
from deskwatch.llm.tasks import (
    Columns,
    reduce_to_array,
    add_arrow_columns,
    flat_map_arrow,
    broadcast_model,
)
from deskwatch.llm.words import Words
from deskwatch.operators.frames import materialize
from deskwatch.operators.joins import salted_join
from deskwatch.sources.workspace import scratch_folder

# The empty string cannot collide with a real word.
END_TOKEN = ""
SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")

_PREFIX_LENGTH = 3
_SLOTS_PER_SHARED_SLOT = 4
# Longer words are excluded from the head to bound its memory use.
_MAX_HEAD_WORD_LENGTH = 40


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))


def _hash_prefixes(words: pa.Array) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(words, 0, _PREFIX_LENGTH).dictionary_encode()
    hashes = np.array(
        [zlib.crc32(prefix.encode()) for prefix in prefixes.dictionary.to_pylist()],
        np.int64,
    )
    return hashes[prefixes.indices.to_numpy()]


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary ``head``, sorted by descending count. The first ``own_slots`` words use their rank as slot."""

    head: pa.Array
    counts: np.ndarray
    own_slots: int
    slot_mass: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot and count. The count is 0 for words outside the head."""
        ranks = pc.index_in(words, self.head).fill_null(-1).to_numpy()
        shared = self.own_slots + _hash_prefixes(words) % (
            len(self.slot_mass) - self.own_slots
        )
        return (
            np.where((ranks >= 0) & (ranks < self.own_slots), ranks, shared),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``tail`` has the ``word`` and ``count`` of every training word outside the lexicon's head."""

    lexicon: Lexicon
    tail: DataFrame
    maxent: MaxentModel
    train_tokens: int
    train_types: int


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_batch(texts: pa.Array) -> Iterator[Columns]:
        tokens = _tokenize(texts)
        yield {
            "word": tokens.vocabulary,
            "count": np.bincount(tokens.codes, minlength=len(tokens.vocabulary)),
        }

    partial_counts = flat_map_arrow(
        docs.select("text"), count_batch, "word string, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _build_lexicon(head: DataFrame, tail: DataFrame, n_slots: int) -> Lexicon:
    ranked = head.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    n_shared = n_slots // _SLOTS_PER_SHARED_SLOT
    n_dedicated = n_slots - n_shared
    mass = np.zeros(n_slots)
    lexicon = Lexicon(
        ranked["word"].combine_chunks(), ranked["count"].to_numpy(), n_dedicated, mass
    )
    mass[n_dedicated:] = 1
    np.add.at(mass, lexicon.look_up(lexicon.head)[0], lexicon.counts + 1)
    slot = n_dedicated + F.crc32(F.substring("word", 1, _PREFIX_LENGTH)) % n_shared
    for slot_id, total in tail.groupBy(slot).agg(F.sum(F.col("count") + 1)).collect():
        mass[slot_id] += total
    return lexicon


def _gradient_step(
    batch: DataFrame, lexicon_bc: Broadcast, model: MaxentModel
) -> MaxentModel:
    model_bc = broadcast_model(batch.sparkSession, model)

    def accumulate(statistics: np.ndarray, texts: pa.Array) -> None:
        tokens = _tokenize(texts)
        slots = lexicon_bc.value.look_up(tokens.vocabulary)[0][tokens.codes]
        # Single precision is fast and accurate enough for one slice, but not for a task's running total.
        slice_statistics = np.zeros(len(statistics), np.float32)
        model_bc.value.add_statistics(
            slice_statistics, slots, tokens.counts(), tokens.hashes()
        )
        statistics += slice_statistics

    try:
        return model.updated(
            reduce_to_array(
                batch, accumulate, 2 * model.weights.size, np.float64
            ).astype(np.float32)
        )
    finally:
        model_bc.destroy()


def _fit(
    docs: DataFrame, lexicon_bc: Broadcast, model: MaxentModel, steps: int
) -> MaxentModel:
    """Train one epoch in ``steps`` batches. Texts are partitioned once, so each step reads only its own partition."""
    spark = docs.sparkSession
    batched = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(steps)).alias("step"), "text"
    )
    with scratch_folder(spark) as folder:
        path = (folder / "batches").path
        batched.write.partitionBy("step").parquet(path)
        partitioned = spark.read.schema("text string, step long").parquet(path)
        for step in range(steps):
            model = _gradient_step(
                partitioned.where(F.col("step") == step).select("text"),
                lexicon_bc,
                model,
            )
    return model


def train_language_model(
    docs: DataFrame,
    classes: int = 48,
    hash_rows: int = 2**14,
    steps: int = 6,
    head_words: int = 2**20,
) -> LanguageModel:
    """Train on every token of every row, including duplicate rows. A null text counts as one end token.

    The model has ``classes ** 2`` slots and ``hash_rows * classes`` weights. Rows are hash-partitioned into ``steps``
    batches. For each batch, tasks compute gradients at the broadcast weights and Spark sums them, so the result is
    independent of the cluster up to rounding. The head holds words with a relative frequency of at least
    ``1 / head_words``, which caps its size at ``head_words``. Empty input gives a model with an empty vocabulary.
    """
    if classes % 2 or not 2 <= classes <= 256:
        raise ConfigurationError(
            "The number of classes must be even and from 2 to 256."
        )
    counts = _count_tokens(docs)
    n_tokens, n_types = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    in_head = (F.col("count") >= n_tokens / head_words) & (
        F.length("word") <= _MAX_HEAD_WORD_LENGTH
    )
    lexicon = _build_lexicon(counts.where(in_head), counts.where(~in_head), classes**2)
    unigrams = MaxentModel.of_unigrams(lexicon.slot_mass, classes, hash_rows)
    maxent = (
        _fit(docs, broadcast_model(docs.sparkSession, lexicon), unigrams, steps)
        if n_tokens and steps
        else unigrams
    )
    return LanguageModel(lexicon, counts.where(~in_head), maxent, n_tokens, n_types)


def _score_with_head(texts: pa.Array, lexicon: Lexicon, maxent: MaxentModel) -> Columns:
    """Score texts treating words outside the head as unseen, and return those words as ``rare_words``."""
    tokens = _tokenize(texts)
    slots, counts = lexicon.look_up(tokens.vocabulary)
    slot_log_probs = tokens.sums(
        maxent.log10_probabilities(
            slots[tokens.codes], tokens.counts(), tokens.hashes()
        )
    )
    rare = tokens.where(counts == 0)
    rare_words = pa.ListArray.from_arrays(
        rare.offsets.astype(np.int32), rare.vocabulary.take(rare.codes)
    )
    return {
        "n_tokens": tokens.counts(),
        "n_known": tokens.totals(counts > 0),
        "log_counts": tokens.totals(np.log10(counts + 1)),
        "score": slot_log_probs
        + tokens.totals(np.log10((counts + 1) / lexicon.slot_mass[slots])),
        "rare_words": pc.binary_join(rare_words, pa.scalar(" ", rare.vocabulary.type)),
    }


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text: ``score`` under the model, and ``base_score`` under an
    add-one smoothed unigram baseline. A null or empty text counts as one end token. Rows are scored independently.
    """
    model_bc = broadcast_model(docs.sparkSession, (model.lexicon, model.maxent))
    packed = docs.select(
        F.struct(*columns_except(docs, "text", *SCORE_COLUMNS)).alias("others"), "text"
    )
    schema = "n_tokens long, n_known long, log_counts double, score double, rare_words string"
    scored = add_arrow_columns(
        packed, lambda texts: _score_with_head(texts, *model_bc.value), ["text"], schema
    )
    scored = materialize(
        scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare = scored.where(F.col("rare_words") != "").select(
        "row", F.explode(F.split("rare_words", " ")).alias("word")
    )
    known = salted_join(rare, model.tail, "word").groupBy("row")
    known = known.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )
    tail_correction = F.coalesce("rare_log_counts", F.lit(0.0))
    log_total = F.log10(F.lit(model.train_tokens + model.train_types + 1))
    return scored.join(known, "row", "left").select(
        "others.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + tail_correction - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("score") + tail_correction).alias("score"),
    )
