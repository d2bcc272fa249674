"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word found in any language's profile is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its longest known character n-grams. A text's score is the mean over its words, defined as
lowercased runs of letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.rows import hash_fraction
from deskwatch.llm.tasks import (
    Columns,
    add_arrow_columns,
    flat_map_arrow,
    broadcast_model,
)
from deskwatch.llm.words import Words, expand_ranges, hash_strings, window_hashes
from deskwatch.operators.frames import materialize
from deskwatch.operators.joins import broadcast_or_salted_join

UNDETERMINED = "und"

# A feature's size is its n-gram length, or this sentinel for whole words.
_WORD_FEATURE_SIZE = 0
# Longer words fall back to their n-grams, which bounds a profile's memory use.
_MAX_WORD_LENGTH = 40


def _extract_words(tokens: pa.Array) -> Words:
    """Split each token into words: a letter followed by any letters and combining marks."""
    space_prefixed = pc.utf8_replace_slice(pc.utf8_lower(tokens), 0, 0, " ")
    return Words.of_lists(pc.split_pattern_regex(space_prefixed, r"[^\pL\pM]\PL*"))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _PaddedWords:
    """Concatenated words, each padded with a space on both sides so that n-grams capture word boundaries."""

    def __init__(self, words: pa.Array):
        self.text = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's word index, position in ``text`` and hash. Unigrams exclude the padding."""
        padding = int(size == 1)
        counts = np.maximum(self.lengths - 2 * padding - size + 1, 0)
        positions = expand_ranges(self.starts + padding, counts)
        hashes = window_hashes(_code_points(self.text), range(size))[positions]
        return np.repeat(np.arange(len(counts)), counts), positions, hashes


@dataclass(frozen=True)
class _Profile:
    """Inverted index from the features of one size to their languages and gains (log10 frequency above the floor)."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, size: int, languages: pa.Array) -> _Profile:
        texts = entries["feature"].combine_chunks()
        if size == _WORD_FEATURE_SIZE:
            hashes = hash_strings(texts)
        else:
            hashes = window_hashes(
                _code_points("".join(texts.to_numpy(zero_copy_only=False))), range(size)
            )[::size]
        order = np.argsort(hashes)
        features, starts = np.unique(hashes[order], return_index=True)
        lang_ids = pc.index_in(entries["lang"], languages).to_numpy()[order]
        return cls(
            pd.Index(features),
            np.append(starts, len(order)),
            lang_ids,
            entries["gain"].to_numpy()[order],
        )

    def score(
        self, words: np.ndarray, hashes: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each word's known features to its ``scores`` row. Return a mask of the scored words."""
        feature_ids = self.features.get_indexer(hashes)
        words = words[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        n_known = np.bincount(words, minlength=len(scores))
        lengths = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = expand_ranges(self.offsets[feature_ids], lengths)
        words = np.repeat(words, lengths)
        flat_indices = words * scores.shape[1] + self.languages[entries]
        np.add.at(
            scores.reshape(-1), flat_indices, self.gains[entries] / n_known[words]
        )
        return n_known > 0


@dataclass(frozen=True)
class LanguageProfiles:
    """The languages in alphabetical order, and one profile per feature size."""

    languages: tuple[str, ...]
    by_size: dict[int, _Profile]

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unknown = np.arange(len(words))
        unknown = unknown[
            ~self.by_size[_WORD_FEATURE_SIZE].score(
                unknown, hash_strings(words), scores
            )
        ]
        for size in range(max(self.by_size), 0, -1):
            word_ids, _, hashes = _PaddedWords(words.take(unknown)).grams(size)
            unknown = unknown[
                ~self.by_size[size].score(unknown[word_ids], hashes, scores)[unknown]
            ]
        return scores

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``lang_pred`` and ``score`` for a batch of texts."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        tokens = Words.of(texts)
        words = _extract_words(tokens.vocabulary)
        n_words = tokens.totals(words.counts())
        totals = [
            tokens.totals(words.totals(scores))
            for scores in self._word_scores(words.vocabulary).T
        ]
        means = np.array(totals) / np.maximum(n_words, 1)
        confidence = 1 / (10 ** (means - means.max(axis=0))).sum(axis=0)
        best = np.array(self.languages, object)[means.argmax(axis=0)]
        return {
            "lang_pred": np.where(n_words > 0, best, UNDETERMINED),
            "score": np.where(n_words > 0, confidence, 0),
        }


def _count_features(
    langs: pa.Array, texts: pa.Array, longest_gram: int
) -> Iterator[Columns]:
    for lang in langs.unique():
        tokens = Words.of(texts.filter(pc.equal(langs, lang)))
        token_words = _extract_words(tokens.vocabulary)
        weights = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))[
            token_words.owners()
        ]
        counts = np.bincount(token_words.codes, weights, len(token_words.vocabulary))
        words = token_words.vocabulary.filter(counts > 0)
        counts = counts[counts > 0]
        counts_by_size, padded = {_WORD_FEATURE_SIZE: (words, counts)}, _PaddedWords(
            words
        )
        for size in range(1, longest_gram + 1):
            word_ids, positions, hashes = padded.grams(size)
            _, first_indices, ngram_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            ngrams = [
                padded.text[pos : pos + size]
                for pos in positions[first_indices].tolist()
            ]
            counts_by_size[size] = ngrams, np.bincount(ngram_ids, counts[word_ids])
        for size, (features, totals) in counts_by_size.items():
            constant_cols = {
                "lang": pa.repeat(lang, len(totals)),
                "size": np.full(len(totals), size),
            }
            yield constant_cols | {
                "feature": features,
                "count": totals.astype(np.int64),
            }


def train_language_profiles(
    docs: DataFrame,
    documents_per_language: int = 10_000,
    longest_gram: int = 5,
    max_features: int = 1_000_000,
) -> LanguageProfiles:
    """Train language profiles on the rows with non-null ``lang`` and ``text``.

    A language with more than ``documents_per_language`` rows is downsampled by hash to about that many.
    ``max_features`` is split into an equal budget per language and feature size. A feature is kept if its relative
    frequency is at least 1 / budget, which enforces the limit without ranking. A feature missing from a language is
    assigned a tenth of that minimum frequency.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["lang"])
    doc_counts = materialize(
        labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    )
    sample = broadcast_or_salted_join(labelled, doc_counts, "lang").where(
        hash_fraction("doc_id", "text") * F.col("documents") < documents_per_language
    )
    partial_counts = flat_map_arrow(
        sample.select("lang", "text"),
        lambda langs, texts: _count_features(langs, texts, longest_gram),
        "lang string, size int, feature string, count long",
    )
    counts = materialize(
        partial_counts.groupBy("lang", "size", "feature").agg(
            F.sum("count").alias("count")
        )
    )
    sums_by_size = (
        F.sum(F.when(F.col("size") == size, F.col("count")))
        for size in range(longest_gram + 1)
    )
    totals = counts.groupBy("lang").agg(F.array(*sums_by_size).alias("all"))
    min_frequency = max(doc_counts.count(), 1) * (longest_gram + 1) / max_features
    frequency = F.col("count") / F.col("all")[F.col("size")]
    entries = (
        broadcast_or_salted_join(counts, totals, "lang")
        .where((frequency >= min_frequency) & (F.length("feature") <= _MAX_WORD_LENGTH))
        .select(
            "lang",
            "size",
            "feature",
            (F.log10(frequency / min_frequency) + 1).alias("gain"),
        )
        .toArrow()
    )
    languages = entries["lang"].unique().sort()
    by_size = {
        size: _Profile.of(entries.filter(pc.field("size") == size), size, languages)
        for size in range(longest_gram + 1)
    }
    return LanguageProfiles(tuple(languages.to_pylist()), by_size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, using only the full ``text``. Requires no shuffle.

    The score is the top language's mean word likelihood, normalized across languages to between 0 and 1. A text that
    is null or has no letters gets ``und`` with score 0, as does every text if the profiles are empty. Ties are broken
    alphabetically.
    """
    profiles_bc = broadcast_model(docs.sparkSession, profiles)
    return add_arrow_columns(
        docs,
        lambda texts: profiles_bc.value.predict(texts),
        ["text"],
        "lang_pred string, score double",
    )
