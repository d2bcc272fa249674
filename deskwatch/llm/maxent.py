"""A maximum-entropy next-token model with hashed features and a class-factored softmax.

Tokens are *slots*: integer ids below ``classes ** 2``, with class ``slot // classes``. A slot's probability is
``P(class) * P(slot | class)``, so each token requires only two small softmaxes (Goodman, 2001). Each context
feature is hashed to a row of a shared weight table, and that row is added to the logits (Mikolov et al., 2011).

When several words share a slot, ``words`` identifies each token's word as a 64-bit integer. Context features are
then built from those values, and slots are used only as prediction targets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from deskwatch.llm.words import mix64, window_hashes

# Each feature uses the tokens at these offsets before the target token: two n-grams and two skip-grams.
CONTEXTS = ((1,), (2, 1), (2,), (3,))

_MAX_CONTEXT_OFFSET = max(map(max, CONTEXTS))
_TOKEN_BATCH_SIZE = 2048
# Pseudocount that damps updates, as if each weight had this many extra observations with zero error.
_PRIOR_COUNT = 4.0


class _SoftmaxBatch(NamedTuple):
    """Softmax results for a batch of tokens: weight row indices, predicted distributions and true outcomes."""

    tokens: slice
    rows: np.ndarray
    probabilities: np.ndarray
    outcomes: np.ndarray


@dataclass(frozen=True)
class MaxentModel:
    """Model parameters. ``priors`` holds fixed unigram logits: one row per class, then a row of class logits."""

    priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_unigrams(
        cls, slot_mass: np.ndarray, classes: int, hash_rows: int
    ) -> MaxentModel:
        """Create a unigram model with slot probabilities proportional to ``slot_mass``."""
        mass = slot_mass.reshape(classes, classes)
        mass = np.vstack([mass, mass.sum(axis=1)])
        priors = np.log(
            np.maximum(mass / np.maximum(mass.sum(axis=1, keepdims=True), 1), 1e-20)
        )
        return cls(
            priors.astype(np.float32), np.zeros((hash_rows, classes), np.float32)
        )

    def _features(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one feature hash per context and token. Each text is left-padded with a reserved padding token."""
        positions = (
            np.arange(len(words))
            + np.repeat(np.arange(len(lengths)) + 1, lengths) * _MAX_CONTEXT_OFFSET
        )
        history = np.zeros(len(words) + len(lengths) * _MAX_CONTEXT_OFFSET, np.uint64)
        history[positions] = words.astype(np.uint64) + 1
        masks = (
            [_MAX_CONTEXT_OFFSET - offset for offset in offsets] for offsets in CONTEXTS
        )
        return np.array(
            [
                window_hashes(history, mask)[positions - _MAX_CONTEXT_OFFSET]
                for mask in masks
            ]
        )

    def _decisions(
        self, slots: np.ndarray, lengths: np.ndarray, words: np.ndarray | None
    ) -> Iterator[_SoftmaxBatch]:
        hash_rows, classes = self.weights.shape
        features = self._features(slots if words is None else words, lengths)
        ones = np.ones(classes, np.float32)
        salts = mix64(np.arange(classes + 1, dtype=np.uint64))
        for start in range(0, len(slots), _TOKEN_BATCH_SIZE):
            tokens = slice(start, start + _TOKEN_BATCH_SIZE)
            class_ids, member_ids = np.divmod(slots[tokens].astype(np.int64), classes)
            for parents, outcomes in (
                (np.full_like(class_ids, classes), class_ids),
                (class_ids, member_ids),
            ):
                rows = (
                    ((features[:, tokens] ^ salts[parents]) >> 32)
                    * np.uint64(hash_rows)
                    >> 32
                ).view(np.int64)
                logits = self.priors.take(parents, axis=0)
                for feature_rows in rows:
                    logits += self.weights.take(feature_rows, axis=0)
                probabilities = np.exp(logits, out=logits)
                probabilities *= 1 / np.einsum("tc,c->t", probabilities, ones)[:, None]
                yield _SoftmaxBatch(tokens, rows, probabilities, outcomes)

    def log10_probabilities(
        self, slots: np.ndarray, lengths: np.ndarray, words: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each token's conditional log10 probability for concatenated texts of the given ``lengths``."""
        scores = np.zeros(len(slots))
        for tokens, _, probabilities, outcomes in self._decisions(
            slots, lengths, words
        ):
            scores[tokens] += np.log10(
                probabilities[np.arange(len(outcomes)), outcomes], dtype=float
            )
        return scores

    def add_statistics(
        self,
        statistics: np.ndarray,
        slots: np.ndarray,
        lengths: np.ndarray,
        words: np.ndarray | None = None,
    ) -> None:
        """Accumulate each weight's observed and expected counts in place in the two halves of a flat float32 array.

        Their difference is the gradient of the log-likelihood.
        """
        observed, expected = statistics.reshape(2, -1)
        classes = self.weights.shape[1]
        for _, rows, probabilities, outcomes in self._decisions(slots, lengths, words):
            np.add.at(observed, (rows * classes + outcomes).ravel(), np.float32(1))
            # View as complex64 to add two adjacent float32 values per operation.
            pairs = probabilities.view(np.complex64)
            for feature_rows in rows:
                indices = (feature_rows * pairs.shape[1])[:, None] + np.arange(
                    pairs.shape[1]
                )
                np.add.at(expected.view(np.complex64), indices.ravel(), pairs.ravel())

    def updated(self, statistics: np.ndarray) -> MaxentModel:
        """Return the model after one gradient step, scaled per weight by its count.

        As in iterative scaling, the step is divided by the number of features, so no logit changes by more than 2.
        """
        observed, expected = statistics.reshape(2, *self.weights.shape)
        step = (
            (observed - expected)
            / ((observed + expected) / 2 + _PRIOR_COUNT)
            / len(CONTEXTS)
        )
        return replace(self, weights=self.weights + step)
