"""Detection and redaction of personally identifiable information (PII).

Emails, IPv4 addresses, payment cards and international phone numbers that match strict formats are always reported.
In addition, permissive generators produce overlapping candidates, which gradient-boosted trees score using format
and context features. Candidates are accepted if their calibrated probability meets the threshold for their kind.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.arrays import from_matrix
from deskwatch.functions.trees import Forest, predict_margins
from deskwatch.llm.pii_candidates import (
    STRICT_KINDS,
    FEATURES,
    KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    extract_span_features,
)
from deskwatch.llm.rows import bounded_sample
from deskwatch.llm.tasks import (
    Columns,
    add_arrow_columns,
    flat_map_arrow,
    broadcast_model,
)
from deskwatch.operators.frames import materialize
from deskwatch.sources.models import load_forest, save_boosted_model
from deskwatch.sources.workspace import scratch_folder

SPANS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,probability:double,certain:boolean>>"
)

_CANDIDATE_BATCH_SIZE = 4096
# One in this many annotated texts is held out from training for calibration.
_CALIBRATION_STRIDE = 4
_TRAINING_PARTITIONS = 2

log = logging.getLogger(__name__)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _featurize_candidates(
    texts: pa.Array,
) -> Iterator[tuple[tuple[int, ...], tuple[Span, ...], pa.Array]]:
    """Yield the candidates' row indices, spans and feature vectors in batches of bounded size."""
    for batch in batched(find_candidate_spans(texts), _CANDIDATE_BATCH_SIZE):
        rows, _, spans = zip(*batch)
        features = np.array(
            [[*extract_span_features(text, span).values()] for _, text, span in batch],
            float,
        )
        yield rows, spans, from_matrix(features)


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, a calibration slope and intercept, and a probability threshold per kind."""

    forest: Forest
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def untrained(cls) -> SpanModel:
        """Return a model that detects only strict-format matches."""
        return cls(Forest(FEATURES, 0.0, [], []), (1.0, 0.0), {})

    def _accepted(self, texts: pa.Array) -> Iterator[tuple[int, Span, float]]:
        for rows, spans, features in (
            _featurize_candidates(texts) if self.thresholds else ()
        ):
            probabilities = _sigmoid(
                np.polyval(self.calibration, predict_margins(self.forest, features))
            )
            for row, span, probability in zip(rows, spans, probabilities.tolist()):
                if probability >= self.thresholds.get(span.kind, np.inf):
                    yield row, span, probability

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's PII spans, resolving candidate overlaps by highest probability times length."""
        detections = [[] for _ in range(len(texts))]
        candidates_by_row = {}
        for row, _, span in find_strict_spans(texts):
            detections[row].append((*span, 1.0, True))
        for row, span, probability in self._accepted(texts):
            candidates_by_row.setdefault(row, []).append(
                (-probability * (span.end - span.start), span, probability)
            )
        for row, candidates in candidates_by_row.items():
            covered = np.zeros(max(span.end for _, span, _ in candidates), bool)
            for _, start, end, *_ in detections[row]:
                covered[start:end] = True
            for _, span, probability in sorted(candidates):
                if not covered[span.start : span.end].any():
                    covered[span.start : span.end] = True
                    detections[row].append((*span, probability, False))
        return [
            sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
            for spans in detections
        ]


def _label_candidates(
    texts: pa.Array, annotations: pa.Array, folds: pa.Array
) -> Iterator[Columns]:
    ground_truth = [
        {Span(**span) for span in spans or () if span}
        for spans in annotations.to_pylist()
    ]
    for rows, spans, features in _featurize_candidates(texts):
        yield {
            "fold": folds.take(np.array(rows)),
            "kind": [span.kind for span in spans],
            "inputs": features,
            "label": [
                float(span in ground_truth[row]) for row, span in zip(rows, spans)
            ],
        }


def _fit_boosted_trees(examples: DataFrame, trees: int, depth: int) -> Forest:
    # Repartition and sort by value so training is deterministic regardless of cluster or input file layout.
    partitioned = examples.repartition(
        _TRAINING_PARTITIONS, "inputs"
    ).sortWithinPartitions("inputs", "label")
    vectors = materialize(
        partitioned.select(array_to_vector(F.col("inputs")).alias("features"), "label")
    )
    model = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    ).fit(vectors)
    with scratch_folder(examples.sparkSession) as temp_dir:
        return load_forest(
            save_boosted_model(model, FEATURES, temp_dir / "model"), FEATURES
        )


def _fit_platt_scaling(scored: pd.DataFrame) -> tuple[float, float]:
    """Fit a logistic regression on the margin using Newton's method and smoothed targets (Platt, 1999)."""
    is_positive = scored["label"].to_numpy() == 1
    counts = scored["count"].to_numpy()
    positives = counts[is_positive].sum()
    negatives = counts[~is_positive].sum()
    if not positives or not negatives:
        return 1.0, 0.0
    targets = np.where(
        is_positive, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([scored["margin"], np.ones(len(scored))])
    weights = np.zeros(2)
    for _ in range(25):
        fitted = _sigmoid(design @ weights)
        hessian = design.T * (counts * fitted * (1 - fitted)) @ design + 1e-6 * np.eye(
            2
        )
        weights += np.linalg.solve(hessian, design.T @ (counts * (targets - fitted)))
    return tuple(weights.tolist())


def _select_threshold(scored: pd.DataFrame, miss_cost: float) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum under perfect calibration."""
    bayes_threshold = 1 / (1 + miss_cost)

    def cost(threshold: float) -> tuple[float, float]:
        accepted = scored["probability"] >= threshold
        is_positive = scored["label"] == 1
        errors = miss_cost * (is_positive & ~accepted) + (~is_positive & accepted)
        return (errors * scored["count"]).sum(), abs(threshold - bayes_threshold)

    return min([bayes_threshold, *(step / 20 for step in range(2, 20))], key=cost)


def fit_span_model(
    annotated: DataFrame,
    max_texts: int = 5000,
    trees: int = 20,
    depth: int = 6,
    miss_cost: float = 2.0,
) -> SpanModel:
    """Train on at most ``max_texts`` rows, each with a ``text`` and all its ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches an annotated span; null spans mean the text has no PII. Three
    quarters of the texts are used for training. The rest are used for calibration and per-kind threshold selection,
    where a false negative costs ``miss_cost`` times as much as a false positive. Kinds with no positive examples are
    never predicted. If either class has no examples, logs a warning and returns the ``untrained`` model.
    """
    spans = F.transform(
        "spans",
        lambda span: F.struct(*(span[field].alias(field) for field in Span._fields)),
    )
    fold = F.pmod(F.crc32("text"), F.lit(_CALIBRATION_STRIDE))
    sample = bounded_sample(annotated.dropna(subset=["text"]), max_texts, "text")
    sample = sample.select("text", spans.alias("spans"), fold.alias("fold"))
    schema = "fold long, kind string, inputs array<double>, label double"
    parallelism = annotated.sparkSession.sparkContext.defaultParallelism
    examples = materialize(
        flat_map_arrow(sample.repartition(parallelism), _label_candidates, schema)
    )
    train = examples.where(F.col("fold") > 0)
    holdout = examples.where(F.col("fold") == 0)
    kind_labels = train.select("kind", "label").distinct().collect()
    if {row.label for row in kind_labels} != {0, 1}:
        log.warning(
            "The span model is untrained for lack of positive or negative examples; only strict formats count"
        )
        return SpanModel.untrained()
    forest = _fit_boosted_trees(train, trees, depth)
    predictions = add_arrow_columns(
        holdout,
        lambda inputs: {"margin": predict_margins(forest, inputs)},
        ["inputs"],
        "margin double",
    )
    # Tree margins are bounded, so the histogram of rounded values is small enough to collect to the driver.
    histogram = predictions.groupBy(
        "kind", "label", F.round("margin", 2).alias("margin")
    ).count()
    scored = histogram.toArrow().to_pandas().sort_values(["kind", "label", "margin"])
    calibration = _fit_platt_scaling(scored)
    scored["probability"] = _sigmoid(np.polyval(calibration, scored["margin"]))
    kinds = sorted(row.kind for row in kind_labels if row.label)
    thresholds = {
        kind: _select_threshold(scored[scored["kind"] == kind], miss_cost)
        for kind in kinds
    }
    return SpanModel(forest, calibration, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Scan each ``text`` in full and add its PII ``spans``, ordered by kind and start. No shuffle is required.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``probability``, and a ``certain`` flag
    for strict-format matches. Strict matches of different kinds may overlap; predicted spans never overlap any other
    span. Null and empty texts have no spans.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return add_arrow_columns(
        docs,
        lambda texts: {"spans": model_broadcast.value.find(texts)},
        ["text"],
        f"spans {SPANS_SCHEMA}",
    )


def _redact_text(text: str | None, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]`` and add ``n_redacted``; see ``find_personal_data``.

    Overlapping spans are merged and use the first span's tag. Null texts remain null.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def redact_batch(texts: pa.Array) -> Columns:
        spans = model_broadcast.value.find(texts)
        return {
            "text": [*map(_redact_text, texts.to_pylist(), spans)],
            "n_redacted": [*map(len, spans)],
        }

    return add_arrow_columns(
        docs, redact_batch, ["text"], "text string, n_redacted long"
    )


def personal_data_report(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Report strict-match counts and digest, and all span locations, per ``doc_id`` without exposing PII values."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(docs, model).select(
        "doc_id",
        *map(count_kind, STRICT_KINDS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )
