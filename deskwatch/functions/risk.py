"""Convert model margins and feature contributions into agent-facing scores, risk levels, decisions and reasons."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.functions.arrays import from_matrix, literal_array, to_matrix

# Exclusive lower bound on the score for each risk level.
RISK_THRESHOLDS = {"Critical": 0.75, "High": 0.5, "Medium": 0.2}
LOWEST_LEVEL = "Low"
RISK_LEVELS = (*RISK_THRESHOLDS, LOWEST_LEVEL)

DECISION_THRESHOLD = 0.5
REQUIRED_RECALL = 0.8
REASON_COUNT = 5
TEXT_INPUT_PREFIX = "emb_"

# Native Spark ranking sorts one struct per feature per row. Above this feature count, an Arrow UDF is cheaper.
_MAX_NARROW_INPUTS = 64


def probability(margin: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-margin))


def is_flagged(score: Column) -> Column:
    """Return whether a score exceeds the escalation threshold."""
    return score > DECISION_THRESHOLD


def risk_level(score: Column) -> Column:
    """Map an unrounded score to its risk level."""
    level_exprs = (
        F.when(score > threshold, level) for level, threshold in RISK_THRESHOLDS.items()
    )
    return F.coalesce(*level_exprs, F.lit(LOWEST_LEVEL))


def verdict(score: Column) -> dict[str, Column]:
    """Return the rounded score, plus the risk level and decision derived from the unrounded score."""
    return {
        "risk_score": F.round(score, 4),
        "risk_level": risk_level(score),
        "escalated": is_flagged(score),
    }


def strongest_inputs(contributions: Column) -> Column:
    """Return the indices of the top five contributions by descending absolute value, breaking ties by index."""
    sort_keys = F.transform(
        contributions,
        lambda value, idx: F.struct((-F.abs(value)).alias("key"), idx.alias("at")),
    )
    return F.slice(F.sort_array(sort_keys), 1, REASON_COUNT)["at"]


def _top_inputs_batched(contributions: Column, width: int) -> Column:
    """Compute ``strongest_inputs`` with a vectorized Arrow UDF. Every row must have ``width`` contributions."""

    @F.arrow_udf("array<int>")
    def find_top_indices(batch: pa.Array) -> pa.Array:
        magnitudes = np.abs(to_matrix(batch, width))
        top_indices = np.empty((len(batch), REASON_COUNT), np.int32)
        magnitudes[np.isnan(magnitudes)] = -1
        for indices in top_indices.T:
            indices[:] = magnitudes.argmax(axis=1)
            magnitudes[np.arange(len(batch)), indices] = -np.inf
        return from_matrix(top_indices)

    return find_top_indices(contributions)


def format_impact(contribution: Column) -> Column:
    """Format a contribution with its sign and three decimal places."""
    sign = F.when(contribution > 0, "+").when(contribution < 0, "-").otherwise("")
    return F.format_string("%s%.3f", sign, F.abs(contribution))


def rank_reasons(contributions: Column, inputs: Sequence[str]) -> Column:
    """Return the top five contributions by magnitude, each with its rank, feature name, impact and direction."""
    feature_names = literal_array(inputs)

    def build_reason(feature_idx: Column, rank_idx: Column) -> Column:
        value = contributions[feature_idx]
        return F.struct(
            (rank_idx + 1).alias("rank"),
            feature_names[feature_idx].alias("feature"),
            value.alias("contribution"),
            format_impact(value).alias("impact"),
            F.when(value > 0, "increases risk")
            .otherwise("decreases risk")
            .alias("direction"),
        )

    if len(inputs) > _MAX_NARROW_INPUTS:
        return F.transform(
            _top_inputs_batched(contributions, len(inputs)), build_reason
        )
    return F.transform(strongest_inputs(contributions), build_reason)


def filter_interpretable_reasons(reasons: Column) -> Column:
    """Drop reasons based on embedding dimensions, which agents can't interpret, unless no others remain."""
    interpretable = F.filter(
        reasons, lambda reason: ~reason["feature"].startswith(TEXT_INPUT_PREFIX)
    )
    return F.when(F.size(interpretable) > 0, interpretable).otherwise(reasons)
