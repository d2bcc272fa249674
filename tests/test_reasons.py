"""Tests for ranking the top feature contributions of a high-dimensional model."""

import numpy as np
import pyarrow as pa
import pytest

from deskwatch.functions import risk
from deskwatch.functions.arrays import from_matrix


def test_vectorized_contribution_ranking_matches_per_row_sort(spark, monkeypatch):
    values = np.random.default_rng(2).normal(size=(40, 780)).round(1)
    values[0], values[1, 3:], values[2, :-2], values[3, [9, 700]] = (
        0.0,
        -0.0,
        np.nan,
        [-np.inf, np.inf],
    )
    df = spark.createDataFrame(pa.table({"shares": from_matrix(values)}))
    feature_names = [str(i) for i in range(780)]
    sorted_indices = risk.strongest_inputs(df.shares)
    monkeypatch.setattr(
        risk,
        "strongest_inputs",
        lambda _: pytest.fail("Every row's contributions were sorted."),
    )
    ranked = df.select(
        sorted_indices, risk.rank_reasons(df.shares, feature_names)["feature"]
    ).collect()
    assert len(ranked) == 40
    assert [actual for _, actual in ranked] == [
        [feature_names[i] for i in expected] for expected, _ in ranked
    ]
