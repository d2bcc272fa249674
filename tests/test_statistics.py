"""Check statistical tests and estimates that SQL cannot express against Python reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskwatch.functions.stats import chi_square_tail
from deskwatch.operators.evaluation import estimate_roc_auc
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.plans import drift, profiling
from deskwatch.schema import HOURS_COLUMN
from tests.builders import make_ticket, write_tables
from tests.comparison import collect_by_key
from tests.plain import read_dated_tickets, is_number, roc_auc


def integrate_chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the tail probability with Simpson's rule over the smooth density of the statistic's square root."""
    x, step = np.linspace(
        math.sqrt(statistic), math.sqrt(statistic) + 60, 60_001, retstep=True
    )
    density = (
        x ** (dof - 1) * np.exp(-x * x / 2) / (2 ** (dof / 2 - 1) * math.gamma(dof / 2))
    )
    return float(
        step
        / 3
        * (
            density[0]
            + 4 * density[1::2].sum()
            + 2 * density[2:-1:2].sum()
            + density[-1]
        )
    )


def test_chi_square_tail(spark):
    cases = [
        (statistic, dof)
        for statistic in (0.0, 0.3, 3.841, 25.0, 300.0)
        for dof in (1, 2, 3, 8, 41)
    ]
    p_values = (
        create_local_dataframe(spark, cases, "x double, k int")
        .select(chi_square_tail(F.col("x"), F.col("k")))
        .collect()
    )
    assert [p_value for (p_value,) in p_values] == pytest.approx(
        [integrate_chi_square_tail(*case) for case in cases], rel=1e-8
    )


def chi_square_test(reference: Counter, current: Counter) -> tuple:
    n = reference.total()
    m = current.total()
    values = list(reference | current)
    if len(values) == 1:
        return "z", 0.0, 1.0
    if len(values) == 2:
        pooled = (reference[values[0]] + current[values[0]]) / (n + m)
        z = abs(reference[values[0]] / n - current[values[0]] / m) / math.sqrt(
            pooled * (1 - pooled) * (1 / n + 1 / m)
        )
        return "z", z, math.erfc(z / math.sqrt(2))
    if set(current) - set(reference):
        return "chisquare", None, 0.0
    statistic = sum(
        (current[value] - reference[value] / n * m) ** 2 / (reference[value] / n * m)
        for value in values
    )
    return "chisquare", statistic, integrate_chi_square_tail(statistic, len(values) - 1)


def kolmogorov_smirnov_test(reference: list, current: list) -> tuple:
    cdf_diffs = (
        np.mean(np.array(reference) <= value) - np.mean(np.array(current) <= value)
        for value in reference + current
    )
    statistic = float(max(map(abs, cdf_diffs)))
    lambda_squared = (
        statistic**2 * len(reference) * len(current) / (len(reference) + len(current))
    )
    return (
        "ks",
        statistic,
        2
        * sum(
            (-1) ** (k - 1) * math.exp(-2 * k * k * lambda_squared)
            for k in range(1, 1000)
        ),
    )


def compute_wasserstein_distance(reference: np.ndarray, current: np.ndarray) -> float:
    points = np.sort(np.concatenate([reference, current]))
    cdfs = [
        np.searchsorted(np.sort(sample), points[:-1], "right") / len(sample)
        for sample in (reference, current)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]) @ np.diff(points)) / max(
        reference.std(), 0.001
    )


@pytest.fixture(scope="module")
def heavy_tailed_dir(tmp_path_factory):
    rng = random.Random(2)
    rows = [
        make_ticket(
            number,
            csat_score=3 if number < 25_000 else 4,
            **{HOURS_COLUMN: 1e6 + rng.paretovariate(3 if number < 24_000 else 0.7)},
        )
        for number in range(30_000)
    ]
    return write_tables(tmp_path_factory.mktemp("heavy"), tickets=rows)


def test_approx_roc_auc_is_accurate_for_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(40_000) < 0.1).astype(int)
    signal = 1 / (1 + np.exp(-rng.normal(labels)))
    scores = {
        "spread": signal,
        "crowded": 0.5 + signal * 1e-11,
        "tied": signal.round(1),
        "constant": signal * 0,
    }
    rows = [
        (name, int(label), float(score))
        for name in scores
        for label, score in zip(labels, scores[name])
    ]
    scores_df = create_local_dataframe(
        spark, [*rows, ("one_class", 1, 0.3)], "model string, label int, score double"
    )

    actual = collect_by_key(estimate_roc_auc(scores_df, ["model"]), "model")

    assert actual["one_class"] == {
        "model": "one_class",
        "positives": 1,
        "negatives": 0,
        "roc_auc": None,
    }
    for name in scores:
        assert (actual[name]["positives"], actual[name]["negatives"]) == (
            labels.sum(),
            (1 - labels).sum(),
        )
        assert actual[name]["roc_auc"] == pytest.approx(
            roc_auc(labels, scores[name]), abs=0.002
        )


def test_approx_statistics_return_one_row_per_column_for_empty_table(spark, empty_dir):
    assert sorted(drift.approx_drift(spark, empty_dir).collect()) == [
        (name, None, 0, 0, None, False) for name in ("csat_score", HOURS_COLUMN)
    ]
    assert {
        row[1:] for row in profiling.approx_numeric_summary(spark, empty_dir).collect()
    } == {(0, *[None] * 5)}
