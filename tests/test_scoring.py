import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from deskwatch.functions import risk, trees
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.sources.models import load_forest
from tests import plain
from tests.builders import (
    ARROW_SCHEMAS,
    MODEL_INPUTS,
    make_model_tables,
    make_random_tree,
    write_tables,
)
from tests.comparison import collect_records


@pytest.mark.parametrize("inputs, depth", [(2, 6), (6, 5), (11, 11)])
def test_margins_and_shap_values_for_deep_trees_with_repeated_split_features(
    spark, inputs, depth
):
    rng = random.Random(depth)
    feature_names = MODEL_INPUTS[:inputs]
    nodes = make_random_tree(rng, feature_names, depth)
    trees_table = pa.Table.from_pylist(
        [{"round_no": 1, "nodes": nodes}], ARROW_SCHEMAS["model_trees"]
    )
    forest = load_forest(spark.createDataFrame(trees_table), feature_names)
    rows = [
        {name: rng.choice([0.0, 1.0, rng.gauss(0, 1)]) for name in feature_names}
        for _ in range(4)
    ]
    batch = pa.array([list(row.values()) for row in rows])
    assert trees.predict_margins(forest, batch) == pytest.approx(
        [plain.compute_expected_leaf_value(nodes, row) for row in rows]
    )
    assert trees.build_explainer(forest)(batch) == pytest.approx(
        np.array([plain.compute_shapley_values([nodes], row) for row in rows]),
        abs=1e-12,
    )


def test_reasons_with_ties_zeros_and_only_text_features(spark):
    cases = [
        [0.0] * 28,
        [0.5, -0.5, 0.0004, -0.0004] + [0.0] * 24,
        [0.1] * 12 + [-2.0] * 16,
        [0.1] * 11 + [1.0] + [2.0] * 4 + [0.0] * 12,
    ]
    df = create_local_dataframe(
        spark, [(case,) for case in cases], "parts array<double>"
    )
    actual = collect_records(
        df.select(
            risk.filter_interpretable_reasons(
                risk.rank_reasons(F.col("parts"), MODEL_INPUTS)
            ).alias("reasons")
        )
    )
    assert [row["reasons"] for row in actual] == [
        plain.select_reasons(case) for case in cases
    ]


def test_risk_level_and_prediction_use_unrounded_score(spark):
    scores_df = create_local_dataframe(
        spark,
        [(score,) for score in (0.2, 0.20001, 0.5, 0.50001, 0.75, 0.75001)],
        "score double",
    )
    assert scores_df.select(*risk.verdict(F.col("score")).values()).collect() == [
        (0.2, "Low", False),
        (0.2, "Medium", False),
        (0.5, "Medium", False),
        (0.5, "High", True),
        (0.75, "High", True),
        (0.75, "Critical", True),
    ]


def get_risk_level(score: float) -> str:
    return ["Low", "Medium", "High", "Critical"][
        sum(score > threshold for threshold in (0.2, 0.5, 0.75))
    ]


def compute_expected_scores(run_name: str, data_dir: str) -> list[float]:
    model = plain.StoredModel(data_dir, run_name)
    return [
        1 / (1 + math.exp(-model.margin(model.inputs(row))))
        for row in plain.read_dated_tickets(data_dir)
    ]
