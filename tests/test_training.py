"""Tests for training jobs. Ensembles use only a few trees, since the tests cover their input data and saved artifacts."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from deskwatch.errors import ModelError
from deskwatch.functions.features import FEATURES
from deskwatch.operators import training as models
from deskwatch.operators.encoders import TokenMeanEncoder
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.operators.training import Classifier, Dataset, ModelSpec, Result
from deskwatch.plans import evaluation, training
from deskwatch.plans.features_sql import FUSE_FEATURES
from deskwatch.schema import HOURS_COLUMN
from deskwatch.sources.inputs import read_table
from deskwatch.sources.outputs import OutputTable
from deskwatch.sources.runs import Run, run_log
from deskwatch.sources.workspace import Folder
from tests import plain
from tests.builders import (
    ESCALATED_FIELDS,
    make_model_tables,
    make_ticket,
    write_tables,
)
from tests.comparison import assert_same_rows, collect_by_key

SMALL_FUSION_SPEC = models.LATE_FUSION.with_params(maxIter=4)
SMALL_FOREST_SPEC = models.RANDOM_FOREST.with_params(numTrees=15)
# Scores every row 0.5, so no row is predicted positive.
STUMP_SPEC = models.BOOSTED_BASELINE.with_params(maxIter=1, maxDepth=0)


def get_single_run(workspace) -> Run:
    (run_folder,) = (workspace / "runs").children()
    return Run(workspace, run_folder.name)


def make_learnable_tickets(with_drift: bool = False) -> list[dict]:
    """Build tickets where every fourth one escalates and both the hours and the message text predict the label."""
    escalated_fields = {
        **ESCALATED_FIELDS,
        HOURS_COLUMN: None,
        "initial_message": "slow login again",
    }
    drift_fields = {"reopened": 1, "has_attachment": 1} if with_drift else {}
    return [
        make_ticket(
            i,
            **(escalated_fields if i % 4 == 0 else {}),
            **(drift_fields if i >= 320 else {}),
        )
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def learnable_dir(tmp_path_factory):
    tickets = [*make_learnable_tickets(), make_ticket(999, created_at=None)]
    return write_tables(
        tmp_path_factory.mktemp("learnable"), tickets=tickets, **make_model_tables()
    )


def test_model_specs_have_documented_hyperparameters():
    keys = ("numTrees", "maxIter", "maxDepth", "stepSize")
    specs = (*models.TABULAR_MODELS, models.LATE_FUSION)
    assert {spec.name: [spec.params.get(key) for key in keys] for spec in specs} == {
        "decision_tree": [None, None, 10, None],
        "random_forest": [200, None, 10, None],
        "boosted_baseline": [None, 100, 6, 0.1],
        "boosted_balanced": [None, 300, 5, 0.05],
        "boosted_tuned": [None, 300, 5, 0.05],
        "late_fusion": [None, 300, 5, 0.05],
    }


def test_training_set_balances_class_weights_and_excludes_test_rows(spark):
    rows = [
        (f"T{i}", [float(i)], int(i < 3), "train" if i < 12 else "test")
        for i in range(20)
    ]
    dataset = Dataset.of(
        create_local_dataframe(
            spark,
            rows,
            "ticket_id string, inputs array<double>, escalated int, split string",
        )
    )
    assert sorted(dataset.train.groupBy("label").sum("weight").collect()) == [
        (0, 9),
        (1, 9),
    ]
    assert (dataset.train.count(), dataset.test.count()) == (12, 8)


def test_best_model_is_selected_by_recall_then_roc_auc_then_name():
    def make_result(name, recall, roc_auc):
        return Result(
            ModelSpec(name, None, {}),
            None,
            {"recall": recall, "roc_auc": roc_auc},
            None,
            1,
        )

    results = [
        make_result("a", 0.8, 0.99),
        make_result("b", 0.9, None),
        make_result("d", 0.9, 0.7),
        make_result("c", 0.9, 0.7),
    ]
    assert models.select_best_result(results).spec.name == "c"


def test_decision_tree_is_accurate_on_held_out_tickets(spark, sample_dir, workspace):
    rows = training.train_decision_tree(spark, sample_dir, workspace.path).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (row["ticket_id"], plain.escalated(row))
        for row in plain.read_dated_tickets(sample_dir)
    )
    assert all(row.prediction == (row.score > 0.5) for row in rows)
    assert (
        min(Counter(row.score for row in rows if row.split == "train").values()) >= 50
    )

    held_out = [row for row in rows if row.split == "test"]
    roc_auc = plain.roc_auc(
        [row.escalated for row in held_out], [row.score for row in held_out]
    )
    recall = np.mean([row.prediction for row in held_out if row.escalated])
    assert 0.75 <= roc_auc <= 0.95 and recall >= 0.7
    (log_entry,) = run_log(workspace).read().collect()
    assert (log_entry.metrics["roc_auc"], log_entry.metrics["recall"]) == pytest.approx(
        (roc_auc, recall), abs=5e-5
    )


def test_training_accepts_single_class_but_rejects_empty_input(
    spark, tmp_path, empty_dir
):
    data_dir = write_tables(tmp_path, tickets=[make_ticket(i) for i in range(10)])
    results = training.train_tabular_models(
        spark, data_dir, specs=[models.DECISION_TREE, SMALL_FUSION_SPEC]
    ).collect()
    assert [(row.tn, row.recall, row.roc_auc, row.selected) for row in results] == [
        (2, 0, 0, False)
    ] * 2
    with pytest.raises(ModelError, match="no usable rows"):
        training.train_boosted_trees(spark, empty_dir)


def test_feature_importance_ranks_predictive_features_first(spark, learnable_dir):
    ranked = training.feature_importance(
        spark, learnable_dir, spec=SMALL_FOREST_SPEC
    ).collect()
    assert [row.rank for row in ranked] == list(range(1, 13))
    assert ranked[0].feature in (HOURS_COLUMN, "is_unresolved")
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    unused = [row.feature for row in ranked if row.importance == 0]
    assert "sla_plan" in unused and unused == [
        name for name in FEATURES if name in unused
    ]


def test_learning_curve_matches_spark_reported_loss(spark, tiny_dir, workspace):
    curve = sorted(
        training.boosting_learning_curve(
            spark, tiny_dir, workspace.path, SMALL_FUSION_SPEC
        ).collect()
    )
    run_folder = get_single_run(workspace).folder
    dataset = Dataset.of(
        training.with_tabular_inputs(OutputTable(run_folder / "training_data").read())
    )
    deviances = Classifier.load(
        spark, (run_folder / "model").path
    ).model.evaluateEachIteration(dataset.train)
    assert [2 * row.train_loss for row in curve] == pytest.approx(deviances)
    assert curve[-1].train_loss < curve[0].train_loss and all(
        0 < row.test_loss < 1 for row in curve
    )


def test_text_embeddings_improve_on_tabular_model(spark, tmp_path):
    tickets = [
        make_ticket(i, **(ESCALATED_FIELDS if i % 4 == 0 else {})) for i in range(400)
    ]
    vectors = [
        {
            "ticket_id": row["ticket_id"],
            "embedding": [0.0] * 31 + [plain.escalated(row)],
        }
        for row in reversed(tickets)
    ]
    results = collect_by_key(
        training.fusion_gain(
            spark,
            write_tables(tmp_path, tickets=tickets, ticket_vectors=vectors),
            spec=SMALL_FUSION_SPEC,
        ),
        "variant",
    )
    assert (results["tabular"]["input_count"], results["fusion"]["input_count"]) == (
        12,
        44,
    )
    assert results["tabular"]["roc_auc"] < 0.7 and results["fusion"]["roc_auc"] == 1


def test_label_leakage_inflates_roc_auc_for_every_rule(spark, sample_dir):
    roc_aucs = {
        key: row["roc_auc"]
        for key, row in collect_by_key(
            training.label_leakage_study(spark, sample_dir), "rule", "leaked"
        ).items()
    }
    assert min(roc_aucs[rule, True] for rule in ("all", "any", "reopened")) > 0.97
    assert 0.75 <= roc_aucs["all", False] <= 0.95
    assert 0.65 <= roc_aucs["any", False] <= 0.9
    assert roc_aucs["reopened", False] < 0.65


class FailingEncoder(TokenMeanEncoder):
    """Encoder that fails on one ticket, after other tasks have written their vectors."""

    def encode(self, df, text):
        return (
            super()
            .encode(df, text)
            .where(F.assert_true(F.col("ticket_id") != "T00399").isNull())
        )


def test_training_is_independent_of_parallelism_and_file_layout(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)

    def make_noisy_ticket(number):
        hours = rng.expovariate(0.05)
        return make_ticket(
            number,
            **{HOURS_COLUMN: hours},
            **(ESCALATED_FIELDS if rng.random() < hours / 100 else {}),
        )

    # Spark samples its split points only above 10,000 training rows.
    tickets = [make_noisy_ticket(i) for i in range(14_000)] + [make_ticket(7)] * 500
    original_dir = write_tables(tmp_path / "whole", tickets=tickets)
    repartitioned_dir = str(tmp_path / "pieces")
    read_table(spark, original_dir, "tickets").repartition(5).write.parquet(
        f"{repartitioned_dir}/tickets.parquet"
    )
    specs = [
        models.DECISION_TREE,
        SMALL_FOREST_SPEC.with_params(numTrees=3),
        models.BOOSTED_TUNED.with_params(maxIter=3),
    ]

    def train_and_collect_scores(data_dir, parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        workspace = Folder(spark, str(tmp_path / f"on-{parallelism}"))
        training.train_tabular_models(spark, data_dir, workspace.path, specs)
        return get_single_run(workspace).held_out_scores.read().drop("trial").collect()

    assert_same_rows(
        train_and_collect_scores(original_dir, 2),
        train_and_collect_scores(repartitioned_dir, 7),
    )


def test_duplicate_rows_are_spread_evenly_across_configured_partitions(spark):
    session = spark.newSession()
    session.conf.set(models.PARTITIONS_SETTING, "3")
    df = session.range(100).selectExpr(
        "'T1' ticket_id", "array(1D) inputs", "1 escalated", "'train' split"
    )
    partition_sizes_df = Dataset.of(df).train.groupBy(F.spark_partition_id()).count()
    assert sorted(row["count"] for row in partition_sizes_df.collect()) == [33, 33, 34]


def test_report_and_evaluation_jobs_read_same_held_out_scores(
    spark, tiny_dir, workspace
):
    specs = [models.DECISION_TREE, models.BOOSTED_BASELINE.with_params(maxIter=3)]
    report = sorted(
        training.trained_model_report(spark, tiny_dir, workspace.path, specs).collect()
    )
    run = get_single_run(workspace)
    scores_df = run.held_out_scores.read()
    assert scores_df.dtypes == read_table(spark, tiny_dir, "model_scores").dtypes
    evaluation_rows = evaluation.roc_curve(
        spark, tiny_dir, workspace.path, run.name
    ).collect()
    for spec in specs:
        model_scores = [
            row.score
            for row in scores_df.collect()
            if (row.trial, row.model) == (run.name, spec.name)
        ]
        curve = [row for row in report if row[:2] == (spec.name, "roc")]
        assert [(row.position, row.threshold) for row in curve] == list(
            enumerate(sorted(set(model_scores), reverse=True), 1)
        )
        for row in (
            *curve,
            *(row for row in evaluation_rows if row.model == spec.name),
        ):
            assert row.true_positives + row.false_positives == sum(
                score >= row.threshold for score in model_scores
            )
        assert (curve[-1].tpr, curve[-1].fpr, curve[-1].feature) == (1, 1, None)
        importances = [
            row.importance for row in report if row[:2] == (spec.name, "importance")
        ]
        assert (
            len(importances) == 12
            and importances == sorted(importances, reverse=True)
            and sum(importances) == pytest.approx(1)
        )
    assert len(evaluation_rows) == sum(row.section == "roc" for row in report)
