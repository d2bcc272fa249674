"""Tests for binned training, normally used for large tables, forced on small ones and compared with Spark ML."""

import gc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from deskwatch.functions.arrays import from_matrix
from deskwatch.operators import binned
from deskwatch.operators import training as models
from deskwatch.operators.training import Classifier, Dataset

SMALL_FUSION_SPEC = models.LATE_FUSION.with_params(maxIter=3)


@pytest.fixture(scope="module")
def binning(spark):
    session = spark.newSession()
    session.conf.set(models.BINNING_SETTING, "0")
    return session


def make_noisy_table(sparse_inputs: int = 0, num_rows: int = 3000) -> pa.Table:
    """Build a noisy labeled table with low-cardinality, constant, continuous and sparse features."""
    rng = np.random.default_rng(3)
    sparse = rng.normal(1, 1, (num_rows, sparse_inputs)) * (
        rng.random((num_rows, sparse_inputs)) < 0.1
    )
    inputs = np.hstack(
        [
            rng.integers(0, [1, 2, 5, 12], (num_rows, 4)),
            rng.normal(size=(num_rows, 8)),
            sparse,
        ]
    )
    margins = (
        inputs[:, 1] + inputs[:, 4] * inputs[:, 2] / 2 + inputs[:, -3:].sum(axis=1) - 2
    )
    columns = {
        "ticket_id": [f"T{i}" for i in range(num_rows)],
        "inputs": from_matrix(inputs),
        "escalated": (rng.logistic(size=num_rows) < margins).astype(np.int32),
        "split": ["train" if i % 5 else "test" for i in range(num_rows)],
    }
    return pa.table(columns)


def fit_classifier(spec, df) -> Classifier:
    return Classifier(
        Dataset.of(df).fit(spec.estimator(weightCol="weight", seed=1, **spec.params))
    )


def predict_scores(classifier, df) -> np.ndarray:
    return classifier.with_score(df).toArrow().sort_by("ticket_id")["score"].to_numpy()


def assert_same_model(spark, binning, spec, table):
    df = spark.createDataFrame(table)
    expected = fit_classifier(spec, df)
    actual = fit_classifier(spec, binning.createDataFrame(table))
    train_df = df.where("split = 'train'")
    assert predict_scores(actual, train_df) == pytest.approx(
        predict_scores(expected, train_df), abs=1e-6
    )
    assert list(actual.model.featureImportances) == pytest.approx(
        list(expected.model.featureImportances), abs=1e-6
    )


def test_binned_boosting_matches_spark_ml(spark, binning):
    assert_same_model(
        spark,
        binning,
        SMALL_FUSION_SPEC.with_params(maxIter=21, minInstancesPerNode=100),
        make_noisy_table(),
    )


def test_subsampled_boosting_is_independent_of_partitioning(binning):
    table = pa.concat_tables([make_noisy_table(), *[make_noisy_table()[:3]] * 40])
    spec = models.BOOSTED_TUNED.with_params(maxIter=3)
    other_session = binning.newSession()
    other_session.conf.set(models.BINNING_SETTING, "0")
    other_session.conf.set(models.PARTITIONS_SETTING, "3")
    df = binning.createDataFrame(table)
    scores = predict_scores(fit_classifier(spec, df), df)
    assert (
        scores
        == predict_scores(
            fit_classifier(spec, other_session.createDataFrame(table).repartition(5)),
            df,
        )
    ).all()
    assert (
        scores
        != predict_scores(fit_classifier(spec.with_params(subsamplingRate=1.0), df), df)
    ).any()


def test_binned_decision_tree_matches_spark_ml(spark, binning):
    assert_same_model(
        spark,
        binning,
        models.DECISION_TREE.with_params(minInstancesPerNode=100),
        make_noisy_table(),
    )


def test_binned_boosting_matches_spark_ml_on_sparse_features(spark, binning):
    assert_same_model(
        spark,
        binning,
        SMALL_FUSION_SPEC.with_params(minInstancesPerNode=100),
        make_noisy_table(sparse_inputs=100),
    )


def test_binned_forest_bootstraps_each_tree_and_round_trips(spark, binning, tmp_path):
    spec = models.RANDOM_FOREST.with_params(numTrees=60, maxDepth=4)
    df = spark.createDataFrame(make_noisy_table())
    forest = fit_classifier(spec, binning.createDataFrame(make_noisy_table()))
    forest.save(str(tmp_path / "model"))
    roots = (
        spark.read.parquet(str(tmp_path / "model/data"))
        .select("nodeData.*")
        .where("id = 0")
        .collect()
    )
    sample_sizes = [root.rawCount for root in roots]
    assert (
        len(sample_sizes) == 60
        and np.mean(sample_sizes) == pytest.approx(2400, abs=25)
        and 30 < np.std(sample_sizes) < 70
    )
    assert len({root.split.featureIndex for root in roots}) > 3
    scores = predict_scores(forest, df)
    assert (
        scores == predict_scores(Classifier.load(spark, str(tmp_path / "model")), df)
    ).all()
    assert (
        np.corrcoef(scores, predict_scores(fit_classifier(spec, df), df))[0, 1] > 0.98
    )


def test_vectorized_forest_scoring_matches_spark_ml_exactly(spark, monkeypatch):
    df = spark.createDataFrame(make_noisy_table())
    forest = fit_classifier(models.RANDOM_FOREST.with_params(numTrees=7), df)
    spark_ml_df = forest.model.transform(
        df.withColumn("features", array_to_vector(df.inputs))
    )
    expected = (
        spark_ml_df.select("ticket_id", "prediction")
        .toArrow()
        .sort_by("ticket_id")["prediction"]
        .to_numpy()
    )
    monkeypatch.setattr(
        forest.model,
        "transform",
        lambda df: pytest.fail("The forest was walked row by row."),
    )
    assert (predict_scores(forest, df) == expected.clip(0, 1)).all()


def test_map_blocks_reduces_gc_tracked_objects_on_workers(spark):
    unfrozen_rdd = spark.sparkContext.parallelize(range(2), 2).mapPartitions(
        lambda partition: gc.unfreeze() or partition
    )

    def count_gc_objects(partition):
        return [len(gc.get_objects()) for _ in partition]

    assert 10 * max(binned._map_blocks(unfrozen_rdd, count_gc_objects).collect()) < min(
        unfrozen_rdd.mapPartitions(count_gc_objects).collect()
    )


def test_vectorized_gbt_scoring_matches_spark_ml_before_and_after_reload(
    spark, monkeypatch, tmp_path
):
    df = spark.createDataFrame(make_noisy_table())
    gbt = fit_classifier(SMALL_FUSION_SPEC, df)
    spark_ml_df = gbt.model.transform(
        df.withColumn("features", array_to_vector(df.inputs))
    )
    expected = [
        row.probability[1]
        for row in spark_ml_df.orderBy("ticket_id").select("probability").collect()
    ]
    gbt.save(str(tmp_path / "model"))
    monkeypatch.setattr(
        gbt.model,
        "transform",
        lambda df: pytest.fail("The trees were walked row by row."),
    )
    actual = predict_scores(gbt, df)
    assert actual == pytest.approx(expected, abs=1e-14)
    assert (
        actual == predict_scores(Classifier.load(spark, str(tmp_path / "model")), df)
    ).all()


def test_predicted_root_split_saves_a_pass_and_misprediction_preserves_scores(
    binning, monkeypatch
):
    df = binning.createDataFrame(make_noisy_table())
    spec = models.BOOSTED_TUNED.with_params(maxIter=8, maxDepth=2)
    passes, original_total = [], binned._total
    monkeypatch.setattr(
        binned, "_total", lambda *args: passes.append(args) or original_total(*args)
    )
    baseline_scores = predict_scores(fit_classifier(spec, df), df)
    baseline_pass_count = len(passes)
    assert baseline_pass_count < 8 * 2
    monkeypatch.setattr(binned, "_RESIDUAL_SLOPE", np.nan)
    assert (predict_scores(fit_classifier(spec, df), df) == baseline_scores).all()
    assert len(passes) - baseline_pass_count == 8 * 2


def test_batched_node_splits_match_per_node_splits(monkeypatch):
    params = {
        "maxDepth": 8,
        "minInstancesPerNode": 20,
        "seed": 1,
        "featureSubsetStrategy": "sqrt",
    }
    batched_tree = binned._Tree(0, params, 3.0)
    per_node_tree = binned._Tree(0, params, 3.0)
    nodes = np.arange(128, 256)
    candidates = batched_tree.draw_candidates(128, 12)
    rng = np.random.default_rng(4)
    counts = rng.multinomial(np.arange(128)[:, None], np.full(32, 1 / 32), (2, 128, 4))
    sums = np.concatenate([counts, 3.0 * counts[1:]])
    calls = []
    weight_and_mean = batched_tree.weight_and_mean
    monkeypatch.setattr(
        batched_tree,
        "weight_and_mean",
        lambda stats: calls.append(stats) or weight_and_mean(stats),
    )
    is_split = batched_tree.split(nodes, candidates, sums)
    assert is_split.tolist() == [
        per_node_tree.split(nodes[[i]], candidates[[i]], sums[:, [i]])[0]
        for i in range(128)
    ]
    assert not is_split[:20].any() and is_split[40:].all() and len(calls) < 10
    assert np.array_equal(batched_tree.splits, per_node_tree.splits) and np.array_equal(
        batched_tree.sums, per_node_tree.sums
    )
