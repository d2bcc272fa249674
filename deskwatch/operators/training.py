"""Class-weighted Spark ML tree models, fitted on the full training set and evaluated on the held-out set."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.errors import ModelError
from deskwatch.functions.arrays import to_matrix
from deskwatch.functions.features import FEATURES
from deskwatch.functions.risk import REQUIRED_RECALL, probability
from deskwatch.functions.trees import DeepTree, sum_leaf_values
from deskwatch.operators import binned
from deskwatch.operators.evaluation import CONFUSION_CELLS, METRICS, model_metrics
from deskwatch.operators.frames import materialize
from deskwatch.operators.splitting import SEED, is_train
from deskwatch.operators.vectors import input_names
from deskwatch.sources.tree_models import extract_forest_trees, load_forest_trees

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

PARTITIONS_SETTING = "spark.deskwatch.training.partitions"
BINNING_SETTING = "spark.deskwatch.training.binnedAbove"

# By default, the partition count grows in steps with the number of input values, so partitions fit in the cache.
_NUMBERS_PER_STEP = 32_000_000
_PARTITIONS_PER_STEP = 4
# Up to this many input values, each pass is dominated by startup overhead, which is lower in Spark ML.
_DEFAULT_BINNING_THRESHOLD = 8_000_000
_BINNED_VALUES_PER_PARTITION = 512_000_000
# Above this many features, serializing rows to Python costs more than batch scoring of boosted trees saves.
_BATCHED_INPUTS = 128
_ENSEMBLES = (RandomForestRegressionModel, GBTClassificationModel)


@dataclass(frozen=True)
class ModelSpec:
    """A named estimator and its hyperparameters."""

    name: str
    estimator: type[Estimator]
    params: Mapping[str, object]

    def with_params(self, **params: object) -> ModelSpec:
        return replace(self, params={**self.params, **params})


# On a 0/1 label, variance picks the same splits as Gini impurity and a leaf's mean is its probability. Regressors
# are used because Spark's tree classifiers merge leaves that predict the same class, which coarsens the scores.
DECISION_TREE = ModelSpec(
    "decision_tree", DecisionTreeRegressor, {"maxDepth": 10, "minInstancesPerNode": 50}
)
RANDOM_FOREST = ModelSpec(
    "random_forest",
    RandomForestRegressor,
    {
        "numTrees": 200,
        "maxDepth": 10,
        "featureSubsetStrategy": "sqrt",
        "cacheNodeIds": True,
    },
)
BOOSTED_BASELINE = ModelSpec(
    "boosted_baseline", GBTClassifier, {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1}
)
BOOSTED_BALANCED = ModelSpec(
    "boosted_balanced",
    GBTClassifier,
    {"maxIter": 300, "maxDepth": 5, "stepSize": 0.05, "minInstancesPerNode": 20},
)
BOOSTED_TUNED = replace(BOOSTED_BALANCED, name="boosted_tuned").with_params(
    minInstancesPerNode=3, subsamplingRate=0.8, featureSubsetStrategy="0.8"
)
LATE_FUSION = replace(BOOSTED_BALANCED, name="late_fusion")
TABULAR_MODELS = (
    DECISION_TREE,
    RANDOM_FOREST,
    BOOSTED_BASELINE,
    BOOSTED_BALANCED,
    BOOSTED_TUNED,
)


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark ML model that predicts escalation probability. ``trees`` is set when an ensemble is loaded."""

    model: Transformer
    trees: Sequence[DeepTree] = field(default=(), repr=False, compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        model = DefaultParamsReader.loadParamsInstance(path, spark)
        return cls(
            model,
            load_forest_trees(spark, path) if isinstance(model, _ENSEMBLES) else (),
        )

    def save(self, path: str) -> None:
        self.model.save(path)

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` to rows with an ``inputs`` array."""
        if isinstance(self.model, RandomForestRegressionModel):
            mean = self._weighted_leaves(df.sparkSession) / self.model.getNumTrees
            return df.select("*", _clip_score(mean).alias("score"))
        is_boosted = isinstance(self.model, GBTClassificationModel)
        if is_boosted and self.model.numFeatures <= _BATCHED_INPUTS:
            # The weighted sum of Spark's boosted trees is half the log-odds.
            return df.select(
                "*",
                probability(2 * self._weighted_leaves(df.sparkSession)).alias("score"),
            )
        predictions = self.model.transform(
            df.withColumn("features", array_to_vector(F.col("inputs")))
        )
        score = (
            vector_to_array(F.col("probability"))[1]
            if is_boosted
            else F.col("prediction")
        )
        return predictions.select(*df.columns, _clip_score(score).alias("score"))

    def _weighted_leaves(self, spark: SparkSession) -> Column:
        """Sum the weighted leaf values per batch. Row-wise traversal of many trees misses the CPU cache at most nodes."""
        trees_with_weights = zip(
            self.trees or extract_forest_trees(spark, self.model),
            self.model.treeWeights,
        )
        trees = [
            tree._replace(value=weight * tree.value)
            for tree, weight in trees_with_weights
        ]
        max_depth = self.model.getMaxDepth()
        num_features = self.model.numFeatures

        @F.arrow_udf("double")
        def weighted_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(
                sum_leaf_values(trees, max_depth, to_matrix(batch, num_features))
            )

        return weighted_leaves(F.col("inputs").cast("array<double>"))


def _clip_score(score: Column) -> Column:
    return F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0))


def _row_hash() -> Column:
    """Hash the ticket id and rounded features. Unrounded scaled values can differ in their last bits across clusters."""
    rounded = F.transform(
        F.slice("inputs", 1, len(FEATURES)), lambda value: F.rint(value * 1000)
    )
    return F.xxhash64("ticket_id", rounded)


def _repartition_deterministically(
    train_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Partition and sort rows based only on their content. Duplicate rows are distributed round-robin."""
    duplicate_count = F.col("count")
    offset = F.col("share")
    base_partition = F.pmod(_row_hash(), F.lit(num_partitions))
    offsets = F.explode(
        F.sequence(F.lit(0), F.least(duplicate_count, F.lit(num_partitions)) - 1)
    )
    return (
        train_df.groupBy("ticket_id", "inputs", "label")
        .count()
        .withColumn("share", offsets)
        .repartitionById(
            num_partitions, ((base_partition + offset) % num_partitions).cast("int")
        )
        .sortWithinPartitions("ticket_id", "inputs", "label")
        .withColumn(
            "copy",
            F.explode(F.sequence(offset, duplicate_count - 1, F.lit(num_partitions))),
        )
    )


@dataclass(frozen=True)
class Dataset:
    """Weighted training vectors, their partition count, and the held-out ``ticket_id``, ``inputs`` and ``label``.

    Large datasets train on ``binned_rows``; their vectors are only materialized for estimators that cannot use those.
    """

    train: DataFrame
    test: DataFrame
    partitions: int
    weighted: DataFrame
    binned_rows: binned.BinnedRows | None = None

    @classmethod
    def of(cls, df: DataFrame, label_col: str = "escalated") -> Dataset:
        """Build a dataset from rows with ``inputs`` and ``split``.

        Positive rows are weighted by negatives / positives to balance the classes.

        Spark ML samples per partition, so partitioning affects reproducibility. The layout depends only on the
        data and ``spark.deskwatch.training.partitions``, never on the cluster or the input files. The vectors are
        checkpointed, so the hundreds of training passes never re-read the source, and samples lost with an executor
        are recomputed from the same rows in the same order.
        """
        labelled_df = df.select(
            "ticket_id", "inputs", "split", F.col(label_col).alias("label")
        )
        train_df = labelled_df.where(is_train())
        num_rows, num_positives = train_df.agg(F.count("*"), F.sum("label")).first()
        if num_rows == 0:
            raise ModelError("There are no usable rows to train on.")
        num_values = num_rows * train_df.select(F.size("inputs")).first()[0]
        positive_weight = (
            (num_rows - num_positives) / num_positives
            if 0 < num_positives < num_rows
            else 1.0
        )
        default_partitions = _PARTITIONS_PER_STEP * math.ceil(
            num_values / _NUMBERS_PER_STEP
        )
        num_partitions = int(
            df.sparkSession.conf.get(PARTITIONS_SETTING, str(default_partitions))
        )
        label_and_weight = F.col("label").cast("double"), F.when(
            F.col("label") == 1, positive_weight
        ).otherwise(1.0).alias("weight")
        vectors = _repartition_deterministically(train_df, num_partitions).select(
            array_to_vector(F.col("inputs")).alias("features"), *label_and_weight
        )
        test_df = labelled_df.where(~is_train())
        if num_values <= int(
            df.sparkSession.conf.get(BINNING_SETTING, str(_DEFAULT_BINNING_THRESHOLD))
        ):
            vectors = materialize(vectors)
            return cls(
                vectors,
                test_df,
                num_partitions,
                vectors.withColumn("inputs", vector_to_array(F.col("features"))),
            )
        # Binned rows are compact, and running more tasks than cores would only slow down each of the many passes.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            num_partitions,
            parallelism
            * math.ceil(num_values / parallelism / _BINNED_VALUES_PER_PARTITION),
        )
        binned_rows = binned.BinnedRows.of(
            train_df, _row_hash(), positive_weight, num_tasks
        )
        return cls(
            vectors,
            test_df,
            num_partitions,
            train_df.select("inputs", *label_and_weight),
            binned_rows,
        )

    def train_inputs(self) -> DataFrame:
        """Return the training rows with ``inputs``, ``label`` and ``weight``."""
        return self.weighted

    def fit(self, estimator: Estimator) -> Transformer:
        """Fit an estimator on the full training set."""
        if self.binned_rows is None:
            return estimator.fit(self.train)
        if binned.can_fit(estimator):
            return binned.fit(estimator, self.binned_rows)
        return estimator.fit(materialize(self.train))


@dataclass(frozen=True)
class Result:
    """A trained model with its held-out predictions (``cases``) and their confusion counts and metrics."""

    spec: ModelSpec
    classifier: Classifier
    metrics: dict[str, float | None]
    cases: DataFrame
    partitions: int

    def settings(self) -> dict[str, object]:
        """Return the settings needed to reproduce the model."""
        base_settings = {
            "estimator": self.spec.estimator.__name__,
            "seed": SEED,
            "partitions": self.partitions,
        }
        return base_settings | dict(self.spec.params)

    def importances(self) -> list[tuple[str, float, int]]:
        """Return each feature's name, impurity-based importance and rank. Ties preserve the input order."""
        importances = self.classifier.model.featureImportances.toArray().tolist()
        ranked = sorted(
            zip(input_names(len(importances) - len(FEATURES)), importances),
            key=lambda pair: -pair[1],
        )
        return [
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        ]


def held_out_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute confusion counts and metrics for one model's predictions. Every metric is None for empty input."""
    metric_rows = model_metrics(
        predictions.select(F.lit("").alias("model"), "label", "score"), ["model"]
    ).collect()
    if not metric_rows:
        return dict.fromkeys(CONFUSION_CELLS, 0) | dict.fromkeys(METRICS)
    return {name: metric_rows[0][name] for name in (*CONFUSION_CELLS, *METRICS)}


def train(spec: ModelSpec, dataset: Dataset) -> Result:
    """Fit a model and evaluate it on the held-out set."""
    classifier = Classifier(
        dataset.fit(spec.estimator(weightCol="weight", seed=SEED, **spec.params))
    )
    predictions = materialize(
        classifier.with_score(dataset.test).select("ticket_id", "label", "score")
    )
    return Result(
        spec, classifier, held_out_metrics(predictions), predictions, dataset.partitions
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Apply ``func`` to independent items concurrently. Tree training runs many short jobs that leave cores idle."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def passes_recall_gate(metrics: Mapping[str, float | None]) -> bool:
    """Return whether a model meets the minimum recall required for use."""
    return (metrics["recall"] or 0) >= REQUIRED_RECALL


def select_best_result(results: Sequence[Result]) -> Result:
    """Return the result with the highest recall, breaking ties by highest ROC AUC, then alphabetically by name."""

    def sort_key(result: Result) -> tuple:
        return (
            -(result.metrics["recall"] or 0),
            -(result.metrics["roc_auc"] or 0),
            result.spec.name,
        )

    return min(results, key=sort_key)
