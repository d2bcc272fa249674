"""Spark ML models from and as tables of tree nodes. Spark ML takes and gives whole trees only as saved files."""

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.trees import DeepTree
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.sources.workspace import scratch_folder

MODEL_CLASSES = {
    DecisionTreeRegressor: DecisionTreeRegressionModel,
    RandomForestRegressor: RandomForestRegressionModel,
    GBTClassifier: GBTClassificationModel,
}


def _node_data() -> Column:
    """A node as Spark ML saves it. Neither scores nor importances use its impurity, which is left unknown."""
    absent, unknown = F.lit(-1), F.lit(math.nan)
    return F.struct(
        F.col("id").cast("int").alias("id"),
        F.col("mean").alias("prediction"),
        unknown.alias("impurity"),
        F.array("weight", F.col("weight") * F.col("mean"), unknown).alias(
            "impurityStats"
        ),
        F.col("rows").cast("long").alias("rawCount"),
        F.nvl("gain", absent).alias("gain"),
        F.nvl("left_child", absent).cast("int").alias("leftChild"),
        F.nvl(F.col("left_child") + 1, absent).cast("int").alias("rightChild"),
        F.struct(
            F.nvl("feature", absent).cast("int").alias("featureIndex"),
            F.array_compact(F.array("threshold")).alias("leftCategoriesOrThreshold"),
            absent.alias("numCategories"),
        ).alias("split"),
    )


def build_tree_model(
    spark: SparkSession,
    estimator: Estimator,
    settings: Mapping[str, object],
    trees: Sequence[pa.Table],
    weights: Sequence[float],
    width: int,
) -> Transformer:
    """The estimator's kind of model over ``width`` inputs, with these trees.

    A node has an ``id``, its ``rows``, their ``weight`` and ``mean`` and, unless it is a leaf, a ``feature``,
    ``threshold``, ``gain`` and ``left_child``. Children come after their parent, the right just after the left.
    """
    model_class = MODEL_CLASSES[type(estimator)]
    common = {
        "uid": estimator.uid,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "defaultParamMap": {},
    }

    def metadata(kind: type, params: Mapping[str, object], **sizes: int) -> str:
        name = (
            f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
        )
        return json.dumps({"class": name, "paramMap": params, **common, **sizes})

    numbered = pa.concat_tables(
        tree.append_column("tree", pa.repeat(at, len(tree)))
        for at, tree in enumerate(trees)
    )
    nodes = spark.createDataFrame(numbered.combine_chunks()).select(
        F.col("tree").cast("int").alias("treeID"), _node_data().alias("nodeData")
    )
    with scratch_folder(spark) as folder:
        described = [
            (metadata(model_class, settings, numFeatures=width, numTrees=len(trees)),)
        ]
        create_local_dataframe(spark, described, "value string").coalesce(1).write.text(
            (folder / "metadata").path
        )
        if model_class is DecisionTreeRegressionModel:
            nodes = nodes.select("nodeData.*")
        else:
            listed = [
                (at, metadata(DecisionTreeRegressionModel, {}), weight)
                for at, weight in enumerate(weights)
            ]
            schema = "treeID int, metadata string, weights double"
            create_local_dataframe(spark, listed, schema).coalesce(1).write.parquet(
                (folder / "treesMetadata").path
            )
        nodes.write.parquet((folder / "data").path)
        return model_class.load(folder.path)


def load_forest_trees(spark: SparkSession, path: str) -> list[DeepTree]:
    """The trees of a saved regression forest or boosted model over continuous inputs, in the model's order."""
    is_split = F.col("leftChild") >= 0
    saved = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = saved.select(
        "treeID",
        "id",
        F.when(is_split, F.col("split.featureIndex"))
        .otherwise(0)
        .cast("long")
        .alias("feature"),
        F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0))
        .otherwise(0.0)
        .alias("threshold"),
        F.when(is_split, F.col("rightChild"))
        .otherwise(F.col("id"))
        .cast("long")
        .alias("right"),
        F.when(is_split, F.col("leftChild"))
        .otherwise(F.col("id"))
        .cast("long")
        .alias("left"),
        "prediction",
    )
    ordered = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, feature, threshold, right, left, value = (
        column.to_numpy() for column in ordered.columns
    )
    fields = (feature, threshold, np.column_stack([right, left]), value)
    roots = np.flatnonzero(ids == 0)
    return [
        DeepTree(*parts)
        for parts in zip(*(np.split(field, roots[1:]) for field in fields))
    ]


def extract_forest_trees(
    spark: SparkSession, model: RandomForestRegressionModel | GBTClassificationModel
) -> list[DeepTree]:
    """``saved_forest_trees`` for a model that has not been saved."""
    with scratch_folder(spark) as folder:
        model.save((folder / "model").path)
        return load_forest_trees(spark, (folder / "model").path)
