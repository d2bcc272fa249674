"""Load models for scoring from the ``model_runs`` and ``model_trees`` tables or from published runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deskwatch.errors import ModelError
from deskwatch.functions.arrays import literal_array
from deskwatch.functions.trees import Forest, Node, PackedTrees
from deskwatch.operators.encoders import TokenMeanEncoder
from deskwatch.operators.features import InlineCategoryEncoder, Preprocessor
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.operators.scoring import Model
from deskwatch.operators.vectors import input_names
from deskwatch.schema import TABLE_SCHEMAS
from deskwatch.sources.encoders import restore_encoder, save_encoder
from deskwatch.sources.inputs import read_table, table_path
from deskwatch.sources.outputs import OutputTable
from deskwatch.sources.runs import PUBLISHED, RUN_NAME_PATTERN, Run, start_time
from deskwatch.sources.workspace import Folder

_NUMERIC_NODE_FIELDS = ("threshold", "left_child", "right_child", "leaf_value", "cover")


def load_token_encoder(spark: SparkSession, data_dir: str) -> TokenMeanEncoder:
    """Load the small pretrained encoder used by the stored models."""
    return TokenMeanEncoder(read_table(spark, data_dir, "token_vectors"))


def load_forest(
    trees: DataFrame, feature_names: Sequence[str], base_margin: float = 0.0
) -> Forest:
    """Build a forest from ``(round_no, nodes)`` rows."""
    table = trees.select("round_no", "nodes").toArrow().sort_by("round_no")
    node_lists = table["nodes"].combine_chunks()
    nodes = node_lists.flatten()
    if unknown_features := set(nodes.field("feature").unique().to_pylist()) - {
        *feature_names,
        None,
    }:
        raise ModelError(
            f"A tree splits on {min(unknown_features)}, which is not among the model's inputs."
        )
    feature_indices = pc.index_in(
        nodes.field("feature"), pa.array(feature_names)
    ).fill_null(-1)
    fields = [
        feature_indices,
        *(nodes.field(name).fill_null(0) for name in _NUMERIC_NODE_FIELDS),
    ]
    offsets = np.append(0, np.cumsum(node_lists.value_lengths()))
    packed_trees = PackedTrees(
        pa.StructArray.from_arrays(fields, Node._fields), offsets
    )
    return Forest(
        tuple(feature_names), base_margin, packed_trees, table["round_no"].to_pylist()
    )


def save_boosted_model(
    model: GBTClassificationModel, feature_names: Sequence[str], folder: Folder
) -> DataFrame:
    """Save a Spark ML gradient-boosted model and return its trees in the ``model_trees`` format."""
    model.save(folder.path)
    nodes_df = folder.spark.read.parquet((folder / "data").path).select(
        "treeID", "nodeData.*"
    )
    is_split = F.col("leftChild") >= 0
    # The weighted sum of Spark's GBT predictions is half the log-odds, hence the factor of 2.
    log_odds = (
        2
        * literal_array(model.treeWeights, "double")[F.col("treeID")]
        * F.col("prediction")
    )
    node = F.struct(
        F.when(
            is_split, literal_array(feature_names)[F.col("split.featureIndex")]
        ).alias("feature"),
        F.when(is_split, F.col("split.leftCategoriesOrThreshold")[0]).alias(
            "threshold"
        ),
        F.when(is_split, F.col("leftChild")).alias("left_child"),
        F.when(is_split, F.col("rightChild")).alias("right_child"),
        F.when(~is_split, log_odds).alias("leaf_value"),
        F.col("rawCount").alias("cover"),
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))[
        "node"
    ]
    return nodes_df.groupBy((F.col("treeID") + 1).alias("round_no")).agg(
        sorted_nodes.alias("nodes")
    )


@dataclass(frozen=True)
class StoredRun:
    """A run stored as a row of ``model_runs``, with its trees in ``model_trees``."""

    spark: SparkSession
    data_dir: str
    row: Row

    @property
    def name(self) -> str:
        return self.row.run_name

    def preprocessor(self) -> Preprocessor:
        features = self.row.features
        classes = {
            feature.name: feature.classes
            for feature in features
            if feature.classes is not None
        }
        scaling = {
            feature.name: (feature.mean, feature.std)
            for feature in features
            if feature.mean is not None
        }
        return Preprocessor(InlineCategoryEncoder(classes), scaling)

    def _trees(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "model_trees").where(
            F.col("run_name") == self.name
        )

    def load(self) -> Model:
        encoder = load_token_encoder(self.spark, self.data_dir)
        forest = load_forest(
            self._trees(), input_names(encoder.width), self.row.base_margin
        )
        return Model(
            self.name, self.row.model_name, self.preprocessor(), encoder, forest
        )

    def publish(self, workspace: Folder) -> PublishedRun:
        """Copy the run and its encoder into a workspace under the same name, for use without the data directory."""
        preprocessor = self.preprocessor()

        def write_preprocessor(folder: Folder) -> dict:
            classes = preprocessor.codes.classes.items()
            encoder_rows = [
                (name, value, code)
                for name, values in classes
                for code, value in enumerate(values)
            ]
            scaler_rows = [
                (name, *moments) for name, moments in preprocessor.scaling.items()
            ]
            for table, rows, schema in (
                ("encoders", encoder_rows, "feature string, value string, code int"),
                ("scaler", scaler_rows, "feature string, mean double, std double"),
            ):
                OutputTable(folder / table).replace(
                    create_local_dataframe(self.spark, rows, schema).coalesce(1)
                )
            return {}

        def write_trees(folder: Folder) -> dict:
            OutputTable(folder / "trees").replace(
                self._trees().select("round_no", "nodes")
            )
            return {"model": self.row.model_name, "base_margin": self.row.base_margin}

        (workspace / "runs" / self.name).create()
        run = Run.start(workspace, resume=self.name)
        run.stage("prepare", write_preprocessor)
        run.stage(
            "embed",
            lambda folder: {
                "encoder": save_encoder(
                    load_token_encoder(self.spark, self.data_dir), folder
                )
            },
        )
        run.stage("fuse", write_trees)
        run.end(PUBLISHED, f"Copied from {self.data_dir}.")
        return PublishedRun(run)


@dataclass(frozen=True)
class PublishedRun:
    """A completed workspace run containing all the artifacts needed for scoring."""

    run: Run

    @property
    def name(self) -> str:
        return self.run.name

    def preprocessor(self) -> Preprocessor:
        folder = self.run.finished("prepare").folder
        return Preprocessor.load(
            OutputTable(folder / "encoders").read(),
            OutputTable(folder / "scaler").read(),
        )

    def load(self) -> Model:
        encoder = restore_encoder(self.run.finished("embed").folder)
        fuse_stage = self.run.finished("fuse")
        trees_df = OutputTable(fuse_stage.folder / "trees").read()
        forest = load_forest(
            trees_df, input_names(encoder.width), fuse_stage.report["base_margin"]
        )
        return Model(
            self.name, fuse_stage.report["model"], self.preprocessor(), encoder, forest
        )


def _read_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``model_runs``, newest first. The table is optional, so return an empty DataFrame if it is missing."""
    if not Folder(spark, table_path(data_dir, "model_runs")).exists():
        return create_local_dataframe(spark, [], TABLE_SCHEMAS["model_runs"])
    started_at = F.to_timestamp_ntz("run_name", F.lit(RUN_NAME_PATTERN))
    return read_table(spark, data_dir, "model_runs").orderBy(started_at.desc())


def iter_runs(workspace: Folder, data_dir: str) -> Iterator[StoredRun | PublishedRun]:
    """Lazily yield the workspace's published runs, then any stored runs not published there."""
    published_names = set()
    for run in Run.published(workspace):
        published_names.add(run.name)
        yield PublishedRun(run)
    for row in _read_stored_runs(workspace.spark, data_dir).toLocalIterator():
        if row.run_name not in published_names:
            yield StoredRun(workspace.spark, data_dir, row)


def get_latest_stored_run(spark: SparkSession, data_dir: str) -> StoredRun | None:
    """Return the most recently started run in ``model_runs``, or None if there are no runs."""
    row = _read_stored_runs(spark, data_dir).first()
    return row and StoredRun(spark, data_dir, row)


def get_latest_run(workspace: Folder, data_dir: str) -> StoredRun | PublishedRun:
    """Return the most recently started run among the stored runs and the workspace's published runs."""
    runs = [PublishedRun(run) for run in islice(Run.ended(workspace, PUBLISHED), 1)]
    if stored_run := get_latest_stored_run(workspace.spark, data_dir):
        runs.append(stored_run)
    if not runs:
        raise ModelError(
            "There is no trained run to score with; run a training job first."
        )
    return max(runs, key=lambda run: start_time(run.name))


def resolve_run(
    workspace: Folder, data_dir: str, name: str | None = None
) -> StoredRun | PublishedRun:
    """Look up a published or stored run by name, defaulting to the latest run."""
    if name is None:
        return get_latest_run(workspace, data_dir)
    if Run(workspace, name).outcome().get("status") == PUBLISHED:
        return PublishedRun(Run(workspace, name))
    row = (
        _read_stored_runs(workspace.spark, data_dir)
        .where(F.col("run_name") == name)
        .first()
    )
    if row is None:
        raise ModelError(
            f"No run {name} is stored in {data_dir} or published in {workspace.path}."
        )
    return StoredRun(workspace.spark, data_dir, row)
