"""Batch inference with a stored model: inputs, scores, SHAP contributions and the reports built on them.

Scoring is a narrow transformation. The model is serialized to the tasks and no rows are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions import trees
from deskwatch.functions.arrays import from_matrix
from deskwatch.functions.features import FEATURES
from deskwatch.functions.risk import (
    DECISION_THRESHOLD,
    REQUIRED_RECALL,
    is_flagged,
    probability,
    rank_reasons,
    filter_interpretable_reasons,
    risk_level,
    strongest_inputs,
)
from deskwatch.functions.text import build_ticket_text
from deskwatch.functions.trees import Forest
from deskwatch.operators.encoders import TextEncoder, are_encoders_equivalent
from deskwatch.operators.evaluation import PROBABILITY_EPSILON
from deskwatch.operators.features import Preprocessor
from deskwatch.operators.frames import (
    cached,
    create_local_dataframe,
    materialize,
    with_columns_no_inline,
)
from deskwatch.operators.vectors import fused_inputs

# Number of tickets that agents can review in a day.
WORKLIST_SIZE = 100
# Limits how many models are loaded and serialized to a task at once.
MODELS_PER_PASS = 8

_TRANSITIONS_SCHEMA = "old_run string, old_level string, new_level string, row_count bigint, mean_change double"


def margin(forest: Forest, inputs: Column) -> Column:
    """Return the forest's log-odds for an array of inputs."""

    @F.arrow_udf("double")
    def forest_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(trees.predict_margins(forest, batch))

    return forest_margin(inputs)


def shap_contributions(forest: Forest, inputs: Column) -> Column:
    """Return each input's exact SHAP contribution to the margin."""

    @F.arrow_udf("array<double>")
    def forest_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        explain = trees.build_explainer(forest)
        for batch in batches:
            yield from_matrix(explain(batch))

    return forest_contributions(inputs)


@dataclass(frozen=True)
class Model:
    """The artifacts of a training run that are needed for scoring."""

    run_name: str
    model_name: str
    preprocessor: Preprocessor
    encoder: TextEncoder
    forest: Forest

    def with_inputs(self, features_df: DataFrame) -> DataFrame:
        """Preprocess the raw features and add ``inputs``: the features followed by the text embedding."""
        return self._fused(self.encoder.encode(features_df, build_ticket_text())).drop(
            "embedding"
        )

    def _fused(self, embedded_df: DataFrame) -> DataFrame:
        return self.preprocessor.transform(embedded_df).withColumn(
            "inputs", fused_inputs()
        )

    def with_margin(self, embedded_df: DataFrame) -> DataFrame:
        """Add ``margin`` to rows that already have raw features and this model's ``embedding``."""
        return with_columns_no_inline(
            self._fused(embedded_df), margin=margin(self.forest, F.col("inputs"))
        )

    def with_score(self, features_df: DataFrame, explain: bool = False) -> DataFrame:
        """Apply ``with_inputs``, then add ``margin``, the unrounded ``score`` and, if ``explain``, ``contributions``."""
        output_columns = {"margin": margin(self.forest, F.col("inputs"))}
        if explain:
            output_columns["contributions"] = shap_contributions(
                self.forest, F.col("inputs")
            )
        return with_columns_no_inline(
            self.with_inputs(features_df), **output_columns
        ).withColumn("score", probability(F.col("margin")))

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add ``contributions`` to rows that have ``inputs``."""
        return with_columns_no_inline(
            df, contributions=shap_contributions(self.forest, F.col("inputs"))
        )

    def with_reasons(self, contributions_df: DataFrame) -> DataFrame:
        """Add ``reasons``: the interpretable features among the top five ``contributions``."""
        ranked_df = with_columns_no_inline(
            contributions_df,
            reasons=rank_reasons(F.col("contributions"), self.forest.inputs),
        )
        return with_columns_no_inline(
            ranked_df, reasons=filter_interpretable_reasons(F.col("reasons"))
        )


def staged_losses(
    forest: Forest, df: DataFrame, label: Column, weight: Column
) -> DataFrame:
    """Compute weighted log loss, predicted positives and true positives after each boosting round.

    ``df`` must have an ``inputs`` column. Each batch is pre-aggregated to one row per round, which avoids
    emitting a row for every input row and round.
    """
    tree_count_by_round = {
        round_no: tree_count
        for tree_count, round_no in enumerate(forest.round_numbers, 1)
    }
    round_by_tree_count = {
        tree_count: round_no for round_no, tree_count in tree_count_by_round.items()
    }

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positive = batch["label"].to_numpy() == 1
            weights = batch["weight"].to_numpy()
            sums = []
            for tree_count, margins in enumerate(
                trees.predict_staged_margins(forest, batch["inputs"])
            ):
                if tree_count in round_by_tree_count:
                    scores = 1 / (1 + np.exp(-margins))
                    losses = -np.log(
                        np.maximum(
                            np.where(positive, scores, 1 - scores), PROBABILITY_EPSILON
                        )
                    )
                    flagged = scores > DECISION_THRESHOLD
                    sums.append(
                        {
                            "round_no": round_by_tree_count[tree_count],
                            "rows": len(batch),
                            "weight": weights.sum(),
                            "loss": (losses * weights).sum(),
                            "flagged": np.count_nonzero(flagged),
                            "caught": np.count_nonzero(flagged & positive),
                        }
                    )
            if sums:
                yield pa.RecordBatch.from_pylist(sums)

    return (
        df.select("inputs", label.alias("label"), weight.cast("double").alias("weight"))
        .mapInArrow(
            compute_partial_sums,
            "round_no long, rows long, weight double, loss double, flagged long, caught long",
        )
        .groupBy(F.col("round_no").cast("int").alias("round_no"))
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("loss") / F.sum("weight")).alias("log_loss"),
            F.sum("flagged").alias("flagged"),
            F.sum("caught").alias("caught"),
        )
    )


def summarise_contributions(
    contributions_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return each feature's mean and mean absolute contribution, how often it is in the top five, and its rank."""
    stats_df = (
        contributions_df.select(
            strongest_inputs(F.col("contributions")).alias("strongest"), "contributions"
        )
        .select("strongest", F.posexplode("contributions"))
        .groupBy("pos")
        .agg(
            F.avg("col"),
            F.avg(F.abs("col")).alias("weight"),
            F.count_if(F.array_contains("strongest", F.col("pos"))),
        )
    )
    sorted_stats = sorted(stats_df.collect(), key=lambda row: (-row.weight, row.pos))
    return create_local_dataframe(
        contributions_df.sparkSession,
        [
            (feature_names[position], *stats, rank)
            for rank, (position, *stats) in enumerate(sorted_stats, 1)
        ],
        "feature string, mean_contribution double, mean_abs_contribution double, top_five_count bigint, rank int",
    )


def _with_scores(
    df: DataFrame, encoder: TextEncoder, models: Sequence[Model]
) -> DataFrame:
    """Add ``scores``, one per model, in a single pass. Models whose encoder matches ``encoder`` reuse ``vector``."""
    original_cols, input_cols = df.columns, []
    for model in models:
        df = df.select(*original_cols, *input_cols, "raw.*")
        if are_encoders_equivalent(model.encoder, encoder):
            df = df.withColumn("embedding", F.col("vector"))
        else:
            df = model.encoder.encode(df, F.col("text"))
        input_cols.append(f"inputs_{len(input_cols)}")
        df = model.preprocessor.transform(df).withColumn(input_cols[-1], fused_inputs())
    scores = (
        probability(margin(model.forest, F.col(name)))
        for model, name in zip(models, input_cols)
    )
    return with_columns_no_inline(df, scores=F.array(*scores)).select(
        *original_cols, "scores"
    )


def risk_level_transitions(
    features_df: DataFrame,
    latest_model: Model,
    previous_models: Iterable[Model],
    models_per_pass: int = MODELS_PER_PASS,
) -> DataFrame:
    """Count the risk level transitions from each previous model to the latest one.

    Previous models are processed in batches, so they need not all be loaded at once. Each pass re-encodes the text
    and rescores it with the latest model, because caching text and embeddings would take many times the table's size.
    """
    df = features_df.select(
        F.struct(*FEATURES).alias("raw"), build_ticket_text().alias("text")
    )
    df = latest_model.encoder.encode(df, F.col("text")).select(
        "raw", "text", F.col("embedding").alias("vector")
    )
    old_score = F.col("col")
    new_score = F.col("new_score")
    transitions_df = create_local_dataframe(
        features_df.sparkSession, [], _TRANSITIONS_SCHEMA
    )
    for model_batch in batched(previous_models, models_per_pass):
        batch_transitions_df = (
            _with_scores(df, latest_model.encoder, [latest_model, *model_batch])
            .select(
                F.col("scores")[0].alias("new_score"),
                F.posexplode(F.slice("scores", 2, len(model_batch))),
            )
            .groupBy(
                F.lit([model.run_name for model in model_batch])[F.col("pos")],
                risk_level(old_score),
                risk_level(new_score),
            )
            .agg(F.count("*"), F.avg(new_score - old_score))
        )
        transitions_df = materialize(transitions_df.union(batch_transitions_df))
    return transitions_df


def quality_by_month(scored_df: DataFrame, label: Column) -> DataFrame:
    """Compute recall and precision per month of ``created``, and flag months with recall below the target."""
    positive = label == 1
    flagged = is_flagged(F.col("score"))
    true_positives = F.count_if(positive & flagged)
    return (
        scored_df.groupBy(F.trunc(F.to_date("created"), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(positive).alias("positives"),
            F.count_if(flagged).alias("flagged"),
            true_positives.alias("caught"),
            F.try_divide(true_positives, F.count_if(positive)).alias("recall"),
            F.try_divide(true_positives, F.count_if(flagged)).alias("precision"),
            F.avg("score").alias("mean_score"),
        )
        .withColumn(
            "below_target", F.coalesce(F.col("recall") < REQUIRED_RECALL, F.lit(False))
        )
    )


def daily_tickets(scored_df: DataFrame, label: Column) -> DataFrame:
    """Aggregate to one row per ``created`` date and ticket, taking the maximum score and label."""
    return scored_df.groupBy(F.to_date("created").alias("day"), "ticket_id").agg(
        F.max("score").alias("score"), F.max(label).alias("label")
    )


def top_risk_tickets_per_day(
    daily_df: DataFrame, top_n: int = WORKLIST_SIZE
) -> DataFrame:
    """Return the ``top_n`` highest-risk tickets per day, with that day's ticket and escalation counts.

    Spark limits each task to ``top_n`` tickets per day before the window shuffle, so busy days do not cause skew.
    """
    rank_window = Window.partitionBy("day").orderBy(F.desc("risk_score"), "ticket_id")
    ranked_df = daily_df.withColumn("risk_score", F.round("score", 4)).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    totals_df = daily_df.groupBy("day").agg(
        F.count("*").alias("day_tickets"), F.sum("label").alias("day_escalations")
    )
    return (
        ranked_df.where(F.col("rank") <= top_n)
        .withColumn("risk_level", risk_level(F.col("score")))
        .join(totals_df, "day")
    )
