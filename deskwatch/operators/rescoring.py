"""Incremental updates of text embeddings and predictions as the ticket table changes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.risk import probability, verdict
from deskwatch.functions.text import build_ticket_text
from deskwatch.operators.features import with_features
from deskwatch.operators.frames import materialize
from deskwatch.operators.joins import make_selective_join, broadcast_or_salted_join
from deskwatch.operators.scoring import Model

_VECTOR_COLUMNS = ("ticket_id", "text_digest", "embedding")
_PREDICTION_COLUMNS = (
    "ticket_id",
    "origin",
    "text_changed",
    "margin",
    "risk_score",
    "risk_level",
)


class TicketScores(NamedTuple):
    """One vector and one prediction per dated ticket row. Vectors are keyed by ticket id and the text's SHA-256."""

    vectors: DataFrame
    predictions: DataFrame


def _with_features_and_digest(tickets: DataFrame) -> DataFrame:
    return with_features(tickets).withColumn(
        "text_digest", F.sha2(build_ticket_text(), 256)
    )


def _score_embedded(model: Model, embedded_df: DataFrame) -> TicketScores:
    risk_df = model.with_margin(embedded_df).withColumns(
        verdict(probability(F.col("margin")))
    )
    scored_df = materialize(risk_df.select(*_PREDICTION_COLUMNS, *_VECTOR_COLUMNS[1:]))
    return TicketScores(
        scored_df.select(*_VECTOR_COLUMNS), scored_df.select(*_PREDICTION_COLUMNS)
    )


def score_all_tickets(model: Model, tickets: DataFrame) -> TicketScores:
    """Encode and score every dated row."""
    features_df = _with_features_and_digest(tickets).withColumns(
        {"origin": F.lit("inserted"), "text_changed": F.lit(True)}
    )
    vectors, predictions = _score_embedded(
        model, model.encoder.encode(features_df, build_ticket_text())
    )
    return TicketScores(
        vectors, predictions.withColumn("previous_score", F.lit(None).cast("double"))
    )


def upsert_scores(
    model: Model, existing: TicketScores, changes_df: DataFrame
) -> TicketScores:
    """Upsert vectors and predictions for the tickets in ``changes_df``, replacing all of their existing rows.

    ``changes_df`` must have one row per ticket and an ``origin`` column. Only those tickets are scored, and a ticket
    is encoded only if its text matches none of its existing rows (``text_changed``). ``previous_score`` is the highest
    risk score among a ticket's existing rows. Nearly all vectors of unchanged tickets are retained without a shuffle.
    """
    join_changed_ids = make_selective_join(changes_df.select("ticket_id"), "ticket_id")
    old_vectors, old_predictions = (
        join_changed_ids(df, "left_semi") for df in existing
    )
    unchanged_vectors, unchanged_predictions = (
        join_changed_ids(df, "left_anti") for df in existing
    )

    reusable_vectors = old_vectors.dropDuplicates(["ticket_id", "text_digest"])
    joined_df = _with_features_and_digest(changes_df).join(
        reusable_vectors, ["ticket_id", "text_digest"], "left"
    )
    joined_df = materialize(joined_df.withColumn("text_changed", F.isnull("embedding")))
    encoded_df = model.encoder.encode(
        joined_df.where("text_changed").drop("embedding"), build_ticket_text()
    )
    new_scores = _score_embedded(
        model,
        joined_df.where("NOT text_changed").union(
            encoded_df.select(*joined_df.columns)
        ),
    )

    max_score = F.max("risk_score").alias("previous_score")
    rescored_df = new_scores.predictions.join(
        old_predictions.groupBy("ticket_id").agg(max_score), "ticket_id", "left"
    )
    # An unchanged row's score is already its ticket's maximum, except for the few tickets with differing scores.
    mixed_scores_df = unchanged_predictions.groupBy("ticket_id").agg(
        max_score, F.min("risk_score").alias("lowest")
    )
    mixed_scores_df = mixed_scores_df.where(
        F.col("lowest") < F.col("previous_score")
    ).drop("lowest")
    retained_df = broadcast_or_salted_join(
        unchanged_predictions.select(*_PREDICTION_COLUMNS),
        mixed_scores_df,
        "ticket_id",
        "left",
    ).withColumns(
        {
            "origin": F.lit("kept"),
            "text_changed": F.lit(False),
            "previous_score": F.nvl("previous_score", "risk_score"),
        }
    )
    return TicketScores(
        unchanged_vectors.unionByName(new_scores.vectors),
        retained_df.unionByName(rescored_df),
    )
