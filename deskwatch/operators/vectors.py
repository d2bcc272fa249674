"""Joins between tickets and stored text embeddings, always on ticket id and never by row position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.arrays import is_valid_vector
from deskwatch.functions.features import FEATURES
from deskwatch.functions.risk import TEXT_INPUT_PREFIX
from deskwatch.operators.joins import salted_join
from deskwatch.schema import STORED_VECTOR_WIDTH


def _aggregate_vectors_by_ticket(vectors: DataFrame, embedding_dim: int) -> DataFrame:
    """Return each ticket's vector count, one valid vector, and whether all its valid vectors are identical.

    Equality is checked by comparing the minimum and maximum hash, so only one of the vectors has to be shuffled.
    """
    valid_vector = F.when(
        is_valid_vector(F.col("embedding"), embedding_dim), F.col("embedding")
    )
    vector_hash = F.when(F.col("sound").isNotNull(), F.xxhash64("sound"))
    return (
        vectors.select("ticket_id", valid_vector.alias("sound"))
        .groupBy("ticket_id")
        .agg(
            F.count("*").alias("vector_rows"),
            F.first("sound", ignorenulls=True).alias("embedding"),
            (F.min(vector_hash) == F.max(vector_hash)).alias("agreed"),
        )
    )


def with_stored_vector(
    df: DataFrame, vectors: DataFrame, embedding_dim: int = STORED_VECTOR_WIDTH
) -> DataFrame:
    """Add ``embedding``: the ticket's single distinct valid vector, or null if it has none or several."""
    valid_vectors = (
        _aggregate_vectors_by_ticket(vectors, embedding_dim)
        .where("agreed")
        .select("ticket_id", "embedding")
    )
    return salted_join(df, valid_vectors, "ticket_id", "left")


def misaligned_tickets(
    tickets: DataFrame, vectors: DataFrame, embedding_dim: int = STORED_VECTOR_WIDTH
) -> DataFrame:
    """Return the ids from either table that are unmatched or lack a single distinct valid vector, with the reason."""
    ticket_counts_df = tickets.groupBy("ticket_id").agg(
        F.count("*").alias("ticket_rows")
    )
    problem = (
        F.when(F.col("ticket_rows") == 0, "no_ticket")
        .when(F.col("vector_rows") == 0, "no_vector")
        .when(F.col("agreed").isNull(), "unsound")
        .when(~F.col("agreed"), "conflict")
    )
    return (
        ticket_counts_df.join(
            _aggregate_vectors_by_ticket(vectors, embedding_dim), "ticket_id", "full"
        )
        .fillna(0, ["ticket_rows", "vector_rows"])
        .select("ticket_id", problem.alias("problem"), "ticket_rows", "vector_rows")
        .where(F.col("problem").isNotNull())
    )


def input_names(embedding_dim: int) -> tuple[str, ...]:
    """Return the input names of a fusion model whose text embedding has ``embedding_dim`` dimensions."""
    return (*FEATURES, *(f"{TEXT_INPUT_PREFIX}{i}" for i in range(embedding_dim)))


def fused_inputs() -> Column:
    """Concatenate the twelve preprocessed features and ``embedding`` into one array of doubles."""
    return F.concat(F.array(*FEATURES), F.col("embedding").cast("array<double>"))
