"""Train/test splits based on a hash of the ticket id, so that all rows of a ticket share the same split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.frames import materialize
from deskwatch.operators.joins import broadcast_or_salted_join
from deskwatch.operators.ordering import find_split_boundaries

TEST_FRACTION = 0.2
SEED = 42

# The split boundary search requires hash buckets to be exactly representable as doubles.
_HASH_BUCKETS = 2**53


def _hash_bucket(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "ticket_id"), F.lit(_HASH_BUCKETS))


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def hash_split(seed: int = SEED) -> Column:
    """Assign ``test`` with 20% probability. For a given seed, the split depends only on the ticket id and is stable."""
    return _split_name(_hash_bucket(seed) < TEST_FRACTION * _HASH_BUCKETS)


def _compute_strata(
    df: DataFrame, label_col: str, seed: int
) -> tuple[DataFrame, Column, Column]:
    """Return one row per ticket, and the predicates that hold out 20% of the negative and of the positive tickets."""
    tickets = materialize(
        df.groupBy("ticket_id").agg(
            F.max(label_col).alias(label_col), F.count("*").alias("row_count")
        )
    )
    hashed_df = tickets.withColumn("_draw", _hash_bucket(seed))
    boundaries = find_split_boundaries(
        hashed_df,
        F.col(label_col),
        ["_draw", "ticket_id"],
        TEST_FRACTION,
        lambda count: (2 * count + 5) // 10,
    )
    negative_holdout, positive_holdout = (
        boundaries[value].covers() if value in boundaries else F.lit(False)
        for value in (0, 1)
    )
    return hashed_df, negative_holdout, positive_holdout


def assign_stratified_splits(
    df: DataFrame, label_col: str = "escalated", seed: int = SEED
) -> DataFrame:
    """Return one row per ticket with its ``split``, assigning exactly 20% (rounded) of each class to test.

    A ticket's label is the maximum over its rows.
    """
    tickets, negative_holdout, positive_holdout = _compute_strata(df, label_col, seed)
    return tickets.withColumn(
        "split",
        _split_name(
            F.when(F.col(label_col) == 1, positive_holdout).otherwise(negative_holdout)
        ),
    ).drop("_draw")


def with_stratified_split(
    df: DataFrame, label_col: str = "escalated", seed: int = SEED
) -> DataFrame:
    """Add the same ``split`` as ``assign_stratified_splits`` to the input rows, without shuffling them.

    Both class boundaries are close to 20%, so the hash bucket alone determines the split for nearly all rows. Only
    positive tickets between the boundaries need a lookup, and their count grows with the square root of the table size.
    """
    tickets, negative_holdout, positive_holdout = _compute_strata(df, label_col, seed)
    lookup_df = tickets.where(
        (F.col(label_col) == 1) & (negative_holdout != positive_holdout)
    )
    joined_df = broadcast_or_salted_join(
        df,
        lookup_df.select("ticket_id", F.lit(True).alias("_positive")),
        "ticket_id",
        "left",
    )
    split = _split_name(
        F.when(F.col("_positive"), positive_holdout).otherwise(negative_holdout)
    )
    return joined_df.withColumn("_draw", _hash_bucket(seed)).select(
        *df.columns, split.alias("split")
    )


def is_train() -> Column:
    """Return whether a row belongs to the training split."""
    return F.col("split") == "train"
