"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.frames import create_local_dataframe, materialize

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 50_000
MAX_SALTS = 8192
# Only this many of the hottest keys are salted. Any other key holds under 0.1% of the rows.
MAX_SALTED_KEYS = 1000
# Broadcast threshold for lookups. Size is estimated from the key bytes plus a fixed overhead per row.
BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 256

_SAMPLED_ROWS_PER_SALT = 100
# Bloom filter sizing: keys per 64-bit word, and a cap on the word count because the filter is broadcast.
_KEYS_PER_WORD, _FILTER_WORDS = 6, 2**20


def _estimate_hot_key_salts(
    rows: DataFrame, key: str, rows_per_salt: int
) -> list[tuple[object, int]]:
    """Estimate each hot key's salt count from a sample. This affects only partitioning, never the join result."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    estimated_tasks = (F.count("*") / fraction / rows_per_salt).alias("tasks")
    hot_keys_df = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(estimated_tasks)
        .where(F.col("tasks") > 1)
    )
    top_keys = hot_keys_df.orderBy(F.desc("tasks")).take(MAX_SALTED_KEYS)
    return [
        (value, min(math.ceil(num_tasks), MAX_SALTS)) for value, num_tasks in top_keys
    ]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join (inner, left, semi or anti) to a lookup with one row per key, salting hot keys to reduce skew.

    Adaptive query execution cannot split a skewed partition when the other side comes directly from an
    aggregation, as lookups do. The salt is derived from the input partition ID, so it also spreads exact
    duplicates and is stable across task retries.
    """
    hot_key_salts = _estimate_hot_key_salts(rows, key, rows_per_salt)
    if not hot_key_salts:
        return rows.join(lookup_df, key, how)
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, _salts int"
    salts_df = F.broadcast(
        create_local_dataframe(rows.sparkSession, hot_key_salts, schema)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(salts_df, key, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated_df = lookup_df.join(salts_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def is_broadcastable(
    lookup_df: DataFrame,
    keys: Sequence[str],
    broadcast_bytes: int | None = None,
    value_bytes: Column | int = 0,
) -> bool:
    """Check if a materialized lookup's estimated size is at most ``broadcast_bytes`` (default ``BROADCAST_BYTES``)."""
    (size_bytes,) = lookup_df.agg(
        F.sum(
            _ROW_OVERHEAD_BYTES + F.octet_length(F.concat_ws("", *keys)) + value_bytes
        )
    ).first()
    return (size_bytes or 0) <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_bytes: int | None = None,
    value_bytes: Column | int = 0,
) -> DataFrame:
    """Use a broadcast join if the lookup fits in ``broadcast_bytes``, otherwise a salted join.

    The size estimate covers keys and a few fixed-size values; pass ``value_bytes`` for anything larger. Streams
    cannot be sampled for hot keys, so they join large lookups without salting, one bounded micro-batch at a time.
    """
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df, [key], broadcast_bytes, value_bytes):
        return rows.join(F.broadcast(lookup_df), key, how)
    return (
        rows.join(lookup_df, key, how)
        if rows.isStreaming
        else salted_join(rows, lookup_df, key, how)
    )


def _may_match(lookup_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``_may_match`` using a Bloom filter of the lookup keys (no false negatives)."""
    num_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, _FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, shiftright(hash(`{key}`), {shift}) & 63)"
            for shift in (8, 14, 20, 26)
        )
    )
    bloom_filter_df = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )

    def add_match_flag(rows: DataFrame) -> DataFrame:
        joined_df = rows.join(
            F.broadcast(bloom_filter_df), word_index == F.col("_word"), "left"
        )
        return joined_df.select(
            *rows.columns,
            F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("_may_match"),
        )

    return add_match_flag


def make_selective_join(
    lookup_df: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that joins stored rows (left, left_semi or left_anti) to a lookup with a low match rate.

    If the lookup is too large to broadcast, only the rows that pass a Bloom filter are shuffled. The join key must
    have the same type on both sides.
    """
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df, [key]):
        return lambda rows, how: rows.join(F.broadcast(lookup_df), key, how)
    add_match_flag = _may_match(lookup_df, key)

    def join(rows: DataFrame, how: str) -> DataFrame:
        candidates_df, unmatched_df = (
            add_match_flag(rows).where(F.col("_may_match") == flag).drop("_may_match")
            for flag in (True, False)
        )
        joined_df = salted_join(candidates_df, lookup_df, key, how)
        return (
            joined_df
            if how == "left_semi"
            else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        )

    return join
