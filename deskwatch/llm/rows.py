"""Column naming, row key and sampling helpers for DataFrames with arbitrary columns and null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.joins import broadcast_or_salted_join

_HASH_BUCKETS = 2**52


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, compared case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    while base_name in existing:
        base_name += "_"
    return base_name


def document_key(text_hash: Column | None = None) -> Column:
    """Build a key from a document's id and the ``xxhash64`` of its text. Never null; only duplicate rows share it."""
    return F.concat_ws(
        ":", "doc_id", F.hex(F.xxhash64("text") if text_hash is None else text_hash)
    )


def document_sort_key(key: Column | str = "document") -> Column:
    """Build a sort key that orders documents by id with nulls last, then by ``document_key``."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"), "doc_id", F.concat(key).alias("document")
    )


def join_by_document(
    docs: DataFrame, results: DataFrame, how: str, value_bytes: Column | int = 0
) -> DataFrame:
    """Join documents to ``results`` (one row per ``document`` key). Small results are broadcast to avoid a shuffle."""
    join_key = unique_column_name(docs, "document")
    result_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in results.columns if name != "document"]
    )
    doc_cols = columns_except(docs, *result_cols)
    keyed = docs.select(*doc_cols, document_key().alias(join_key))
    joined = broadcast_or_salted_join(
        keyed,
        results.withColumnRenamed("document", join_key),
        join_key,
        how,
        value_bytes=value_bytes,
    )
    return joined.select(*doc_cols, *result_cols)


def hash_fraction(*columns: str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_cols``. The result does not depend on partitioning."""
    # Prefilter so that the final top-k does not collect ``max_rows`` rows from every partition.
    candidates = df.where(hash_fraction(*key_cols) * df.count() < 2 * max_rows + 20)
    return candidates.orderBy(hash_fraction(*key_cols)).limit(max_rows)
