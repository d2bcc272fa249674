"""Helpers for creating, reshaping, caching and collecting DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskwatch.session import ensure_shared_folder

_TEMP_CHECKPOINTS: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it is computed once and survives executor loss."""
    ensure_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (checkpoints := _TEMP_CHECKPOINTS.get()) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints this thread materialized in the block. Their DataFrames become unreadable."""
    checkpoints: list[DataFrame] = []
    token = _TEMP_CHECKPOINTS.set(checkpoints)
    try:
        yield
    finally:
        _TEMP_CHECKPOINTS.reset(token)
        for df in checkpoints:
            spark, location = (
                df.sparkSession,
                df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )
            path = spark._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes in the block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows if there are at most ``max_rows``, otherwise return None."""
    collected_rows = rows.take(max_rows + 1)
    return collected_rows if len(collected_rows) <= max_rows else None


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent inlining of expensive expressions that are reused downstream.

    Catalyst inlines a projected expression into every filter that references it. It never inlines generator
    output, so wrapping the expressions in a single-row generator evaluates each exactly once per row.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(columns_struct)),
    )


def unpivot_columns(
    rows: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*keep, column_name, value)``, so one aggregation can cover many columns in a single scan."""
    structs = (
        F.struct(F.lit(name).alias("column_name"), value.alias("value"))
        for name, value in values.items()
    )
    return rows.select(*keep, F.inline(F.array(*structs)))


def unpivot_non_null(
    rows: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_columns`` and drop null values."""
    return unpivot_columns(rows, values, keep).where(F.col("value").isNotNull())


def cast_to_strings(column_names: Sequence[str]) -> dict[str, Column]:
    """Map each name to its column cast to string, for use with ``unpivot_columns``."""
    return {name: F.col(name).cast("string") for name in column_names}


def fill_missing_column_rows(
    report: DataFrame, column_names: Sequence[str], zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a null row for each name missing from a report keyed by ``column_name``, then zero-fill ``zero_fill_cols``."""
    names_df = create_local_dataframe(
        report.sparkSession, [(name,) for name in column_names], "column_name string"
    )
    # Safe to broadcast: the report has at most one row per column name.
    return names_df.join(F.broadcast(report), "column_name", "left").fillna(
        0, list(zero_fill_cols)
    )
