"""Column profiles, value counts, distinct counts and correlations for any flat table."""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from deskwatch.functions.parsing import normalize_for_comparison
from deskwatch.functions.stats import most_frequent
from deskwatch.operators.frames import (
    cast_to_strings,
    create_local_dataframe,
    unpivot_columns,
    unpivot_non_null,
)

# A column with fewer distinct values than this is treated as categorical.
CATEGORY_LIMIT = 200

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_BITMAP_SIZE = 32_768
# Target number of input rows per task when merging partial value counts.
ROWS_PER_COUNTING_TASK = 200_000


def _value_counts(df: DataFrame) -> DataFrame:
    """Return ``(column_name, value, count)`` for string columns, including nulls.

    Counts are pre-aggregated per Arrow batch. Spark's own partial aggregation would hold all ids and free text
    of an input split in memory at once.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(batch.column_names, batch.columns):
                values, counts = column.value_counts().flatten()
                names = pa.repeat(pa.scalar(name, values.type), len(values))
                yield pa.RecordBatch.from_pydict(
                    {"column_name": names, "value": values, "count": counts}
                )

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.mapInArrow(count_batches, "column_name string, value string, count long")
        .repartition(
            max(parallelism, math.ceil(df.count() / ROWS_PER_COUNTING_TASK)),
            "column_name",
            "value",
        )
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("count"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's kind, null count (including NaN), exact distinct count and, for text, its mode."""
    kinds = {
        field.name: "numeric" if isinstance(field.dataType, NumericType) else "text"
        for field in df.schema
    }
    columns_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, position, kind)
            for position, (name, kind) in enumerate(kinds.items(), 1)
        ],
        "column_name string, position int, kind string",
    )
    value, count = F.col("value"), F.col("count")
    stats_df = (
        _value_counts(
            df.select(
                *(
                    normalize_for_comparison(field).cast("string").alias(field.name)
                    for field in df.schema
                )
            )
        )
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            most_frequent(value, count).alias("top_value"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
    )
    return (
        columns_df.join(
            F.broadcast(stats_df), "column_name", "left"
        )  # Safe to broadcast: one row per column.
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .select(
            *columns_df.columns,
            "row_count",
            "null_count",
            F.try_divide(100 * F.col("null_count"), "row_count").alias("null_percent"),
            (F.col("distinct_count") == 0).alias("all_null"),
            "distinct_count",
            *(
                F.when(F.col("kind") == "text", F.col(name)).alias(name)
                for name in ("top_value", "top_count")
            ),
        )
    )


def _hash_or_null(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.xxhash64(name))


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count and HyperLogLog distinct count estimate in a single pass."""
    # Hash the values first so that empty strings are counted; the sketch would otherwise skip them.
    aggregations = {
        name: F.struct(
            F.count(name).alias("value_count"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(_hash_or_null(name), _SKETCH_BITS)
            ).alias("distinct_estimate"),
        )
        for name in columns
    }
    stats_df = df.agg(
        *(aggregation.alias(name) for name, aggregation in aggregations.items())
    )
    return (
        unpivot_columns(stats_df, {name: F.col(name) for name in columns})
        .select("column_name", "value.*")
        .withColumn("is_category", F.col("distinct_estimate") < CATEGORY_LIMIT)
    )


def category_shares(
    df: DataFrame, columns: Sequence[str], limit: int = CATEGORY_LIMIT
) -> DataFrame:
    """Return the count, percentage and rank of each value in columns with fewer than ``limit`` distinct values.

    A first pass counts each column's occupied hash buckets. This is a lower bound on its cardinality, so
    high-cardinality columns such as ids and free text can be safely pruned before the shuffle.
    """
    buckets = (F.pmod(_hash_or_null(name), F.lit(_BITMAP_SIZE)) for name in columns)
    lower_bounds = df.agg(
        *(F.bitmap_count(F.bitmap_construct_agg(bucket)) for bucket in buckets)
    ).first()
    candidates = [name for name, bound in zip(columns, lower_bounds) if bound < limit]
    values_df = (
        unpivot_non_null(df, cast_to_strings(candidates))
        if candidates
        else unpivot_columns(df.limit(0), cast_to_strings(columns))
    )
    column_window = Window.partitionBy("column_name")
    return (
        values_df.groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .select(
            "*",
            (100 * F.col("row_count") / F.sum("row_count").over(column_window)).alias(
                "percent"
            ),
            F.row_number()
            .over(column_window.orderBy(F.desc("row_count"), "value"))
            .alias("rank"),
            F.count("*").over(column_window).alias("distinct_count"),
        )
        .where(F.col("distinct_count") < limit)
        .drop("distinct_count")
    )


def _moments_by_null_pattern(
    numeric_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``rows``, ``covariance`` and the moments of ``x`` and ``y`` per variable pair and null pattern."""

    def build_moments_sql(name: str) -> str:
        quoted = f"`{name}`"
        return f"struct(avg({quoted}) mean, covar_pop({quoted}, {quoted}) variance, min({quoted}) low, max({quoted}) high)"

    pair_exprs = (
        f"struct({build_moments_sql(a)} x, {build_moments_sql(b)} y, covar_pop(`{a}`, `{b}`) covariance)"
        for a, b in pairs
    )
    grouped = numeric_df.groupBy(*map(F.isnull, numeric_df.columns))
    moments_df = grouped.agg(
        F.count("*").alias("rows"),
        F.expr(f"array({', '.join(pair_exprs)})").alias("cells"),
    )
    return (
        moments_df.select("rows", F.posexplode("cells"))
        .select("pos", "rows", "col.*")
        .dropna(subset="covariance")
    )


def pairwise_correlations(df: DataFrame, variables: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of variables over the rows where both are non-null.

    A single aggregation computes co-moments per null pattern, which are then pooled for each pair.
    """
    pairs = list(combinations_with_replacement(variables, 2))
    numeric_df = df.select(
        *(value.cast("double").alias(name) for name, value in variables.items())
    )
    row_count = F.col("rows")
    pair_window = Window.partitionBy("pos")
    means = {f"d{axis}": F.col(f"{axis}.mean") for axis in "xy"}
    deviations = {
        name: mean
        - F.sum(row_count * mean).over(pair_window) / F.sum(row_count).over(pair_window)
        for name, mean in means.items()
    }

    def pool_comoments(moment_col: str, deviation_a: str, deviation_b: str) -> Column:
        return F.sum(
            row_count * (F.col(moment_col) + F.col(deviation_a) * F.col(deviation_b))
        )

    # Detect constant variables with min/max, since rounding error can make their variance non-zero.
    both_vary = (F.min("x.low") < F.max("x.high")) & (F.min("y.low") < F.max("y.high"))
    denominator = F.sqrt(pool_comoments("x.variance", "dx", "dx")) * F.sqrt(
        pool_comoments("y.variance", "dy", "dy")
    )
    correlation = F.when(
        both_vary, F.try_divide(pool_comoments("covariance", "dx", "dy"), denominator)
    )
    moments_df = _moments_by_null_pattern(numeric_df, pairs).withColumns(deviations)
    correlations_df = moments_df.groupBy("pos").agg(
        F.sum(row_count).alias("pair_count"), correlation.alias("correlation")
    )
    ordered_pairs = {
        (position, *ordered)
        for position, pair in enumerate(pairs)
        for ordered in (pair, pair[::-1])
    }
    pairs_df = create_local_dataframe(
        df.sparkSession,
        sorted(ordered_pairs),
        "pos int, column_a string, column_b string",
    )
    # Safe to broadcast: one row per pair of variables.
    return (
        pairs_df.join(F.broadcast(correlations_df), "pos", "left")
        .fillna(0, ["pair_count"])
        .drop("pos")
    )


def strongest_correlations(
    df: DataFrame,
    vector_col: str,
    feature_names: Sequence[str],
    label_col: str,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` features of an array column by absolute correlation with a 0/1 label.

    For a binary label, the Pearson (point-biserial) correlation follows from the per-class means and variances.
    """
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        array_to_vector(F.col(vector_col))
    )
    class_stats = [
        moments for _, moments in sorted(df.groupBy(label_col).agg(summary).collect())
    ]
    correlations = []
    if len(class_stats) == 2:
        (n0, *negative_stats), (n1, *positive_stats) = class_stats
        means, variances, mins, maxs = (
            np.array([a.toArray(), b.toArray()])
            for a, b in zip(negative_stats, positive_stats)
        )
        numerator = (means[1] - means[0]) * math.sqrt(n0 * n1 / (n0 + n1))
        denominator = np.sqrt(
            numerator**2 + (n0 - 1) * variances[0] + (n1 - 1) * variances[1]
        )
        non_constant_indices = np.flatnonzero(mins.min(axis=0) < maxs.max(axis=0))
        correlations = [
            (feature_names[i], float(numerator[i] / denominator[i]))
            for i in non_constant_indices
        ]
    top_correlations = sorted(correlations, key=lambda pair: -round(abs(pair[1]), 9))[
        :top_n
    ]
    ranked = [
        (name, rank, correlation)
        for rank, (name, correlation) in enumerate(top_correlations, 1)
    ]
    return create_local_dataframe(
        df.sparkSession, ranked, "feature string, rank int, correlation double"
    )
