"""Distribution statistics for numeric columns. Inputs are in long format, ``(column_name, value)``, with no nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.stats import sum_where, has_multiple_values
from deskwatch.operators.frames import create_local_dataframe
from deskwatch.operators.ordering import SKETCH_ACCURACY, with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_FACTOR = 1.5
HISTOGRAM_BINS = 40


def rank_values(values: DataFrame) -> DataFrame:
    """Return each distinct value with its count (``copies``), its sum (``mass``) and running totals of both.

    Unlike Spark's exact ``percentile``, this does not hold all of a group's distinct values in one task's memory.
    """
    counts_df = values.groupBy("column_name", "value").agg(F.count("*").alias("copies"))
    weighted_df = counts_df.withColumn(
        "mass", F.col("value").cast("double") * F.col("copies")
    )
    return with_running_totals(
        weighted_df, ["column_name"], ["value"], ["copies", "mass"]
    )


def exact_quantile(probability: float) -> Column:
    """Aggregate ``rank_values`` output to a quantile, linearly interpolated at position ``probability * (n - 1)``."""
    position = probability * (F.col("total_copies") - 1)
    lower, upper = (
        F.min(F.when(F.col("running_copies") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _quartiles() -> list[Column]:
    return [
        exact_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]


def describe(values: DataFrame, **count_conditions: Column) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max, exact quartiles and bias-corrected skewness per column.

    Each keyword argument adds a column counting the values that satisfy its condition.
    """
    mean = F.col("total_mass") / F.col("total_copies")
    n = F.sum("copies").cast("double")
    m2, m3 = (
        F.sum(F.col("copies") * (F.col("value") - mean) ** power) / n
        for power in (2, 3)
    )
    has_variance = has_multiple_values(F.col("value"))
    std = F.when(has_variance, F.sqrt(F.try_divide(m2 * n, n - 1))).otherwise(0.0)
    skewness = F.when(
        has_variance, F.try_divide(m3 * F.sqrt(n * (n - 1)), m2**1.5 * (n - 2))
    ).otherwise(0.0)
    return (
        rank_values(values)
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("value_count"),
            F.max(mean).alias("mean"),
            F.when(n > 1, std).alias("std"),
            F.min("value").alias("minimum"),
            *_quartiles(),
            F.max("value").alias("maximum"),
            F.when(n > 2, skewness).alias("skewness"),
            *(
                sum_where(F.col("copies"), condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )


def approx_quartiles(values: DataFrame) -> DataFrame:
    """Compute approximate quartiles (rank error at most n / 10,000) and the exact count, min and max in one pass."""
    estimates = F.percentile_approx("value", list(QUARTILES.values()), SKETCH_ACCURACY)
    return values.groupBy("column_name").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("minimum"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("maximum"),
    )


def box_statistics(values: DataFrame) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers within 1.5 IQR of the box, and outlier counts."""
    ranked_df = rank_values(values)
    quartiles_df = ranked_df.groupBy("column_name").agg(*_quartiles())
    value, frequency = F.col("value"), F.col("copies")
    max_whisker_length = WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1"))
    is_low_outlier = value < F.col("q1") - max_whisker_length
    is_high_outlier = value > F.col("q3") + max_whisker_length
    return (
        ranked_df.join(
            F.broadcast(quartiles_df), "column_name"
        )  # Safe to broadcast: one row per column
        .groupBy("column_name", *QUARTILES)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, value)), "q1").alias("lower_whisker"),
            F.greatest(F.max(F.when(~is_high_outlier, value)), "q3").alias(
                "upper_whisker"
            ),
            sum_where(frequency, is_low_outlier).alias("low_outliers"),
            sum_where(frequency, is_high_outlier).alias("high_outliers"),
        )
    )


def histogram(values: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins."""
    min_max_rows = (
        values.groupBy("column_name").agg(F.min("value"), F.max("value")).collect()
    )
    ranges_df = create_local_dataframe(
        values.sparkSession,
        [
            (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
            for name, low, high in min_max_rows
        ],
        "column_name string, low double, high double",
    )
    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    bin_index = F.least(
        F.floor(F.try_divide((F.col("value") - low) * num_bins, value_range)),
        F.lit(num_bins - 1),
    )
    counts_df = (
        values.join(F.broadcast(ranges_df), "column_name")
        .groupBy("column_name", bin_index.cast("int").alias("bin"))
        .count()
    )
    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    return all_bins_df.join(
        F.broadcast(counts_df), ["column_name", "bin"], "left"
    ).select(
        "column_name",
        "bin",
        (low + F.col("bin") * value_range / num_bins).alias("lower_edge"),
        (low + (F.col("bin") + 1) * value_range / num_bins).alias("upper_edge"),
        F.coalesce("count", F.lit(0)).alias("row_count"),
    )
