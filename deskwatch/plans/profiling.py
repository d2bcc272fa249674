"""Jobs that profile the ticket table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.parsing import to_finite_doubles
from deskwatch.functions.text import TOKEN_LIMIT, concat_messages, split_words
from deskwatch.operators import distributions, profiling
from deskwatch.operators.frames import (
    fill_missing_column_rows,
    unpivot_columns,
    unpivot_non_null,
)
from deskwatch.schema import HOURS_COLUMN, NUMERIC_COLUMNS, TEXT_COLUMNS, TICKET_COLUMNS
from deskwatch.sources.inputs import read_with_parallelism, read_table

__all__ = [
    "profile_tickets",
    "value_shares",
    "numeric_summary",
    "histograms",
    "box_plots",
    "word_count_summary",
    "approx_numeric_summary",
    "approx_distinct_counts",
]


def _read_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_non_null(
        read_table(spark, data_dir, "tickets"), to_finite_doubles(NUMERIC_COLUMNS)
    )


def profile_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket column's kind (numeric or text), null count, distinct count and most frequent value."""
    return profiling.profile_columns(read_table(spark, data_dir, "tickets"))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and percentages for columns with fewer than 200 distinct values."""
    columns = [name for name in TICKET_COLUMNS if name != HOURS_COLUMN]
    return profiling.category_shares(read_table(spark, data_dir, "tickets"), columns)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, exact quartiles and skewness of each numeric column."""
    summary_df = distributions.describe(_read_numeric_values(spark, data_dir))
    return fill_missing_column_rows(summary_df, NUMERIC_COLUMNS, ["value_count"])


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each numeric column."""
    return distributions.histogram(_read_numeric_values(spark, data_dir))


def box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric column."""
    return distributions.box_statistics(_read_numeric_values(spark, data_dir))


def word_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word count statistics for ticket texts, and count those that are empty or exceed the encoder limit."""
    word_counts_df = unpivot_columns(
        read_with_parallelism(spark, data_dir, "tickets"),
        {"words": F.size(split_words(concat_messages()))},
    )
    word_count = F.col("value")
    summary_df = distributions.describe(
        word_counts_df, empty_texts=word_count == 0, long_texts=word_count > TOKEN_LIMIT
    )
    return fill_missing_column_rows(
        summary_df, ["words"], ["value_count", "empty_texts", "long_texts"]
    ).select(
        F.col("value_count").alias("row_count"),
        "empty_texts",
        "long_texts",
        "mean",
        "std",
        "minimum",
        *distributions.QUARTILES,
        "maximum",
    )


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column in a single pass using sketches."""
    quartiles_df = distributions.approx_quartiles(_read_numeric_values(spark, data_dir))
    return fill_missing_column_rows(quartiles_df, NUMERIC_COLUMNS, ["value_count"])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text column's cardinality to distinguish categorical columns from ids and free text."""
    return profiling.estimate_distinct(
        read_table(spark, data_dir, "tickets"), TEXT_COLUMNS
    )
