"""Jobs that measure data drift in tickets over time, and between tickets and requests."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.parsing import (
    parse_created_at,
    finite_or_null,
    to_finite_doubles,
)
from deskwatch.operators import drift, requests
from deskwatch.operators.frames import cast_to_strings, materialize
from deskwatch.operators.period_drift import distances_from_history
from deskwatch.operators.validation import numeric_drift
from deskwatch.plans.requests import judged_log
from deskwatch.schema import CATEGORY_COLUMNS, HOURS_COLUMN, NUMERIC_COLUMNS
from deskwatch.sources.inputs import read_table
from deskwatch.sources.outputs import overwrite_and_read
from deskwatch.sources.workspace import open_workspace

__all__ = [
    "drift_split",
    "drift_report",
    "drift_categories",
    "drift_significance",
    "drift_ks_test",
    "drift_count_tests",
    "drift_by_month",
    "drift_requests",
    "approx_drift",
]

KS_TEST_COLUMNS = (HOURS_COLUMN, "csat_score")
LOW_CARDINALITY_COLUMNS = ("reopened", "has_attachment", "priority", "sla_plan")
MODEL_CATEGORIES = (
    "customer_segment",
    "product_area",
    "issue_type",
    "priority",
    "sla_plan",
)

log = logging.getLogger(__name__)


def drift_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the ticket rows chronologically and split them into reference (earliest 80%) and current sets."""
    tie_breakers = {name: finite_or_null(F.col(name)) for name in NUMERIC_COLUMNS}
    return drift.split_by_time(read_table(spark, data_dir, "tickets"), tie_breakers)


def drift_report(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write a drift report for the numeric columns, comparing the earliest 80% of tickets with the latest 20%."""
    report_df, _ = numeric_drift(read_table(spark, data_dir, "tickets"))
    return overwrite_and_read(
        report_df.coalesce(1), open_workspace(spark, workspace) / "drift_report"
    )


def drift_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift and count new values for each categorical column across the 80/20 time split."""
    counts_df = drift.count_by_time_split(
        read_table(spark, data_dir, "tickets"), cast_to_strings(CATEGORY_COLUMNS)
    )
    report_df = drift.fill_missing_columns(
        drift.compute_categorical_distances(counts_df), CATEGORY_COLUMNS
    )
    return report_df.select(
        "column_name",
        "reference_rows",
        "current_rows",
        "statistic",
        "drifted",
        "new_values",
    )


def drift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run significance tests on the numeric columns across the 80/20 time split.

    Intended for small tables, where distance metrics are mostly noise.
    """
    counts_df = drift.count_by_time_split(
        read_table(spark, data_dir, "tickets"), to_finite_doubles(NUMERIC_COLUMNS)
    )
    return drift.significance_tests(counts_df)


def _week_over_week(
    spark: SparkSession, data_dir: str, values: dict[str, Column]
) -> DataFrame:
    daily_counts_df = drift.count_by_period(
        read_table(spark, data_dir, "tickets"),
        "day",
        F.to_date(parse_created_at()),
        values,
    )
    return drift.count_week_over_week(daily_counts_df)


def drift_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kolmogorov-Smirnov tests on hours and CSAT, comparing each day with the same day a week earlier."""
    counts_df = _week_over_week(spark, data_dir, to_finite_doubles(KS_TEST_COLUMNS))
    return drift.kolmogorov_smirnov_tests(counts_df, ["day", "column_name"])


def drift_count_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run week-over-week chi-square and two-proportion tests on the low-cardinality columns for each day."""
    return drift.frequency_tests(
        _week_over_week(spark, data_dir, cast_to_strings(LOW_CARDINALITY_COLUMNS)),
        ["day", "column_name"],
    )


def drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's numeric columns with all preceding months to show when drift began."""
    month = F.trunc(F.to_date(parse_created_at()), "month")
    tickets = read_table(spark, data_dir, "tickets")
    monthly_counts_df = drift.count_by_period(
        tickets, "month", month, to_finite_doubles(NUMERIC_COLUMNS)
    )
    return distances_from_history(monthly_counts_df, "month")


def drift_requests(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write a drift report comparing valid requests with the tickets used for training. Drift only logs a warning."""
    tickets = read_table(spark, data_dir, "tickets")
    valid_df = requests.valid_requests(judged_log(spark, data_dir))
    current_df = materialize(
        valid_df.select("request_id", *NUMERIC_COLUMNS, *MODEL_CATEGORIES).distinct()
    )
    numeric_df = drift.compute_numeric_distances(
        drift.count_between_tables(
            tickets, current_df, to_finite_doubles(NUMERIC_COLUMNS)
        )
    )
    categorical_df = drift.compute_categorical_distances(
        drift.count_between_tables(
            tickets, current_df, cast_to_strings(MODEL_CATEGORIES)
        )
    )
    distances_df = numeric_df.unionByName(categorical_df.drop("new_values"))
    report_df, has_drift = drift.evaluate_dataset_drift(
        drift.fill_missing_columns(distances_df, NUMERIC_COLUMNS + MODEL_CATEGORIES)
    )
    if has_drift:
        log.warning("The requests have drifted away from the tickets.")
    return overwrite_and_read(
        report_df.coalesce(1), open_workspace(spark, workspace) / "request_drift"
    )


def approx_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quickly estimate drift in hours and CSAT across an approximate 80/20 time split."""
    return drift.estimate_distances(
        read_table(spark, data_dir, "tickets"), KS_TEST_COLUMNS
    )
