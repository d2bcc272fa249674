"""Jobs that label tickets and report the factors associated with escalation."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.functions.features import FEATURES
from deskwatch.functions.labels import escalated, outcome_flags
from deskwatch.functions.parsing import to_finite_doubles
from deskwatch.operators import outcomes, profiling
from deskwatch.plans.features import load_fused_tickets
from deskwatch.schema import NUMERIC_COLUMNS, STORED_VECTOR_WIDTH
from deskwatch.sources.inputs import read_with_parallelism, read_table
from deskwatch.sources.workspace import open_workspace

__all__ = [
    "label_tickets",
    "escalation_by_group",
    "escalation_by_customer",
    "label_balance",
    "label_rule_comparison",
    "correlation_matrix",
    "top_correlations",
]

GROUPING_COLUMNS = (
    "customer_sentiment",
    "csat_score",
    "status",
    "priority",
    "platform",
    "region",
)
TOP_CORRELATIONS = 20


def label_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket row's escalation label, with its sentiment and status flags."""
    label_columns = {"escalated": escalated(), **outcome_flags()}
    return (
        read_table(spark, data_dir, "tickets")
        .withColumns(label_columns)
        .select("ticket_id", *label_columns)
    )


def escalation_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the escalation rate by sentiment, CSAT score, status, priority, platform and region."""
    return outcomes.rates_by_value(
        read_table(spark, data_dir, "tickets"), GROUPING_COLUMNS
    )


def escalation_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket counts, escalations and median resolution time per customer."""
    return outcomes.rates_by_customer(read_table(spark, data_dir, "tickets"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and the class weights that correct for imbalance."""
    return outcomes.class_balance(read_table(spark, data_dir, "tickets"))


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six candidate label definitions by positive rate and overlap with the current label."""
    return outcomes.compare_label_rules(read_table(spark, data_dir, "tickets"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric columns, the label and the outcome flags."""
    variables = {
        **to_finite_doubles(NUMERIC_COLUMNS),
        "escalated": escalated(),
        **outcome_flags(),
    }
    return profiling.pairwise_correlations(
        read_with_parallelism(spark, data_dir, "tickets"), variables
    )


def top_correlations(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the 20 features and embedding dimensions most correlated with the label.

    A strong correlation may indicate predictive signal or target leakage.
    """
    fused_df = load_fused_tickets(open_workspace(spark, workspace), data_dir).where(
        "has_vector"
    )
    feature_names = [*FEATURES, *(f"vec_{i}" for i in range(STORED_VECTOR_WIDTH))]
    return profiling.strongest_correlations(
        fused_df, "fused", feature_names, "escalated", TOP_CORRELATIONS
    )
