"""Ticket escalation rates: overall, by group, by customer and under alternative label definitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.labels import escalated, label_rules
from deskwatch.functions.parsing import finite_or_null
from deskwatch.operators.distributions import exact_quantile
from deskwatch.operators.frames import (
    cast_to_strings,
    unpivot_columns,
    unpivot_non_null,
)
from deskwatch.operators.ordering import with_running_totals, with_rank
from deskwatch.schema import HOURS_COLUMN


def _escalation_rate() -> Column:
    return F.col("escalated_count") / F.col("row_count")


def escalation_rates(
    labelled_df: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Compute the row count, escalated count and escalation rate per group. Also works on streams."""
    counts = labelled_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), F.sum("escalated").alias("escalated_count")
    )
    return counts.withColumn("rate", _escalation_rate())


def rates_by_value(tickets: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute the escalation rate for each non-null value of the given columns, ranked within each column."""
    unpivoted_df = unpivot_non_null(
        tickets.withColumn("escalated", escalated()),
        cast_to_strings(column_names),
        keep=["escalated"],
    )
    rates = escalation_rates(unpivoted_df, ["column_name", "value"])
    return with_rank(rates, ["column_name"], [F.desc("rate"), "value"])


def rates_by_customer(tickets: DataFrame) -> DataFrame:
    """Compute each customer's row, escalation and distinct ticket counts, rate and exact median resolution time.

    To avoid skew from large customers, the work is partitioned by ticket for the counts and by hours for the median.
    """
    customer_tickets = tickets.where(F.col("customer_id").isNotNull())
    counts = customer_tickets.groupBy("customer_id").agg(
        F.count("*").alias("row_count"),
        F.sum(escalated()).alias("escalated_count"),
        F.count_distinct("ticket_id").alias("ticket_count"),
    )
    hours_df = customer_tickets.select(
        "customer_id", finite_or_null(F.col(HOURS_COLUMN)).alias("value")
    ).dropna()
    value_counts = hours_df.groupBy("customer_id", "value").agg(
        F.count("*").alias("copies")
    )
    medians = (
        with_running_totals(value_counts, ["customer_id"], ["value"], ["copies"])
        .groupBy("customer_id")
        .agg(exact_quantile(0.5).alias("median_hours"))
    )
    return counts.withColumn("rate", _escalation_rate()).join(
        medians, "customer_id", "left"
    )


def class_balance(tickets: DataFrame) -> DataFrame:
    """Compute each class's row count and percentage, plus the two standard weights for correcting class imbalance."""
    totals = tickets.agg(
        F.count("*").alias("rows"), F.count_if(escalated() == 0).alias("negatives")
    )
    total_rows = F.col("rows")
    negatives = F.col("negatives")
    class_count = F.col("row_count")
    classes = F.posexplode(F.array(negatives, total_rows - negatives)).alias(
        "escalated", "row_count"
    )
    return totals.select("*", classes).select(
        "escalated",
        class_count,
        F.try_divide(100 * class_count, total_rows).alias("percent"),
        F.try_divide(total_rows, 2 * class_count).alias("balanced_weight"),
        F.when(F.col("escalated") == 0, 1.0)
        .otherwise(F.try_divide(negatives, class_count))
        .alias("boost_weight"),
    )


def compare_label_rules(tickets: DataFrame) -> DataFrame:
    """Count the positives under each candidate label rule, and their overlap with the current label."""
    rules = label_rules()
    totals = tickets.agg(
        F.count("*").alias("rows"),
        *(
            F.array(F.count_if(rule == 1), F.count_if(rule * rules["all"] == 1)).alias(
                name
            )
            for name, rule in rules.items()
        ),
    )
    positives = F.col("value")[0]
    overlap = F.col("value")[1]
    return unpivot_columns(
        totals, {name: F.col(name) for name in rules}, keep=["rows"]
    ).select(
        F.col("column_name").alias("rule"),
        positives.alias("positives"),
        F.try_divide(100 * positives, "rows").alias("percent"),
        overlap.alias("overlap"),
        F.try_divide(overlap, positives).alias("precision"),
    )
