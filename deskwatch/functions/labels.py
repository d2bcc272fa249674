"""Label definitions. Escalations aren't recorded, so unsolved tickets with dissatisfied customers are the proxy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.schema import LABEL_COLUMNS

# Values used by the label rules and outcome flags.
NEGATIVE_SENTIMENTS = ("negative", "very_negative")
POSITIVE_SENTIMENTS = ("positive", "very_positive")
UNSOLVED_STATUSES = ("closed_no_action", "open", "on_hold")
WAITING_STATUSES = ("open", "on_hold")
LOW_SATISFACTION = 2

# Source columns for each trainable label rule.
RULE_COLUMNS = {"all": LABEL_COLUMNS, "any": LABEL_COLUMNS, "reopened": ("reopened",)}


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def _label_conditions() -> tuple[Column, Column, Column]:
    return (
        F.col("customer_sentiment").isin(*NEGATIVE_SENTIMENTS),
        F.col("csat_score") <= LOW_SATISFACTION,
        F.col("status").isin(*UNSOLVED_STATUSES),
    )


def escalated() -> Column:
    """Return 1 if sentiment is negative, the CSAT score is low and the ticket is unsolved; otherwise 0."""
    is_negative, is_low_csat, is_unsolved = _label_conditions()
    return to_indicator(is_negative & is_low_csat & is_unsolved)


def label_rules() -> dict[str, Column]:
    """Return the candidate label definitions as 0/1 columns. ``all`` is the active definition."""
    is_negative, is_low_csat, is_unsolved = _label_conditions()
    return {
        "sentiment": to_indicator(is_negative),
        "csat": to_indicator(is_low_csat),
        "status": to_indicator(is_unsolved),
        "all": escalated(),
        "any": to_indicator(is_negative | is_low_csat | is_unsolved),
        "reopened": to_indicator(F.col("reopened") == 1),
    }


def outcome_flags() -> dict[str, Column]:
    """Return 0/1 indicator columns for sentiment and status."""
    sentiment = F.col("customer_sentiment")
    status = F.col("status")
    return {
        "is_positive_sentiment": to_indicator(sentiment.isin(*POSITIVE_SENTIMENTS)),
        "is_negative_sentiment": to_indicator(sentiment.isin(*NEGATIVE_SENTIMENTS)),
        "is_closed_no_action": to_indicator(status == "closed_no_action"),
        "is_resolved": to_indicator(status == "resolved"),
        "is_open_or_hold": to_indicator(status.isin(*WAITING_STATUSES)),
    }
