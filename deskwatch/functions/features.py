"""The twelve tabular features, shared by training and scoring to prevent training-serving skew."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.functions.labels import to_indicator
from deskwatch.functions.parsing import finite_or_null
from deskwatch.schema import HOURS_COLUMN

# Tabular features, in the order that saved models expect.
FEATURES = (
    "customer_segment",
    "product_area",
    "issue_type",
    "priority",
    "sla_plan",
    HOURS_COLUMN,
    "reopened",
    "has_attachment",
    "is_unresolved",
    "created_year",
    "created_month",
    "weekday_num",
)
TEXT_FEATURES = ("customer_segment", "product_area", "issue_type", "sla_plan")
CATEGORICAL_FEATURES = (*TEXT_FEATURES, "created_month")
SCALED_FEATURES = tuple(
    name for name in FEATURES if name not in ("priority", "reopened")
)

# Ordinal encoding of priority, and fill values for unknown priorities and missing hours.
PRIORITY_LEVELS = {"low": 1, "medium": 2, "high": 3, "urgent": 4}
DEFAULT_PRIORITY = 2
UNRESOLVED_HOURS = -1.0


def priority_level(priority: Column) -> Column:
    """Encode priority from 1 (low) to 4 (urgent). Unknown values default to medium."""
    priority_map = F.create_map(
        *(F.lit(item) for pair in PRIORITY_LEVELS.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(priority_map, priority), F.lit(DEFAULT_PRIORITY))


def derived_features(created_at: Column) -> dict[str, Column]:
    """Return the derived feature expressions, before encoding and scaling. Passthrough columns are excluded."""
    hours = finite_or_null(F.col(HOURS_COLUMN))
    return {
        "priority": priority_level(F.col("priority")),
        HOURS_COLUMN: F.coalesce(hours, F.lit(UNRESOLVED_HOURS)),
        "reopened": F.coalesce("reopened", F.lit(0)),
        "has_attachment": F.coalesce("has_attachment", F.lit(0)),
        "is_unresolved": to_indicator(hours.isNull()),
        "created_year": F.year(created_at),
        "created_month": F.month(created_at),
        "weekday_num": F.weekday(created_at),
    }
