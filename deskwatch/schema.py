"""Input table schemas, ticket column groups and accepted column values."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

HOURS_COLUMN = "resolution_time_hours"

TICKET_SCHEMA = StructType(
    [
        StructField("ticket_id", StringType()),
        StructField("created_at", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_segment", StringType()),
        StructField("channel", StringType()),
        StructField("product_area", StringType()),
        StructField("issue_type", StringType()),
        StructField("priority", StringType()),
        StructField("status", StringType()),
        StructField("sla_plan", StringType()),
        StructField("initial_message", StringType()),
        StructField("agent_first_reply", StringType()),
        StructField("resolution_summary", StringType()),
        StructField(HOURS_COLUMN, DoubleType()),
        StructField("reopened", LongType()),
        StructField("customer_sentiment", StringType()),
        StructField("csat_score", LongType()),
        StructField("has_attachment", LongType()),
        StructField("platform", StringType()),
        StructField("region", StringType()),
    ]
)

TICKET_COLUMNS = tuple(TICKET_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in TICKET_SCHEMA if field.dataType == StringType()
)
NUMERIC_COLUMNS = tuple(name for name in TICKET_COLUMNS if name not in TEXT_COLUMNS)
MESSAGE_COLUMNS = ("initial_message", "agent_first_reply", "resolution_summary")
CATEGORY_COLUMNS = tuple(
    name
    for name in TEXT_COLUMNS
    if name not in ("ticket_id", "created_at", "customer_id", *MESSAGE_COLUMNS)
)

# Columns that define the escalation label. Using them as features would cause label leakage.
LABEL_COLUMNS = ("status", "customer_sentiment", "csat_score")

# Values allowed by the ticket entry form.
ACCEPTED_VALUES = {
    "customer_segment": (
        "individual",
        "small_business",
        "enterprise",
        "education",
        "non_profit",
    ),
    "product_area": (
        "billing",
        "api_integration",
        "login_auth",
        "mobile_app",
        "analytics_dashboard",
        "data_export",
        "notifications",
    ),
    "issue_type": (
        "account_access",
        "billing_problem",
        "bug",
        "feature_request",
        "how_to",
        "other",
        "performance",
        "security_concern",
    ),
    "priority": ("low", "medium", "high", "urgent"),
    "status": ("open", "in_progress", "on_hold", "resolved", "closed_no_action"),
    "sla_plan": ("standard", "gold", "platinum"),
    "reopened": (0, 1),
    "customer_sentiment": (
        "very_negative",
        "negative",
        "neutral",
        "positive",
        "very_positive",
    ),
    "csat_score": (0, 1, 2, 3, 4, 5),
    "has_attachment": (0, 1),
    "platform": ("web", "android", "ios", "desktop"),
    "region": ("NA", "EU", "APAC", "MEA", "LATAM"),
}

# Dimension of the vendor-supplied text embeddings in the ticket_vectors table.
STORED_VECTOR_WIDTH = 32

TABLE_SCHEMAS = {
    "tickets": TICKET_SCHEMA,
    "upload_records": "file_name string, record_no bigint, csv_text string",
    "api_requests": "request_id bigint, received_at timestamp_ntz, ticket_id string, body string",
    "ticket_vectors": "ticket_id string, embedding array<float>",
    "model_scores": "ticket_id string, trial string, model string, score double",
    "token_vectors": "token string, embedding array<float>",
    "model_runs": (
        "run_name string, model_name string, base_margin double, "
        "features array<struct<name:string, classes:array<string>, mean:double, std:double>>"
    ),
    "model_trees": (
        "run_name string, round_no int, nodes array<struct<feature:string, threshold:double, "
        "left_child:int, right_child:int, leaf_value:double, cover:bigint>>"
    ),
}
