"""DuckDB SQL reference queries for the feature jobs."""

from deskwatch.functions.features import FEATURES
from deskwatch.plans.shared_sql import (
    LABELLED_CTES,
    PREPROCESSED_CTES,
    WHITESPACE_CHARS,
    TICKET_TEXT,
    USABLE_VECTORS_CTES,
    features_cte,
    union_all,
)

_FEATURES_CTES = f"{LABELLED_CTES}, {features_cte('dated')}"
_ENCODED_COLUMNS = (
    "customer_segment",
    "product_area",
    "issue_type",
    "sla_plan",
    "created_month",
)

TICKET_FEATURES = f"""
WITH {_FEATURES_CTES}
SELECT ticket_id, {", ".join(FEATURES)}, created::DATE AS created_date, monthname(created) AS month_name
FROM featured"""

TICKET_TEXTS = f"""
SELECT ticket_id, combined_text, len(words)::INT AS word_count, array_to_string(words[:128], ' ') AS short_text,
    len(words) > 128 AS truncated
FROM (
    SELECT ticket_id, {TICKET_TEXT} AS combined_text, regexp_extract_all(combined_text, '[^{WHITESPACE_CHARS}]+') AS words
    FROM tickets)"""

CATEGORY_CODES = f"WITH {_FEATURES_CTES} " + union_all(
    f"""SELECT '{name}' AS feature, {name}::VARCHAR AS value, (row_number() OVER (ORDER BY {name}) - 1)::INT AS code,
        count(*) AS row_count
    FROM featured WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in _ENCODED_COLUMNS
)


def _encoded_feature_sql(name: str) -> str:
    encoded_sql = f"CASE WHEN {name} IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1 END"
    return encoded_sql if name in _ENCODED_COLUMNS else name


SCALER_STATISTICS = f"WITH {_FEATURES_CTES} " + union_all(
    f"""SELECT '{name}' AS feature, count(*) AS row_count, avg(x) AS mean, stddev_pop(x) AS std,
        CASE WHEN min(x) = max(x) THEN 1 ELSE std END AS scale
    FROM (SELECT ({_encoded_feature_sql(name)})::DOUBLE AS x FROM featured)"""
    for name in FEATURES
    if name not in ("priority", "reopened")
)

FUSE_FEATURES = f"""
WITH {_FEATURES_CTES}, {PREPROCESSED_CTES}, {USABLE_VECTORS_CTES}
SELECT ticket_id, tabular || embedding::DOUBLE[] AS fused, escalated
FROM featured JOIN preprocessed USING (row_no) JOIN usable USING (ticket_id) WHERE age = 1"""
