"""DuckDB SQL reference queries for the outcome jobs."""

from deskwatch.functions.features import FEATURES
from deskwatch.plans.features_sql import FUSE_FEATURES
from deskwatch.plans.shared_sql import (
    IS_DISSATISFIED,
    ESCALATED,
    LABELLED_CTES,
    IS_NEGATIVE,
    IS_UNRESOLVED,
    finite,
    unpivot_text_sql,
    union_all,
)
from deskwatch.schema import HOURS_COLUMN, NUMERIC_COLUMNS

_FLAGS = {
    "is_positive_sentiment": "customer_sentiment IN ('positive', 'very_positive')",
    "is_negative_sentiment": IS_NEGATIVE,
    "is_closed_no_action": "status = 'closed_no_action'",
    "is_resolved": "status = 'resolved'",
    "is_open_or_hold": "status IN ('open', 'on_hold')",
}
_LABEL_EXPRESSIONS = f"{ESCALATED} AS escalated, " + ", ".join(
    f"coalesce({predicate}, false)::INT AS {name}" for name, predicate in _FLAGS.items()
)
_LABEL_RULES = {
    "sentiment": IS_NEGATIVE,
    "csat": IS_DISSATISFIED,
    "status": IS_UNRESOLVED,
    "all": "escalated = 1",
    "any": f"{IS_NEGATIVE} OR {IS_DISSATISFIED} OR {IS_UNRESOLVED}",
    "reopened": "reopened = 1",
}
_CORRELATION_COLUMNS = (*NUMERIC_COLUMNS, "escalated", *_FLAGS)
_GROUPING_COLUMNS = (
    "customer_sentiment",
    "csat_score",
    "status",
    "priority",
    "platform",
    "region",
)

LABEL_TICKETS = f"SELECT ticket_id, {_LABEL_EXPRESSIONS} FROM tickets"

ESCALATION_BY_GROUP = f"""
WITH {LABELLED_CTES}
SELECT column_name, value, count(*) AS row_count, sum(escalated)::BIGINT AS escalated_count,
    escalated_count / row_count AS rate,
    (row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, value))::INT AS rank
FROM ({unpivot_text_sql("labelled", _GROUPING_COLUMNS, "escalated,")}) GROUP BY column_name, value"""

ESCALATION_BY_CUSTOMER = f"""
SELECT customer_id, count(*) AS row_count, sum({ESCALATED})::BIGINT AS escalated_count,
    count(DISTINCT ticket_id) AS ticket_count, escalated_count / row_count AS rate,
    median({finite(HOURS_COLUMN)}) AS median_hours
FROM tickets WHERE customer_id IS NOT NULL GROUP BY customer_id"""

LABEL_BALANCE = f"WITH {LABELLED_CTES} " + union_all(
    f"""SELECT {label} AS escalated, count(*) FILTER (labelled.escalated = {label}) AS row_count,
        100 * row_count / nullif(count(*), 0) AS percent, count(*) / nullif(2 * row_count, 0) AS balanced_weight,
        {weight} AS boost_weight
    FROM labelled"""
    for label, weight in enumerate(
        ("1::DOUBLE", "(count(*) - row_count) / nullif(row_count, 0)")
    )
)

LABEL_RULE_COMPARISON = f"WITH {LABELLED_CTES} " + union_all(
    f"""SELECT '{name}' AS rule, count(*) FILTER ({predicate}) AS positives,
        100 * positives / nullif(count(*), 0) AS percent,
        count(*) FILTER (({predicate}) AND escalated = 1) AS overlap, overlap / nullif(positives, 0) AS precision
    FROM labelled""" for name, predicate in _LABEL_RULES.items()
)

CORRELATION_MATRIX = f"""
WITH variables AS MATERIALIZED (
    SELECT {", ".join(f"{finite(name)} AS {name}" for name in NUMERIC_COLUMNS)}, {_LABEL_EXPRESSIONS} FROM tickets)
""" + union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM variables WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _CORRELATION_COLUMNS
    for b in _CORRELATION_COLUMNS
)

TOP_CORRELATIONS = f"""
WITH cells AS (SELECT escalated, generate_subscripts(fused, 1) AS place, unnest(fused) AS x FROM ({FUSE_FEATURES})),
correlated AS (
    SELECT place, corr(x, escalated) AS correlation FROM cells GROUP BY place
    HAVING min(x) < max(x) AND min(escalated) < max(escalated))
SELECT coalesce({list(FEATURES)}[place], 'vec_' || (place - 13)) AS feature,
    (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, place))::INT AS rank, correlation
FROM correlated QUALIFY rank <= 20"""
