"""DuckDB SQL reference queries for the drift jobs."""

from collections.abc import Iterable

from deskwatch.plans.shared_sql import (
    JENSEN_SHANNON,
    LABELLED_CTES,
    REQUESTS_CTES,
    distances_cte,
    finite,
    column_names_sql,
    unpivot_numeric_sql,
    drift_counts_cte,
    unpivot_text_sql,
)
from deskwatch.schema import CATEGORY_COLUMNS, HOURS_COLUMN, NUMERIC_COLUMNS

_MODEL_CATEGORIES = (
    "customer_segment",
    "product_area",
    "issue_type",
    "priority",
    "sla_plan",
)


def _ordered_ctes(tiebreakers: Iterable[str]) -> str:
    order_by = ", ".join(
        f"{key} NULLS FIRST" for key in ("created", "ticket_id", *tiebreakers)
    )
    return f"""{LABELLED_CTES},
ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {order_by}) AS position, position <= count(*) OVER () * 4 // 5 AS is_reference
    FROM labelled)"""


def _numeric_drift_sql(source: str) -> str:
    return f"WITH sided AS ({unpivot_numeric_sql(source, keep='is_reference,')}), {distances_cte('column_name')} FROM distances"


def _categorical_drift_sql(source: str, columns: Iterable[str]) -> str:
    return f"""
WITH sided AS ({unpivot_text_sql(source, columns, "is_reference,")}), {drift_counts_cte("column_name")}
SELECT column_name, reference_rows, current_rows, {JENSEN_SHANNON} AS statistic, count(*) FILTER (r = 0) AS new_values
FROM counts GROUP BY column_name, reference_rows, current_rows"""


_ROW_COUNT_COLUMNS = "column_name, coalesce(reference_rows, 0) AS reference_rows, coalesce(current_rows, 0) AS current_rows"
_DRIFT_COLUMNS = "statistic, coalesce(statistic >= 0.1, false) AS drifted"
_REPORT_COLUMNS = f"""{_ROW_COUNT_COLUMNS}, coalesce(method, 'jensenshannon') AS method, {_DRIFT_COLUMNS},
    2 * count(*) FILTER (statistic >= 0.1) OVER () >= count(*) OVER () AS dataset_drift"""

DRIFT_SPLIT = f"""
WITH {_ordered_ctes(map(finite, NUMERIC_COLUMNS))}
SELECT position, ticket_id, CASE WHEN is_reference THEN 'reference' ELSE 'current' END AS side FROM ordered"""

DRIFT_REPORT = f"""
WITH {_ordered_ctes(map(finite, NUMERIC_COLUMNS))}
SELECT {_REPORT_COLUMNS} FROM {column_names_sql(NUMERIC_COLUMNS)} LEFT JOIN ({_numeric_drift_sql("ordered")}) USING (column_name)"""

DRIFT_CATEGORIES = f"""
WITH {_ordered_ctes(CATEGORY_COLUMNS)}
SELECT {_ROW_COUNT_COLUMNS}, {_DRIFT_COLUMNS}, coalesce(new_values, 0) AS new_values
FROM {column_names_sql(CATEGORY_COLUMNS)} LEFT JOIN ({_categorical_drift_sql("ordered", CATEGORY_COLUMNS)}) USING (column_name)"""

DRIFT_KS_TEST = f"""
WITH {LABELLED_CTES},
daily AS ({unpivot_numeric_sql("dated", (HOURS_COLUMN, "csat_score"), "created::DATE AS day,")}),
sided AS (SELECT *, false AS is_reference FROM daily UNION ALL SELECT day + 7, column_name, value, true FROM daily),
{drift_counts_cte("day, column_name")},
tested AS (
    SELECT day, column_name, reference_rows, current_rows, max(gap) AS statistic,
        statistic * sqrt(reference_rows * current_rows / (reference_rows + current_rows)) AS x
    FROM counts WHERE reference_rows > 0 AND current_rows > 0 GROUP BY day, column_name, reference_rows, current_rows)
SELECT * EXCLUDE (x),
    CASE WHEN x < 0.1 THEN 1
        ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 101)]) END AS p_value,
    p_value < 0.05 AS drifted
FROM tested"""

DRIFT_BY_MONTH = f"""
WITH {LABELLED_CTES},
monthly AS ({unpivot_numeric_sql("dated", keep="date_trunc('month', created)::DATE AS own_month,")}),
sided AS (
    SELECT month, column_name, value, own_month < month AS is_reference
    FROM monthly JOIN (SELECT DISTINCT own_month AS month FROM monthly) ON own_month <= month),
{distances_cte("month, column_name")}
SELECT * FROM distances WHERE reference_rows > 0 AND current_rows > 0"""

DRIFT_REQUESTS = f"""
WITH {REQUESTS_CTES},
together AS (SELECT *, true AS is_reference FROM tickets UNION ALL BY NAME SELECT *, false AS is_reference FROM valid)
SELECT {_REPORT_COLUMNS}
FROM {column_names_sql(NUMERIC_COLUMNS + _MODEL_CATEGORIES)}
LEFT JOIN (({_numeric_drift_sql("together")}) UNION ALL BY NAME ({_categorical_drift_sql("together", _MODEL_CATEGORIES)}))
    USING (column_name)"""
