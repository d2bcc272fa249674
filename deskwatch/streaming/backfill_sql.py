"""DuckDB SQL queries for each stream's expected output after a full backfill."""

from deskwatch.plans.shared_sql import (
    LABELLED_CTES,
    PREPROCESSED_CTES,
    REQUESTS_CTES,
    UPLOADS_CTES,
    distances_cte,
    features_cte,
    risk_level_sql,
    unpivot_numeric_sql,
    scoring_ctes,
)

SCORE_REQUEST_STREAM = f"""
WITH {REQUESTS_CTES}, {scoring_ctes("valid")}
SELECT request_id, true AS accepted, round(score, 4) AS risk_score, {risk_level_sql("score")} AS risk_level,
    score > 0.5 AS escalated, model_name AS model_used
FROM scored
UNION ALL BY NAME
SELECT DISTINCT request_id, false AS accepted FROM faults"""

LATEST_RISK_STREAM = f"""
WITH {REQUESTS_CTES}, {scoring_ctes("valid")}
SELECT ticket_id, request_id, round(score, 4) AS risk_score, {risk_level_sql("score")} AS risk_level,
    count(*) OVER (PARTITION BY ticket_id) AS request_count
FROM scored WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, request_id DESC) = 1"""

REQUEST_HEALTH_STREAM = f"""
WITH {REQUESTS_CTES}, {features_cte("valid")}, {PREPROCESSED_CTES},
strange AS (
    SELECT request_id FROM coded JOIN featured USING (row_no) WHERE age = 1 AND is_unseen AND name <> 'created_month')
SELECT received_at::DATE AS day, hour(received_at)::INT AS hour, count(*) AS deliveries,
    count(DISTINCT request_id) AS requests, count(DISTINCT request_id) FILTER (is_rejected) AS rejected,
    count(DISTINCT request_id) FILTER (is_strange) AS unseen, rejected / requests AS reject_share
FROM (
    SELECT *, request_id IN (SELECT request_id FROM faults) AS is_rejected, request_id IN (FROM strange) AS is_strange
    FROM api_requests)
GROUP BY day, hour"""

REQUEST_DRIFT_STREAM = f"""
WITH {REQUESTS_CTES},
arrived AS ({unpivot_numeric_sql("valid", keep="received_at::DATE AS day,")}),
sided AS (
    SELECT *, false AS is_reference FROM arrived
    UNION ALL
    SELECT day, column_name, value, true
    FROM ({unpivot_numeric_sql("tickets")}) JOIN (SELECT DISTINCT day, column_name FROM arrived) USING (column_name)),
{distances_cte("day, column_name")}
SELECT * EXCLUDE (reference_rows) FROM distances WHERE reference_rows > 0"""

ESCALATION_RATE_STREAM = f"""
WITH {LABELLED_CTES}
SELECT created::DATE AS day, coalesce(product_area, 'Unknown') AS product_area, count(*) AS row_count,
    sum(escalated)::BIGINT AS escalated_count, avg(escalated) AS rate
FROM dated GROUP BY ALL"""

UPLOAD_FILE_STREAM = f"""
WITH {UPLOADS_CTES}
SELECT file_name, headers.complete, count(good.ticket_id) AS loaded, count(record_no) - loaded AS quarantined,
    count(DISTINCT good.ticket_id) AS ticket_count
FROM headers LEFT JOIN records USING (file_name) LEFT JOIN good USING (file_name, record_no)
GROUP BY file_name, headers.complete"""
