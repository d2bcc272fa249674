"""DuckDB SQL reference queries for the evaluation jobs."""

from deskwatch.plans.shared_sql import ESCALATED, risk_level_sql

_CASES_CTE = f"""
cases AS (
    SELECT trial, model, ticket_id, score, label, (score > 0.5)::INT AS prediction
    FROM model_scores
    JOIN (SELECT ticket_id, max({ESCALATED}) AS label FROM tickets GROUP BY ticket_id) USING (ticket_id)
    WHERE score BETWEEN 0 AND 1),
models AS (
    SELECT trial, model, count(*) AS n, sum(label)::BIGINT AS n1, n - n1 AS n0 FROM cases GROUP BY trial, model)"""


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of integers, rounded half up to 4 decimals without floating-point error."""
    return f"((20000 * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0)) / 10000"


_RANKED_CTES = f"""{_CASES_CTE},
midranks AS (
    SELECT *, 2 * rank() OVER (PARTITION BY trial, model ORDER BY score)
        + count(*) OVER (PARTITION BY trial, model, score) - 1 AS twice_rank
    FROM cases),
sums AS (
    SELECT trial, model, sum(label * prediction) AS tp, sum(prediction) AS flagged,
        count(*) FILTER (label = prediction) AS correct, sum(label * twice_rank) AS twice_ranks
    FROM midranks GROUP BY trial, model),
metrics AS (
    SELECT trial, model, n AS case_count, {_rounded_ratio_sql("correct", "n")} AS accuracy,
        coalesce({_rounded_ratio_sql("tp", "flagged")}, 0) AS precision, coalesce({_rounded_ratio_sql("tp", "n1")}, 0) AS recall,
        coalesce({_rounded_ratio_sql("2 * tp", "flagged + n1")}, 0) AS f1_score,
        {_rounded_ratio_sql("twice_ranks - n1 * (n1 + 1)", "2 * n1 * n0")} AS roc_auc
    FROM sums JOIN models USING (trial, model)),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY trial ORDER BY recall DESC, roc_auc DESC NULLS LAST, model))::INT AS rank
    FROM metrics)"""

_ROC_POINTS_CTES = f"""{_CASES_CTE},
points AS (
    SELECT DISTINCT trial, model, score AS threshold, (sum(label) OVER falling)::BIGINT AS caught,
        count(*) OVER falling AS flagged, n, n1, n0
    FROM cases JOIN models USING (trial, model) WINDOW falling AS (PARTITION BY trial, model ORDER BY score DESC))"""

CONFUSION_MATRIX = f"""
WITH {_CASES_CTE}
SELECT trial, model, label, prediction, count(score) AS case_count
FROM (SELECT trial, model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction FROM models)
LEFT JOIN cases USING (trial, model, label, prediction) GROUP BY ALL"""

MODEL_COMPARISON = f"WITH {_RANKED_CTES} SELECT * FROM ranked"

SELECT_BEST_MODEL = f"""
WITH {_RANKED_CTES}
SELECT trial, model, recall, roc_auc, recall >= 0.8 AS passed, (count(*) OVER (PARTITION BY trial))::INT AS model_count
FROM ranked QUALIFY rank = 1"""

CLASSIFICATION_REPORT = f"""
WITH {_CASES_CTE},
classes AS (
    SELECT trial, model, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class AND prediction = class) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class FROM cases) GROUP BY ALL),
measured AS (
    SELECT trial, model, ['Not Escalated', 'Escalated'][class + 1] AS entry,
        coalesce(hits / nullif(predicted, 0), 0) AS precision, coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(predicted + support, 0), 0) AS f1_score, support
    FROM classes)
SELECT * FROM measured
UNION ALL
SELECT trial, model, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
FROM measured GROUP BY trial, model
UNION ALL
SELECT trial, model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM measured GROUP BY trial, model"""

ROC_CURVE = f"""
WITH {_ROC_POINTS_CTES}
SELECT trial, model, threshold, caught AS true_positives, flagged - caught AS false_positives,
    caught / nullif(n1, 0) AS tpr, (flagged - caught) / nullif(n0, 0) AS fpr
FROM points"""

LOG_LOSS = f"""
WITH {_CASES_CTE}
SELECT trial, model, count(*) AS case_count,
    avg(-ln(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss,
    avg(score) AS mean_score, avg(label) AS positive_rate
FROM cases GROUP BY trial, model"""

THRESHOLD_FOR_RECALL = f"""
WITH {_ROC_POINTS_CTES}
SELECT trial, model, threshold, flagged, caught, caught / n1 AS recall, caught / flagged AS precision,
    flagged / n AS review_share
FROM points WHERE n1 > 0 AND 5 * caught >= 4 * n1
QUALIFY row_number() OVER (PARTITION BY trial, model ORDER BY threshold DESC) = 1"""

CAPTURE_BY_DECILE = f"""
WITH {_CASES_CTE},
queue AS (
    SELECT trial, model, score, count(*) OVER so_far AS reviewed, (sum(label) OVER so_far)::BIGINT AS caught
    FROM cases WINDOW so_far AS (PARTITION BY trial, model ORDER BY score DESC, ticket_id ROWS UNBOUNDED PRECEDING)),
deciles AS (
    SELECT *, ceil(decile * n / 10)::BIGINT AS reviewed
    FROM (SELECT *, unnest(range(1, 11))::INT AS decile FROM models))
SELECT trial, model, decile, reviewed, caught, caught / nullif(n1, 0) AS capture, caught / reviewed AS precision,
    score AS lowest_score
FROM deciles JOIN queue USING (trial, model, reviewed)"""

RISK_LEVEL_OUTCOMES = f"""
WITH {_CASES_CTE}
SELECT trial, model, risk_level, count(score) AS case_count, count(*) FILTER (label = 1) AS positives,
    case_count / n AS share, avg(label) AS escalation_rate, avg(score) AS mean_score
FROM (SELECT *, unnest(['Critical', 'High', 'Medium', 'Low']) AS risk_level FROM models)
LEFT JOIN (SELECT *, {risk_level_sql("score")} AS risk_level FROM cases) USING (trial, model, risk_level)
GROUP BY trial, model, risk_level, n"""
