"""DuckDB SQL equivalents of the scoring jobs."""

from deskwatch.plans.shared_sql import LABELLED_CTES, risk_level_sql, scoring_ctes

_SCORED_CTES = f"{LABELLED_CTES}, {scoring_ctes('dated')}"

_RANKED_CTES = f"""{_SCORED_CTES},
daily AS (
    SELECT created::DATE AS day, ticket_id, max(score) AS score, max(escalated) AS label FROM scored GROUP BY ALL),
ranked AS (
    SELECT *, round(score, 4) AS risk_score, count(*) OVER (PARTITION BY day) AS day_tickets,
        (row_number() OVER (PARTITION BY day ORDER BY risk_score DESC, ticket_id))::INT AS rank
    FROM daily)"""

SCORE_TICKETS = f"""
WITH {_SCORED_CTES}
SELECT ticket_id, margin, round(score, 4) AS risk_score, {risk_level_sql("score")} AS risk_level, score > 0.5 AS escalated,
    run_name, model_name AS model_used
FROM scored"""

STAGED_LOG_LOSS = f"""
WITH {_SCORED_CTES},
staged AS (
    SELECT row_no, round_no,
        1 / (1 + exp(-base_margin - sum(sum(leaf_value)) OVER (PARTITION BY row_no ORDER BY round_no))) AS score
    FROM leaves JOIN runs USING (age) GROUP BY row_no, round_no, base_margin)
SELECT round_no, count(*) AS row_count,
    avg(-ln(greatest(CASE WHEN escalated = 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss,
    count(*) FILTER (score > 0.5) AS flagged, count(*) FILTER (score > 0.5 AND escalated = 1) AS caught
FROM staged JOIN featured USING (row_no) GROUP BY round_no"""

COMPARE_RUNS = f"""
WITH {LABELLED_CTES}, {scoring_ctes("dated", ages="true")}
SELECT earlier.run_name AS old_run, {risk_level_sql("earlier.score")} AS old_level, {risk_level_sql("newest.score")} AS new_level,
    count(*) AS row_count, avg(newest.score - earlier.score) AS mean_change
FROM scored earlier JOIN scored newest USING (row_no) WHERE earlier.age > 1 AND newest.age = 1 GROUP BY ALL"""

MONTHLY_MODEL_QUALITY = f"""
WITH {_SCORED_CTES}
SELECT date_trunc('month', created)::DATE AS month, count(*) AS row_count, count(*) FILTER (escalated = 1) AS positives,
    count(*) FILTER (score > 0.5) AS flagged, count(*) FILTER (score > 0.5 AND escalated = 1) AS caught,
    caught / nullif(positives, 0) AS recall, caught / nullif(flagged, 0) AS precision, avg(score) AS mean_score,
    coalesce(recall < 0.8, false) AS below_target
FROM scored GROUP BY month"""

RISK_WORKLIST = f"""
WITH {_RANKED_CTES}
SELECT day, rank, ticket_id, risk_score, {risk_level_sql("score")} AS risk_level, day_tickets FROM ranked WHERE rank <= 100"""

WORKLIST_CAPTURE = f"""
WITH {_RANKED_CTES}
SELECT day, day_tickets, sum(label)::BIGINT AS day_escalations, count(*) FILTER (rank <= 100) AS reviewed,
    count(*) FILTER (rank <= 100 AND label = 1) AS caught, reviewed / day_tickets AS review_share,
    caught / nullif(day_escalations, 0) AS capture
FROM ranked GROUP BY day, day_tickets"""
