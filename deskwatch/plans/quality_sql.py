"""DuckDB SQL reference queries for the data quality jobs."""

from deskwatch.plans.drift_sql import DRIFT_REPORT
from deskwatch.plans.shared_sql import (
    DECIMAL_PATTERN,
    UPLOADS_CTES,
    USABLE_VECTORS_CTES,
    INTEGER_PATTERN,
    column_names_sql,
    parse_timestamp_sql,
    union_all,
)
from deskwatch.schema import (
    ACCEPTED_VALUES,
    HOURS_COLUMN,
    NUMERIC_COLUMNS,
    TICKET_COLUMNS,
    TICKET_SCHEMA,
)

_CLEANED_CTE = f"cleaned AS (SELECT * REPLACE (CASE WHEN NOT isnan({HOURS_COLUMN}) THEN {HOURS_COLUMN} END AS {HOURS_COLUMN}) FROM tickets)"
_ACCEPTED_VALUE_CHECKS = {
    name: f"{name} IN {values}" for name, values in ACCEPTED_VALUES.items()
}
_ACCEPTED_VALUE_CHECKS[HOURS_COLUMN] = (
    f"isfinite({HOURS_COLUMN}) AND {HOURS_COLUMN} >= 0"
)
_TYPE_CHECKS = {
    name: f"regexp_full_match({name}, {DECIMAL_PATTERN if name == HOURS_COLUMN else INTEGER_PATTERN})"
    for name in NUMERIC_COLUMNS
}
_TYPE_CHECKS["created_at"] = f"{parse_timestamp_sql('created_at')} IS NOT NULL"

VALIDATE_TICKETS = f"""
WITH {_CLEANED_CTE}, report AS ({DRIFT_REPORT}),
verdict AS (SELECT list(column_name) FILTER (drifted) AS drifted, bool_or(dataset_drift) AS dataset_drift FROM report),
shape AS (
    SELECT count(*) AS row_count,
        [{", ".join(f"CASE WHEN count({name}) = 0 THEN '{name}' END" for name in TICKET_COLUMNS)}] AS empty
    FROM cleaned)
SELECT 'PASS' AS status,
    'All validations passed' || CASE WHEN dataset_drift THEN ' | WARNING: Data drift detected' ELSE '' END AS message,
    row_count, []::VARCHAR[] AS missing_columns, [c FOR c IN empty IF c IS NOT NULL] AS null_columns,
    [c FOR c IN {list(NUMERIC_COLUMNS)} IF list_contains(drifted, c)] AS drifted_columns, dataset_drift
FROM shape POSITIONAL JOIN verdict"""

CHECK_TICKET_COLUMNS = f"WITH {_CLEANED_CTE} " + union_all(
    f"""SELECT '{field.name}' AS column_name, '{"numeric" if field.name in NUMERIC_COLUMNS else "text"}' AS kind,
        column_name IN ('status', 'customer_sentiment', 'csat_score') AS defines_label,
        '{field.dataType.simpleString()}' AS declared_type,
        replace(lower(typeof(min({field.name}))), 'varchar', 'string') AS stored_type,
        count({field.name}) AS value_count,
        CASE WHEN value_count > 0 AND stored_type = declared_type THEN 'PASS' ELSE 'WARN' END AS status
    FROM cleaned"""
    for field in TICKET_SCHEMA
)

CHECK_ACCEPTED_VALUES = f"WITH {_CLEANED_CTE} " + union_all(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(*) FILTER ({predicate}) AS accepted_count,
        count({name}) - accepted_count AS violation_count,
        count(DISTINCT {name}) FILTER (NOT ({predicate})) AS distinct_violations, violation_count = 0 AS ok
    FROM cleaned""" for name, predicate in _ACCEPTED_VALUE_CHECKS.items()
)

DUPLICATE_ROWS = f"""
WITH {_CLEANED_CTE}, different AS (SELECT DISTINCT * FROM cleaned)
SELECT count(*) AS row_count, count(*) - (SELECT count(*) FROM different) AS duplicate_rows,
    count(DISTINCT ticket_id) AS ticket_ids,
    (SELECT count(*) FROM (SELECT 1 FROM tickets GROUP BY ticket_id HAVING count(*) > 1)) AS repeated_ids,
    (SELECT count(*) FROM (SELECT 1 FROM different GROUP BY ticket_id HAVING count(*) > 1)) AS conflicting_ids
FROM tickets"""

GATE_UPLOAD_FILES = f"""
WITH {UPLOADS_CTES},
counted AS (
    SELECT file_name, missing, count(record_no) AS data_records, count(*) FILTER (fits) AS fitting_records,
        [{", ".join(f"CASE WHEN count({name}) FILTER (fits) = 0 THEN '{name}' END" for name in TICKET_COLUMNS)}]
            AS empty
    FROM headers LEFT JOIN records USING (file_name) GROUP BY file_name, missing)
SELECT file_name, data_records, fitting_records, missing AS missing_columns,
    [c FOR c IN missing IF c IN {NUMERIC_COLUMNS}] AS missing_numeric,
    [c FOR c IN missing IF c IN ('status', 'customer_sentiment', 'csat_score')] AS missing_label,
    [c FOR c IN empty IF c IS NOT NULL AND fitting_records > 0 AND NOT list_contains(missing, c)] AS null_columns,
    CASE WHEN len(missing) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM counted"""

_TYPED_FIELDS = union_all(
    f"""SELECT '{name}' AS column_name, file_name, {name} AS value, {predicate} AS conforms
    FROM records WHERE complete AND fits"""
    for name, predicate in _TYPE_CHECKS.items()
)

CHECK_UPLOAD_TYPES = f"""
WITH {UPLOADS_CTES},
fields AS (SELECT *, value IS NOT NULL AND NOT conforms AS bad FROM ({_TYPED_FIELDS})),
worst AS (
    SELECT column_name, value AS top_bad_value FROM fields WHERE bad GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1)
SELECT column_name, count(file_name) - count(value) AS null_count, count(*) FILTER (conforms) AS conforming_count,
    count(*) FILTER (bad) AS bad_count, count(DISTINCT file_name) FILTER (bad) AS bad_files, top_bad_value
FROM {column_names_sql(_TYPE_CHECKS)} LEFT JOIN fields USING (column_name) LEFT JOIN worst USING (column_name)
GROUP BY column_name, top_bad_value"""

CHECK_VECTOR_ALIGNMENT = f"""
WITH {USABLE_VECTORS_CTES},
ids AS (
    SELECT ticket_id, count(*) FILTER (is_ticket) AS ticket_rows, count(*) FILTER (NOT is_ticket) AS vector_rows
    FROM (SELECT ticket_id, true AS is_ticket FROM tickets UNION ALL SELECT ticket_id, false FROM ticket_vectors)
    GROUP BY ticket_id)
SELECT ticket_id,
    CASE WHEN ticket_rows = 0 THEN 'no_ticket' WHEN vector_rows = 0 THEN 'no_vector'
        WHEN versions IS NULL THEN 'unsound' WHEN versions > 1 THEN 'conflict' END AS problem,
    ticket_rows, vector_rows
FROM ids LEFT JOIN (SELECT ticket_id, count(*) AS versions FROM sound GROUP BY ticket_id) USING (ticket_id)
WHERE problem IS NOT NULL"""
