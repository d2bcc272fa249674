"""DuckDB SQL reference queries for the profiling jobs."""

from deskwatch.plans.shared_sql import (
    CONCATENATED_TEXT,
    WHITESPACE_CHARS,
    column_names_sql,
    unpivot_numeric_sql,
    unpivot_text_sql,
    union_all,
)
from deskwatch.schema import HOURS_COLUMN, NUMERIC_COLUMNS, TEXT_COLUMNS, TICKET_COLUMNS

_NUMERIC_VALUES_CTE = f"numbers AS ({unpivot_numeric_sql('tickets')})"
_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"

_COLUMN_PROFILES_SQL = union_all(
    f"""SELECT '{name}' AS column_name, {position} AS position,
        '{"numeric" if name in NUMERIC_COLUMNS else "text"}' AS kind,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        100 * null_count / nullif(row_count, 0) AS null_percent,
        count({name}) = 0 AS all_null, count(DISTINCT {name}) AS distinct_count
    FROM cleaned""" for position, name in enumerate(TICKET_COLUMNS, 1)
)

PROFILE_TICKETS = f"""
WITH cleaned AS (SELECT * REPLACE (CASE WHEN NOT isnan({HOURS_COLUMN}) THEN {HOURS_COLUMN} END AS {HOURS_COLUMN}) FROM tickets),
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count FROM ({unpivot_text_sql("tickets", TEXT_COLUMNS)})
    GROUP BY column_name, value QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, value) = 1)
SELECT * FROM ({_COLUMN_PROFILES_SQL}) LEFT JOIN commonest USING (column_name)"""

VALUE_SHARES = f"""
SELECT column_name, value, count(*) AS row_count, 100 * row_count / sum(row_count) OVER whole AS percent,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value))::INT AS rank
FROM ({unpivot_text_sql("tickets", (name for name in TICKET_COLUMNS if name != HOURS_COLUMN))})
GROUP BY column_name, value WINDOW whole AS (PARTITION BY column_name) QUALIFY count(*) OVER whole < 200"""

NUMERIC_SUMMARY = f"""
WITH {_NUMERIC_VALUES_CTE}
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    {_QUARTILES}, max(value) AS maximum,
    CASE WHEN value_count < 3 THEN NULL WHEN minimum = maximum THEN 0 ELSE skewness(value) END AS skewness
FROM {column_names_sql(NUMERIC_COLUMNS)} LEFT JOIN numbers USING (column_name) GROUP BY column_name"""

HISTOGRAMS = f"""
WITH {_NUMERIC_VALUES_CTE},
ranges AS (
    SELECT column_name, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS pad,
        min(value) - pad AS lo, max(value) + pad AS hi
    FROM numbers GROUP BY column_name),
binned AS (
    SELECT column_name, least(floor((value - lo) * 40 / (hi - lo)), 39)::INT AS bin, count(*) AS size
    FROM numbers JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, bin, lo + bin * (hi - lo) / 40 AS lower_edge, lo + (bin + 1) * (hi - lo) / 40 AS upper_edge,
    coalesce(size, 0) AS row_count
FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges) LEFT JOIN binned USING (column_name, bin)"""

BOX_PLOTS = f"""
WITH {_NUMERIC_VALUES_CTE},
boxes AS (
    SELECT column_name, {_QUARTILES}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM numbers GROUP BY column_name)
SELECT column_name, q1, median, q3, least(min(value) FILTER (value >= low), q1) AS lower_whisker,
    greatest(max(value) FILTER (value <= high), q3) AS upper_whisker,
    count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
FROM numbers JOIN boxes USING (column_name) GROUP BY column_name, q1, median, q3"""

WORD_COUNT_SUMMARY = f"""
SELECT count(*) AS row_count, count(*) FILTER (value = 0) AS empty_texts, count(*) FILTER (value > 128) AS long_texts,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum, {_QUARTILES}, max(value) AS maximum
FROM (SELECT len(regexp_extract_all({CONCATENATED_TEXT}, '[^{WHITESPACE_CHARS}]+'))::INT AS value FROM tickets)"""
