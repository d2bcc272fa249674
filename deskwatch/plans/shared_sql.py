"""DuckDB SQL fragments shared by the queries of several jobs.

Business rules are reimplemented here rather than imported, so a bug in the library shows up as a result mismatch.
"""

from collections.abc import Iterable

from deskwatch.schema import HOURS_COLUMN, NUMERIC_COLUMNS, TICKET_COLUMNS

DECIMAL_PATTERN = r"'-?[0-9]{1,15}(\.[0-9]+)?'"
INTEGER_PATTERN = r"'-?[0-9]{1,15}(\.0+)?'"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

IS_NEGATIVE = "customer_sentiment IN ('negative', 'very_negative')"
IS_DISSATISFIED = "csat_score <= 2"
IS_UNRESOLVED = "status IN ('closed_no_action', 'open', 'on_hold')"
ESCALATED = (
    f"coalesce({IS_NEGATIVE} AND {IS_DISSATISFIED} AND {IS_UNRESOLVED}, false)::INT"
)

CONCATENATED_TEXT = (
    "coalesce(initial_message, '') || ' ' || coalesce(agent_first_reply, '') || ' ' "
    "|| coalesce(resolution_summary, 'unresolved')"
)
_TRIMMED_TEXT = f"regexp_replace({CONCATENATED_TEXT}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"
TICKET_TEXT = f"coalesce(nullif({_TRIMMED_TEXT}, ''), 'no text available')"


def finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}::DOUBLE) THEN {number}::DOUBLE END"


def parse_timestamp_sql(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    has_valid_format = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {has_valid_format} THEN TRY_CAST({text} AS TIMESTAMP) END"


def risk_level_sql(score: str) -> str:
    return (
        f"CASE WHEN {score} > 0.75 THEN 'Critical' WHEN {score} > 0.5 THEN 'High' "
        f"WHEN {score} > 0.2 THEN 'Medium' ELSE 'Low' END"
    )


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def unpivot_numeric_sql(
    source: str, columns: Iterable[str] = NUMERIC_COLUMNS, keep: str = ""
) -> str:
    """Build SQL that unpivots finite numeric values into ``(keep..., column_name, value)`` rows."""
    return union_all(
        f"SELECT {keep} '{name}' AS column_name, {name}::DOUBLE AS value FROM {source} WHERE isfinite({name}::DOUBLE)"
        for name in columns
    )


def unpivot_text_sql(source: str, columns: Iterable[str], keep: str = "") -> str:
    """Build SQL that unpivots non-null values, cast to text, into ``(keep..., column_name, value)`` rows."""
    return union_all(
        f"SELECT {keep} '{name}' AS column_name, {name}::VARCHAR AS value FROM {source} WHERE {name} IS NOT NULL"
        for name in columns
    )


def column_names_sql(columns: Iterable[str]) -> str:
    return f"(SELECT unnest({list(columns)}) AS column_name)"


LABELLED_CTES = f"""
labelled AS (SELECT *, {parse_timestamp_sql("created_at")} AS created, {ESCALATED} AS escalated FROM tickets),
dated AS (SELECT * FROM labelled WHERE created IS NOT NULL)"""


def features_cte(source: str) -> str:
    """Build the ``featured`` CTE: ``source`` plus row numbers, raw features and text. Requires a ``created`` column."""
    return f"""
featured AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
        * REPLACE (
            CASE priority WHEN 'low' THEN 1 WHEN 'high' THEN 3 WHEN 'urgent' THEN 4 ELSE 2 END AS priority,
            coalesce({finite(HOURS_COLUMN)}, -1) AS {HOURS_COLUMN},
            coalesce(reopened, 0) AS reopened,
            coalesce(has_attachment, 0) AS has_attachment),
        ({finite(HOURS_COLUMN)} IS NULL)::INT AS is_unresolved, year(created)::INT AS created_year,
        month(created)::INT AS created_month, (isodow(created) - 1)::INT AS weekday_num, {TICKET_TEXT} AS text
    FROM {source})"""


def embeddings_cte(source: str) -> str:
    """Build the ``embedded`` CTE: the mean token vector for each ``(row_no, text)`` row of ``source``."""
    means = ", ".join(f"coalesce(avg(embedding[{i}]::DOUBLE), 0)" for i in range(1, 17))
    return f"""
tokens AS (SELECT row_no, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+')[:128])) AS token FROM {source}),
embedded AS (
    SELECT row_no, count(token)::INT AS token_count, count(embedding)::INT AS known_count, [{means}] AS embedding
    FROM {source} LEFT JOIN tokens USING (row_no) LEFT JOIN token_vectors USING (token) GROUP BY row_no)"""


_RAW_FEATURES = (
    "customer_segment, product_area, issue_type, priority, sla_plan, resolution_time_hours, reopened, "
    "has_attachment, is_unresolved, created_year, created_month, weekday_num"
).split(", ")

# Requires the ``featured`` CTE. ``age`` is 1 for the latest run.
PREPROCESSED_CTES = f"""
runs AS (SELECT *, row_number() OVER (ORDER BY strptime(run_name, '%d_%m_%Y_%H_%M_%S') DESC) AS age FROM model_runs),
fitted AS (SELECT age, generate_subscripts(features, 1) AS place, unnest(features, max_depth := 2) FROM runs),
raw AS (
    SELECT row_no, unnest({_RAW_FEATURES}) AS name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in _RAW_FEATURES)}]) AS value
    FROM featured),
coded AS (
    SELECT *, classes IS NOT NULL AND NOT coalesce(list_contains(classes, value), false) AS is_unseen,
        CASE WHEN classes IS NULL THEN value::DOUBLE WHEN is_unseen THEN 0
            ELSE list_position(classes, value) - 1 END AS code
    FROM raw JOIN fitted USING (name)),
preprocessed AS (
    SELECT row_no, age, list(coalesce((code - mean) / coalesce(nullif(std, 0), 1), code) ORDER BY place) AS tabular,
        coalesce(list(name ORDER BY place) FILTER (is_unseen), []) AS unseen
    FROM coded GROUP BY ALL)"""


def scoring_ctes(source: str, ages: str = "age = 1", max_depth: int = 8) -> str:
    """Build the CTEs ending in ``scored``: the rows of ``source`` with the margin and score of each selected run.

    Trees are traversed with one join per level, because a recursive query would retain every step of every row.
    """
    input_names = [*_RAW_FEATURES, *(f"emb_{i}" for i in range(16))]
    traversal = "SELECT row_no, x, tree_id, 0 AS place FROM inputs JOIN runs USING (age) JOIN model_trees USING (run_name)"
    for _ in range(max_depth):
        traversal = f"""
    SELECT row_no, x, tree_id,
        coalesce(CASE WHEN x[input] <= threshold THEN left_child ELSE right_child END, place) AS place
    FROM ({traversal}) LEFT JOIN nodes USING (tree_id, place)"""
    return f"""{features_cte(source)}, {embeddings_cte("featured")}, {PREPROCESSED_CTES},
inputs AS MATERIALIZED (
    SELECT row_no, age, tabular || embedding AS x FROM preprocessed JOIN embedded USING (row_no) WHERE {ages}),
stored_nodes AS (
    SELECT age, tree_id, round_no, (generate_subscripts(nodes, 1) - 1)::INT AS place, unnest(nodes, recursive := true)
    FROM model_trees JOIN runs USING (run_name)),
nodes AS MATERIALIZED (SELECT *, list_position({input_names}, feature) AS input FROM stored_nodes),
leaves AS (
    SELECT row_no, age, round_no, coalesce(leaf_value, error('A tree is deeper than {max_depth}')) AS leaf_value
    FROM ({traversal}) LEFT JOIN nodes USING (tree_id, place)),
scored AS (
    SELECT featured.*, age, run_name, model_name, base_margin + total AS margin, 1 / (1 + exp(-margin)) AS score
    FROM (SELECT row_no, age, fsum(leaf_value) AS total FROM leaves GROUP BY ALL)
    JOIN featured USING (row_no) JOIN runs USING (age))"""


USABLE_VECTORS_CTES = """
sound AS (
    SELECT DISTINCT ticket_id, embedding FROM ticket_vectors
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32),
usable AS (SELECT * FROM sound QUALIFY count(*) OVER (PARTITION BY ticket_id) = 1)"""

_REQUIRED_FIELDS = (
    "customer_segment, product_area, issue_type, priority, status, sla_plan, initial_message, agent_first_reply, "
    "platform, created_at"
).split(", ")
_NULLABLE_FIELDS = ["resolution_summary", "region", HOURS_COLUMN]
_FIELD_DEFAULTS = {
    "customer_sentiment": "'neutral'",
    "reopened": "0",
    "has_attachment": "0",
    "csat_score": "3",
}


def _request_field_sql(name: str) -> str:
    json_type = f"json_type(object, '$.{name}')"
    text = f"(object ->> '$.{name}')"
    value = f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END"
    if name == "created_at":
        value = f"CASE WHEN {json_type} = 'VARCHAR' AND {parse_timestamp_sql(text)} IS NOT NULL THEN {text} END"
    if name in NUMERIC_COLUMNS:
        value = finite(
            f"(CASE WHEN {json_type} = 'BOOLEAN' THEN ({text} = 'true')::INT "
            f"WHEN {json_type} <> 'VARCHAR' OR regexp_full_match({text}, {DECIMAL_PATTERN}) THEN TRY_CAST({text} AS DOUBLE) END)"
        )
    if name in NUMERIC_COLUMNS and name != HOURS_COLUMN:
        value = f"CASE WHEN abs({value}) < 1e15 AND {value} = floor({value}) THEN ({value})::BIGINT END"
    error_code = (
        f"CASE WHEN {json_type} IS NULL THEN {repr('absent') if name in _REQUIRED_FIELDS else 'NULL'} "
        f"WHEN {json_type} = 'NULL' THEN {'NULL' if name in _NULLABLE_FIELDS else repr('null_value')} "
        f"WHEN {value} IS NULL THEN 'bad_value' END"
    )
    return f"coalesce({value}, {_FIELD_DEFAULTS.get(name, 'NULL')}) AS {name}, {error_code} AS {name}_fault"


_REQUEST_FIELDS = [*_REQUIRED_FIELDS, *_NULLABLE_FIELDS, *_FIELD_DEFAULTS]

REQUESTS_CTES = f"""
documents AS (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_requests),
objects AS (
    SELECT *, CASE WHEN json_type(document) = 'OBJECT'
        AND len(json_keys(document)) = list_unique(json_keys(document)) THEN document END AS object
    FROM documents),
judged AS MATERIALIZED (SELECT *, {", ".join(map(_request_field_sql, _REQUEST_FIELDS))} FROM objects),
faults AS (
    SELECT request_id, 'body' AS field, 'not_object' AS fault FROM judged WHERE object IS NULL
    UNION ALL
    SELECT * FROM (
        SELECT request_id, unnest({_REQUEST_FIELDS}), unnest([{", ".join(f"{name}_fault" for name in _REQUEST_FIELDS)}]) AS fault
        FROM judged WHERE object IS NOT NULL)
    WHERE fault IS NOT NULL),
valid AS (SELECT *, {parse_timestamp_sql("created_at")} AS created FROM judged ANTI JOIN faults USING (request_id))"""

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_HAS_VALID_TYPES = " AND ".join(
    f"coalesce(regexp_full_match({name}, {DECIMAL_PATTERN if name == HOURS_COLUMN else INTEGER_PATTERN}), true)"
    for name in NUMERIC_COLUMNS
)
_NUMERIC_CASTS = ", ".join(
    f"{name}::DOUBLE::{'DOUBLE' if name == HOURS_COLUMN else 'BIGINT'} AS {name}"
    for name in NUMERIC_COLUMNS
)

UPLOADS_CTES = f"""
parsed AS (
    SELECT file_name, record_no,
        CASE WHEN regexp_full_match(csv_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN [
            nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(csv_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM upload_records),
files AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (record_no = 0), []) AS header FROM parsed GROUP BY file_name),
headers AS (
    SELECT *, [c FOR c IN {list(TICKET_COLUMNS)} IF len([n FOR n IN header IF n = c]) <> 1] AS missing,
        len(missing) = 0 AS complete
    FROM files),
records AS (
    SELECT file_name, record_no, complete, coalesce(len(fields) = len(header), false) AS fits,
        {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in TICKET_COLUMNS)}
    FROM parsed JOIN headers USING (file_name) WHERE record_no <> 0),
good AS (
    SELECT * EXCLUDE (complete, fits) REPLACE ({_NUMERIC_CASTS})
    FROM records WHERE complete AND fits AND ticket_id IS NOT NULL AND {_HAS_VALID_TYPES})"""


def drift_counts_cte(keys: str) -> str:
    """Build the ``counts`` CTE from ``sided(keys..., value, is_reference)``, with sample sizes, shares and CDF gap."""
    return f"""
tallies AS (
    SELECT {keys}, value, count(*) FILTER (is_reference) AS r, count(*) FILTER (NOT is_reference) AS c
    FROM sided GROUP BY ALL),
counts AS (
    SELECT *, (sum(r) OVER whole)::BIGINT AS reference_rows, (sum(c) OVER whole)::BIGINT AS current_rows,
        r / nullif(reference_rows, 0) AS p, c / nullif(current_rows, 0) AS q, lead(value) OVER rising AS next_value,
        abs(sum(r) OVER rising / nullif(reference_rows, 0) - sum(c) OVER rising / nullif(current_rows, 0)) AS gap
    FROM tallies WINDOW whole AS (PARTITION BY {keys}), rising AS (PARTITION BY {keys} ORDER BY value))"""


JENSEN_SHANNON = """CASE WHEN reference_rows > 0 AND current_rows > 0 THEN sqrt(greatest(0, sum(
    CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END
) / 2)) END"""


def distances_cte(keys: str) -> str:
    """Build the ``distances`` CTE: numeric drift for each group in ``sided(keys..., value, is_reference)``."""
    return f"""{drift_counts_cte(keys)},
scales AS (SELECT {keys}, greatest(stddev_pop(value) FILTER (is_reference), 0.001) AS scale FROM sided GROUP BY ALL),
distances AS (
    SELECT {keys}, reference_rows, current_rows,
        CASE WHEN count(*) > 5 THEN 'wasserstein' ELSE 'jensenshannon' END AS method,
        CASE WHEN count(*) > 5 THEN sum(gap * (next_value - value)) / scale ELSE {JENSEN_SHANNON} END AS statistic,
        coalesce(statistic >= 0.1, false) AS drifted
    FROM counts JOIN scales USING ({keys}) GROUP BY {keys}, reference_rows, current_rows, scale)"""
