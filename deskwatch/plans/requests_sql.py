"""DuckDB SQL equivalents of the request jobs."""

from deskwatch.functions.features import FEATURES
from deskwatch.operators.requests import FIELD_NAMES
from deskwatch.plans.shared_sql import PREPROCESSED_CTES, REQUESTS_CTES, features_cte

PARSE_REQUESTS = f"WITH {REQUESTS_CTES} SELECT request_id, ticket_id, {', '.join(FIELD_NAMES)} FROM valid"

REQUEST_FAULTS = f"WITH {REQUESTS_CTES} SELECT * FROM faults"

REQUEST_FEATURES = f"""
WITH {REQUESTS_CTES}, {features_cte("valid")}, {PREPROCESSED_CTES}
SELECT request_id, {", ".join(f"tabular[{i}] AS {name}" for i, name in enumerate(FEATURES, 1))}, unseen
FROM preprocessed JOIN featured USING (row_no) WHERE age = 1"""

UNSEEN_CATEGORIES = f"""
WITH {REQUESTS_CTES}, {features_cte("valid")}, {PREPROCESSED_CTES}
SELECT name AS feature, value, count(*) AS request_count, count(*) / (SELECT count(*) FROM valid) AS share,
    min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM coded JOIN featured USING (row_no) WHERE age = 1 AND is_unseen GROUP BY name, value"""
