"""DuckDB SQL reference queries for the ingestion jobs."""

from deskwatch.plans.shared_sql import UPLOADS_CTES, finite
from deskwatch.schema import HOURS_COLUMN, TEXT_COLUMNS

_HOURS_WITHOUT_NAN = (
    f"CASE WHEN NOT isnan({HOURS_COLUMN}) THEN {HOURS_COLUMN} END AS {HOURS_COLUMN}"
)

UPLOAD_TICKET_CSV = f"WITH {UPLOADS_CTES} SELECT * FROM good"

UPSERT_UPLOADS = f"""
WITH {UPLOADS_CTES},
winners AS (
    SELECT * EXCLUDE (file_name, record_no) FROM good
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY file_name DESC, record_no DESC) = 1)
SELECT * REPLACE ({_HOURS_WITHOUT_NAN}), 'kept' AS origin FROM tickets ANTI JOIN winners USING (ticket_id)
UNION ALL
SELECT *, CASE WHEN ticket_id IN (SELECT ticket_id FROM tickets) THEN 'updated' ELSE 'inserted' END FROM winners"""

INGEST_TICKET_SNAPSHOT = f"""
SELECT * REPLACE ({_HOURS_WITHOUT_NAN}, {", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS)})
FROM tickets"""

DATABASE_ROUND_TRIP = (
    f"SELECT * REPLACE ({finite(HOURS_COLUMN)} AS {HOURS_COLUMN}) FROM tickets"
)
