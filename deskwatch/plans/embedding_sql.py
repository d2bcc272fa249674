"""DuckDB SQL reference queries for the embedding jobs."""

from deskwatch.plans.shared_sql import TICKET_TEXT, embeddings_cte

TEXT_VECTORS = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, ticket_id, {TICKET_TEXT} AS text FROM tickets),
{embeddings_cte("texts")}
SELECT ticket_id, token_count, known_count, embedding FROM texts JOIN embedded USING (row_no)"""
