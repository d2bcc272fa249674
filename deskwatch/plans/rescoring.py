"""Incremental job that keeps a workspace's text vectors and predictions in sync with its ticket table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.operators.rescoring import TicketScores, score_all_tickets, upsert_scores
from deskwatch.operators.uploads import merge_tickets
from deskwatch.plans.ingestion import delivered_records
from deskwatch.sources.inputs import read_table, ensure_parallelism
from deskwatch.sources.models import resolve_run
from deskwatch.sources.outputs import OutputTable
from deskwatch.sources.workspace import open_workspace

__all__ = ["rescore_changed_tickets"]


def rescore_changed_tickets(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Upsert the delivered files into the ticket table, then encode and score only the changed tickets.

    The workspace stores ``tickets``, ``current_vectors`` and ``current_predictions``. A full rescore runs first if
    the last two are missing, come from another run, or are out of sync with the tickets, e.g. after an interrupted job.
    """
    folder = open_workspace(spark, workspace)
    model = resolve_run(folder, data_dir, run).load()
    tables = [
        OutputTable(folder / name)
        for name in ("tickets", "current_vectors", "current_predictions")
    ]
    tickets, vectors, predictions = tables

    def get_sync_marker_name() -> str:
        """Return the sync marker name for this model run and the current table versions."""
        return "-".join([model.run_name, *(str(table.version()) for table in tables)])

    def save_scores(scores: TicketScores) -> None:
        vectors.replace(scores.vectors)
        row_count = predictions.replace(scores.predictions).rows
        (folder / "rescored").write_note(get_sync_marker_name(), {"rows": row_count})

    existing_df = (
        tickets.read() if tickets.exists() else read_table(spark, data_dir, "tickets")
    )
    if not (
        tickets.exists() and (folder / "rescored").has_note(get_sync_marker_name())
    ):
        save_scores(score_all_tickets(model, ensure_parallelism(existing_df)))
    with delivered_records(folder, data_dir) as delivered:
        merged_df = tickets.replace(merge_tickets(existing_df, delivered)).read()
    changed_df = merged_df.where(F.col("origin") != "kept")
    save_scores(
        upsert_scores(
            model, TicketScores(vectors.read(), predictions.read()), changed_df
        )
    )
    return predictions.read()
