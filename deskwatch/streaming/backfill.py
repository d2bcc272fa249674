"""Jobs that backfill a stream's outputs and state by replaying a stored table in micro-batches.

Each batch reads up to roughly ``spark.deskwatch.stream.batchBytes`` of input. A table with many files is streamed in
place. It is only copied to the stream's ``inbox`` first if its files are too large to batch or a CSV upload spans
several of them. After the backfill, the stream can resume from its checkpoint and read new files in the same folder.
"""

import math
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskwatch.schema import TABLE_SCHEMAS
from deskwatch.sources.inputs import read_table, ensure_parallelism, table_path
from deskwatch.sources.models import get_latest_run
from deskwatch.sources.runs import FINISHED, Run
from deskwatch.sources.workspace import Folder, open_workspace
from deskwatch.streaming.requests import (
    LatestRisk,
    RequestDrift,
    RequestHealth,
    RequestScoring,
)
from deskwatch.streaming.tickets import EscalationRates, FileLoading

__all__ = [
    "score_request_stream",
    "latest_risk_stream",
    "request_health_stream",
    "request_drift_stream",
    "escalation_rate_stream",
    "upload_file_stream",
]

BATCH_BYTES_SETTING = "spark.deskwatch.stream.batchBytes"
DEFAULT_BATCH_BYTES = 4 * 2**30
MIN_BATCHES = 3

# For these tables, all rows that share a grouping key must arrive in the same batch.
_BATCH_GROUPING_KEYS = {"upload_records": "file_name"}


class StreamJob(Protocol):
    """A streaming job with a folder for its checkpoint and output tables."""

    folder: Folder

    def start(self, rows: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""

    def result(self) -> DataFrame:
        """Return the output written so far."""


def _batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def _read_file_stream(source: Folder, table: str, batch_bytes: int | None) -> DataFrame:
    reader = source.spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(source.path)


def read_inbox(folder: Folder, table: str) -> DataFrame:
    """Read ``inbox`` as a stream. Input arrives as folders of Parquet files, moved in once fully written.

    Batches are capped at ``spark.deskwatch.stream.batchBytes``, unless that could split a CSV upload across batches.
    """
    return _read_file_stream(
        (folder / "inbox").create(),
        table,
        None if table in _BATCH_GROUPING_KEYS else _batch_bytes(folder.spark),
    )


def _batch_by_arrival(rows: DataFrame, num_batches: int) -> Column:
    """Assign batch numbers by row index, treating stored order as arrival order and files as concurrent feeds."""
    row_index = F.col("_metadata.row_index")
    return F.floor(
        row_index * num_batches / (1 + (rows.agg(F.max(row_index)).first()[0] or 0))
    )


def _spans_files(rows: DataFrame, column: str) -> bool:
    """Return whether any value of ``column`` appears in more than one Parquet file."""
    key_files_df = rows.select(column, "_metadata.file_path").distinct()
    return not key_files_df.groupBy(column).count().where(F.col("count") > 1).isEmpty()


def _stage_batches(
    rows: DataFrame, table: str, staging_folder: Folder, num_batches: int
) -> list[Folder]:
    """Stage the rows as batches of roughly equal size and return the batch folders."""
    batch_index = (
        F.pmod(F.xxhash64(_BATCH_GROUPING_KEYS[table]), F.lit(num_batches))
        if table in _BATCH_GROUPING_KEYS
        else _batch_by_arrival(rows, num_batches)
    )
    batched_df = ensure_parallelism(
        rows.withColumn("delivery", batch_index), splits_per_core=MIN_BATCHES
    )
    batched_df.write.partitionBy("delivery").parquet(staging_folder.path)
    batch_folders = [
        child
        for child in staging_folder.children()
        if child.name.startswith("delivery=")
    ]
    if not batch_folders:
        # Stage one empty batch so that the output tables are still created.
        batch_folders = [staging_folder / "delivery=0"]
        rows.write.parquet(batch_folders[0].path)
    return batch_folders


def _run_backfill(run: Run, job: StreamJob, data_dir: str, table: str) -> DataFrame:
    spark = job.folder.spark
    df = read_table(spark, data_dir, table)
    max_batch_bytes = _batch_bytes(spark)
    files_df = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum("file_size"), F.max("file_size")).fillna(0).first()
    )
    can_stream_in_place = 0 < max_file_bytes <= min(
        max_batch_bytes, total_bytes // 2
    ) and not (
        table in _BATCH_GROUPING_KEYS and _spans_files(df, _BATCH_GROUPING_KEYS[table])
    )
    if can_stream_in_place:
        source = Folder(spark, table_path(data_dir, table))
        batch_folders = []
        query = job.start(
            _read_file_stream(
                source, table, min(max_batch_bytes, total_bytes // MIN_BATCHES)
            )
        )
    else:
        batch_folders = _stage_batches(
            df,
            table,
            job.folder / "waiting",
            max(MIN_BATCHES, math.ceil(total_bytes / max_batch_bytes)),
        )
        query = job.start(
            _read_file_stream((job.folder / "inbox").create(), table, batch_bytes=None)
        )
    try:
        for batch_index, batch_folder in enumerate(batch_folders):
            batch_folder.move_to(job.folder / "inbox" / f"backfill-{batch_index}")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    run.end(
        FINISHED,
        f"Fed {table} through the stream {'in place' if can_stream_in_place else 'from a copy'}.",
    )
    return job.result()


def score_request_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score the logged requests as a stream, each exactly once, writing predictions and rejects separately."""
    run = Run.start(open_workspace(spark, workspace))
    job = RequestScoring(run.folder, get_latest_run(run.workspace, data_dir).load())
    return _run_backfill(run, job, data_dir, "api_requests")


def latest_risk_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill each ticket's latest risk from the logged requests."""
    run = Run.start(open_workspace(spark, workspace))
    return _run_backfill(
        run,
        LatestRisk(run.folder, get_latest_run(run.workspace, data_dir).load()),
        data_dir,
        "api_requests",
    )


def request_health_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill hourly counts of redelivered requests, rejected requests and requests with unseen categories."""
    run = Run.start(open_workspace(spark, workspace))
    job = RequestHealth(
        run.folder, get_latest_run(run.workspace, data_dir).preprocessor()
    )
    return _run_backfill(run, job, data_dir, "api_requests")


def request_drift_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the daily drift report for numeric request features, using the tickets as the reference."""
    run = Run.start(open_workspace(spark, workspace))
    return _run_backfill(
        run,
        RequestDrift(run.folder, read_table(spark, data_dir, "tickets")),
        data_dir,
        "api_requests",
    )


def escalation_rate_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill daily escalation rates per product area from the stored tickets."""
    run = Run.start(open_workspace(spark, workspace))
    return _run_backfill(run, EscalationRates(run.folder), data_dir, "tickets")


def upload_file_stream(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Ingest the uploaded files as a stream and return the per-file ingestion summary."""
    run = Run.start(open_workspace(spark, workspace))
    return _run_backfill(run, FileLoading(run.folder), data_dir, "upload_records")
