"""Helpers to start streams that write micro-batches to output tables and to deduplicate redelivered requests."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskwatch.operators.frames import cached, temporary_checkpoints
from deskwatch.sources.workspace import Folder

# Rows can arrive arbitrarily late, so there is no watermark to evict state. RocksDB keeps the state off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    folder: Folder,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a stream, or resume it from the checkpoint in ``folder``.

    Spark replays the last batch on restart, so ``write_batch`` must pass its batch id to every write for idempotency.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), temporary_checkpoints():
            # State is committed only if the whole batch is consumed, so evaluate it even when all writes are replays.
            batch_df.count()
            write_batch(batch_df, batch_id)

    # The number of state partitions is fixed when a stream first starts, and AQE doesn't coalesce them.
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", (folder / "checkpoint").path
        )
        return writer.foreachBatch(process_batch).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by id, no matter how late duplicates arrive. The state stores only request ids.

    Streaming deduplication has no map-side step, so one is added to limit skew: duplicates of a request
    are reduced to one row per Arrow batch before the shuffle.
    """
    return requests.mapInArrow(_deduplicate_batches, requests.schema).dropDuplicates(
        ["request_id"]
    )
