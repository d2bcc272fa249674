"""Helpers for running vectorized kernels inside Spark tasks on size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskwatch.llm.rows import columns_except

# Approximate bytes of text per kernel call. A slice can exceed this by at most one row.
SLICE_BYTES = 2**20

_BLOCK_NUMBERS = 2**15
_SPLITS_PER_TASK = 32

Columns = Mapping[str, object]


class _PickleByValue:
    """Pickles a value with its class definitions; a plain broadcast needs them to be importable on the executors."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _row_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_list(column.type):
        return 4 * pc.list_value_length(column).fill_null(0).to_numpy()
    return np.zeros(len(column), np.int64)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES``."""
    for batch in batches:
        row_sizes = sum(map(_row_bytes, batch.columns))
        slice_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def add_arrow_columns(
    df: DataFrame,
    kernel: Callable[..., Columns],
    inputs: list[Column | str],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``kernel`` from Arrow arrays of the ``inputs``.

    Only the input columns are serialized to Python; the other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_record_batch(
                kernel(*batch.columns), arrow_schema
            ).to_struct_array()

    # Wrapping the UDF in a generator expression stops Spark from re-evaluating it for each filter on its output.
    return df.select(
        *columns_except(df, *output_schema.names),
        F.inline(F.array(apply(F.struct(*inputs)))),
    )


def flat_map_arrow(
    df: DataFrame, kernel: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Flat-map ``df`` with ``kernel``, which takes all columns as Arrow arrays and yields batches of any size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for columns in kernel(*batch.columns):
                yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(apply, schema)


def reduce_to_array(
    df: DataFrame,
    update: Callable[..., None],
    size: int,
    dtype: type,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Reduce all rows to a single array of length ``size``.

    Each task starts with a zeroed array and calls ``update(array, *columns)`` on its slices. The partial arrays are
    merged block by block in a shuffle, so the driver collects only one array regardless of the number of tasks.
    """

    def serialize_blocks(array: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, size, _BLOCK_NUMBERS):
            if (block := array[start : start + _BLOCK_NUMBERS]).any():
                yield pa.record_batch({"start": [start], "numbers": [block.tobytes()]})

    def merge_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        array = np.zeros(size, dtype)
        for batch in batches:
            for start, payload in zip(batch["start"].to_numpy(), batch["numbers"]):
                block = array[start : start + _BLOCK_NUMBERS]
                merge(block, np.frombuffer(payload.as_buffer(), dtype), out=block)
        return array

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        array = np.zeros(size, dtype)
        for batch in slice_batches(batches):
            update(array, *batch.columns)
        return serialize_blocks(array)

    schema = "start long, numbers binary"
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, df.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    partials = df.coalesce(n_tasks).mapInArrow(aggregate_partition, schema)
    merged = partials.repartition("start").mapInArrow(
        lambda batches: serialize_blocks(merge_blocks(batches)), schema
    )
    return merge_blocks(merged.toArrow().to_batches())
