import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from deskwatch.llm.rows import bounded_sample
from deskwatch.llm.tasks import SLICE_BYTES, reduce_to_array, slice_batches


def test_slices_are_bounded_and_preserve_all_rows():
    texts = [None, "a" * 3 * SLICE_BYTES, *["b" * (SLICE_BYTES // 4)] * 9, ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    assert sum(slices, []) == texts
    assert all(
        sum(len(text or "") for text in slice_texts[:-1]) <= SLICE_BYTES
        for slice_texts in slices
    )


def test_retried_task_is_not_double_counted(spark):
    def count_and_fail_once(totals, numbers):
        np.add.at(totals, numbers.to_numpy() * 1000, 1)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    totals = reduce_to_array(
        spark.range(300, numPartitions=3).selectExpr("id % 100 AS number"),
        count_and_fail_once,
        100_000,
        np.int64,
    )
    assert (totals[::1000] == 3).all() and totals.sum() == 300


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(
            spark.range(5000, numPartitions=num_partitions), 40, "id"
        ).collect()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 40
