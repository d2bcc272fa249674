"""Running totals, row positions and exact split boundaries for groups too large for one task.

A plain window sends each group to a single task. These operators range-partition the rows by sort key, sum each
partition independently, and combine only the per-partition subtotals.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.operators.frames import create_local_dataframe, materialize
from deskwatch.operators.joins import is_broadcastable

RANGE_ID_COLUMN = "_slice"

# A quantile sketch with this accuracy has a rank error of at most rows / accuracy.
SKETCH_ACCURACY = 10_000


def with_range_id(df: DataFrame, order_cols: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort by ``order_cols``, then add each row's partition ID. IDs follow the sort order.

    Range boundaries are sampled, so the result is checkpointed to keep the IDs stable for downstream steps.
    """
    partitioned_df = df.repartitionByRange(*order_cols).sortWithinPartitions(
        *order_cols
    )
    return materialize(
        partitioned_df.withColumn(RANGE_ID_COLUMN, F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` per group for each of ``sum_cols``.

    ``group_cols`` and ``sum_cols`` must be non-null, and ``order_cols`` should be unique within a group, so
    aggregate ties first. The rows are shuffled once into range partitions, then summed within each partition.
    """
    partitioned_df = with_range_id(df, [*group_cols, *order_cols])
    if partitioned_df.rdd.getNumPartitions() <= 1:
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return (
            partitioned_df.coalesce(1)
            .withColumns(_window_sums(sum_cols, window, "running", Window.currentRow))
            .drop(RANGE_ID_COLUMN)
        )
    subtotals = partitioned_df.groupBy(RANGE_ID_COLUMN, *group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offset_exprs = _window_sums(
        sum_cols,
        Window.partitionBy(*group_cols).orderBy(RANGE_ID_COLUMN),
        "earlier",
        -1,
    )
    offsets_df = materialize(subtotals.withColumns(offset_exprs).drop(*sum_cols))
    if is_broadcastable(offsets_df, group_cols):
        offsets_df = F.broadcast(offsets_df)
    sum_types = dict(subtotals.dtypes)
    cast_df = partitioned_df.withColumns(
        {f"running_{name}": F.col(name).cast(sum_types[name]) for name in sum_cols}
    )
    running_exprs = {
        f"running_{name}": F.col(f"running_{name}") + F.nvl(f"earlier_{name}", F.lit(0))
        for name in sum_cols
    }
    summed_df = (
        _cumsum_within_partitions(cast_df, group_cols, list(running_exprs))
        .join(offsets_df, [RANGE_ID_COLUMN, *group_cols])
        .withColumns(running_exprs)
    )
    return summed_df.select(
        *df.columns, *running_exprs, *(f"total_{name}" for name in sum_cols)
    )


def _window_sums(
    sum_cols: Sequence[str], window: WindowSpec, prefix: str, frame_end: int
) -> dict[str, Column]:
    """Build window sums: ``<prefix>_<col>`` up to ``frame_end``, and ``total_<col>`` over the whole group."""
    return {
        f"{kind}_{name}": F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for kind, end in ((prefix, frame_end), ("total", Window.unboundedFollowing))
        for name in sum_cols
    }


def _cumsum_within_partitions(
    df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Replace ``sum_cols`` with cumulative sums per contiguous group in each partition, avoiding a window's shuffle."""

    def cumsum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_row = None
        for batch in batches:
            group_changed = reduce(
                or_,
                (
                    np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
                    for name in group_cols
                ),
            )
            group_ids = np.append(0, np.cumsum(group_changed))
            continues_group = previous_row is not None and all(
                previous_row[name][0] == batch[name][0] for name in group_cols
            )
            for name in sum_cols:
                previous_sum = previous_row[name][0].as_py() if continues_group else 0
                sums = batch[name].to_pandas().groupby(group_ids).cumsum() + np.where(
                    group_ids == 0, previous_sum, 0
                )
                batch = batch.set_column(
                    batch.schema.get_field_index(name),
                    batch.field(name),
                    pa.array(sums),
                )
            previous_row = batch[-1:]
            yield batch

    return df.mapInArrow(cumsum_batches, df.schema)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, along with running totals for any ``sum_cols``."""
    counted_df = with_running_totals(
        df.withColumn("one", F.lit(1)), group_cols, order_cols, ["one", *sum_cols]
    )
    return counted_df.withColumn("rank", F.col("running_one").cast("int")).drop(
        "one", "running_one", "total_one"
    )


def with_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``position``, a global 1-based row number over a scanned table, in ascending ``order_cols`` order."""
    # Break ties by scan order so a long run of duplicates can be split across range partitions.
    sort_keys = [*order_cols, "_origin"]
    partitioned_df = materialize(
        df.withColumn("_origin", F.monotonically_increasing_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            *df.columns,
            F.spark_partition_id().alias(RANGE_ID_COLUMN),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    # This collects one row per partition regardless of table size. IDs are consecutive within a partition.
    offsets, position = [], 1
    for range_id, row_count, first_id in sorted(
        partitioned_df.groupBy(RANGE_ID_COLUMN)
        .agg(F.count("*"), F.min("_id"))
        .collect()
    ):
        offsets.append((range_id, position - first_id))
        position += row_count
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, f"{RANGE_ID_COLUMN} int, _shift bigint"
    )
    return partitioned_df.join(F.broadcast(offsets_df), RANGE_ID_COLUMN).select(
        (F.col("_id") + F.col("_shift")).alias("position"), *df.columns
    )


class SplitBoundary(NamedTuple):
    """The last sort key in a group's first split, and the number of rows with that key that fall beyond the split."""

    key: dict[str, object]
    surplus: int

    def covers(self) -> Column:
        """Return a predicate for rows that sort at or before the boundary key, with nulls first."""
        predicate = F.lit(True)
        for name, value in reversed(self.key.items()):
            column = F.col(name)
            sorts_before = [] if value is None else [column.isNull(), column < value]
            predicate = reduce(
                or_, [*sorts_before, column.eqNullSafe(value) & predicate]
            )
        return predicate


def find_split_boundaries(
    df: DataFrame,
    stratum: Column,
    order_cols: Sequence[str],
    fraction: float,
    split_size_fn: Callable[[int], int],
) -> dict[int, SplitBoundary]:
    """Find the boundary after the first ``split_size_fn(n)`` of each stratum's n rows, without a full sort.

    ``stratum`` must be a low-cardinality integer, and ``split_size_fn(n)`` must be ``fraction * n`` rounded up or
    down. ``order_cols[0]`` must be a non-null integer of at most 53 bits, because the quantile sketch stores it as
    a double. The sketch gives guaranteed lower and upper bounds on the boundary, so only the few rows between
    them are ranked. Strata whose first split is empty are omitted.
    """
    df = df.select(stratum.alias("_stratum"), *order_cols)
    leading_col = F.col(order_cols[0])
    margin = 2 / SKETCH_ACCURACY
    quantiles_df = df.groupBy("_stratum").agg(
        F.count("*"),
        F.percentile_approx(
            leading_col,
            [max(fraction - margin, 0.0), min(fraction + margin, 1.0)],
            SKETCH_ACCURACY,
        ),
    )
    bounds_df = create_local_dataframe(
        df.sparkSession,
        [
            (stratum_id, split_size_fn(count), low, high)
            for stratum_id, count, (low, high) in quantiles_df.collect()
        ],
        "_stratum int, _size bigint, _low bigint, _high bigint",
    )
    # Rows below the lower bound are grouped under one all-null key, which sorts first. If the split ends on
    # that key, its boundary is just below the lower bound.
    candidate_key = [
        F.when(leading_col >= F.col("_low"), F.col(name)).alias(name)
        for name in order_cols
    ]
    candidates_df = (
        df.join(F.broadcast(bounds_df), "_stratum")
        .where(leading_col <= F.col("_high"))
        .groupBy("_stratum", "_size", "_low", *candidate_key)
        .agg(F.count("*").alias("copies"))
    )
    surplus = F.col("running_copies") - F.col("_size")
    boundaries_df = with_running_totals(
        candidates_df, ["_stratum"], order_cols, ["copies"]
    ).where(surplus.between(0, F.col("copies") - 1))
    return {
        stratum_id: SplitBoundary(
            {order_cols[0]: low - 1} if key[0] is None else dict(zip(order_cols, key)),
            surplus_count,
        )
        for stratum_id, low, surplus_count, *key in boundaries_df.select(
            "_stratum", "_low", surplus, *order_cols
        ).collect()
    }
