"""Numeric drift for many periods against a shared reference: either a fixed table or all earlier periods.

Pairing reference and current counts would replicate every reference value for every period. Instead, the counts are
range-partitioned by value and each range computes partial aggregates for every period, so no row is replicated.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.operators.drift import build_numeric_report
from deskwatch.operators.ordering import RANGE_ID_COLUMN, with_range_id

# Sentinel day number for a fixed reference. It sorts before any real day.
_FIXED_REFERENCE_DAY = -(2**31)

_PARTIAL_AGGREGATE_FIELDS = {
    "column_name": "string",
    "day": "int",
    "reference_rows": "bigint",
    "current_rows": "bigint",
    "distinct_values": "bigint",
    "area": "double",
    "variance": "double",
    "divergence": "double",
}


class _RangeCounts(NamedTuple):
    """Reference or current value counts in one range, with the row count below it and the overall count and sum."""

    counts: np.ndarray
    below: int
    rows: int
    mass: float

    def distribution(self) -> np.ndarray:
        """Return the empirical CDF just below the range, then at each value in the range."""
        return (self.below + np.concatenate([[0], self.counts.cumsum()])) / self.rows


def _partial_aggregates(
    values: np.ndarray, reference: _RangeCounts, current: _RangeCounts
) -> tuple:
    """Compute one range's contribution to the sums passed to ``build_numeric_report``."""
    deviations = values - reference.mass / reference.rows
    pmfs = [side.counts / side.rows for side in (reference, current)]
    mixture = (pmfs[0] + pmfs[1]) / 2
    area = -(
        deviations * np.diff(np.abs(reference.distribution() - current.distribution()))
    ).sum()
    divergence = (
        sum(
            (pmf[pmf > 0] * np.log(pmf[pmf > 0] / mixture[pmf > 0])).sum()
            for pmf in pmfs
        )
        / 2
    )
    return (
        reference.rows,
        current.rows,
        np.count_nonzero(mixture),
        area,
        (deviations**2 * pmfs[0]).sum(),
        divergence,
    )


def _totals_by_range(partitioned_df: DataFrame) -> DataFrame:
    """For each column, range and period, compute the period's row count ``below`` the range and its totals."""
    range_id = F.col(RANGE_ID_COLUMN)
    sum_exprs = F.sum("count").alias("rows"), F.sum(
        F.col("count") * F.col("value")
    ).alias("mass")
    subtotals = partitioned_df.groupBy("column_name", "day", RANGE_ID_COLUMN).agg(
        *sum_exprs
    )
    # Safe to broadcast: one row per column.
    range_bounds = F.broadcast(
        partitioned_df.groupBy("column_name").agg(
            F.min(range_id).alias("first"), F.max(range_id).alias("last")
        )
    )
    period_window = Window.partitionBy("column_name", "day")
    ordered_window = period_window.orderBy(RANGE_ID_COLUMN)
    # Forward-fill each subtotal from its own range across the following ranges where its period has no values.
    spans = subtotals.join(range_bounds, "column_name").select(
        "*",
        F.when(F.row_number().over(ordered_window) == 1, F.col("first"))
        .otherwise(range_id)
        .alias("start"),
        F.coalesce(F.lead(range_id).over(ordered_window) - 1, "last").alias("end"),
        F.sum("rows").over(ordered_window).alias("through"),
        *(
            F.sum(name).over(period_window).alias(f"total_{name}")
            for name in ("rows", "mass")
        ),
    )
    rows_below = F.col("through") - F.when(
        F.col("range") <= range_id, F.col("rows")
    ).otherwise(0)
    return (
        spans.withColumn("range", F.explode(F.sequence("start", "end")))
        .select("column_name", "range", "day", rows_below, "total_rows", "total_mass")
        .toDF("column", "range", "period", "below", "rows", "mass")
    )


def _period_distances(
    counts: DataFrame, period_col: str, reference_grows: bool
) -> DataFrame:
    partitioned_df = with_range_id(
        counts.select("column_name", "value", "day", "count"), ["column_name", "value"]
    )

    def iter_period_aggregates(
        column_name: str, counts_pdf: pd.DataFrame, totals_pdf: pd.DataFrame
    ) -> Iterator[tuple]:
        values, value_indices = np.unique(counts_pdf["value"], return_inverse=True)
        weights = counts_pdf["count"].to_numpy()
        indices_by_day = counts_pdf.groupby("day").indices
        reference = _RangeCounts(np.zeros(len(values)), 0, 0, 0.0)
        for day, *period_totals in (
            totals_pdf.set_index("period")
            .sort_index()[["below", "rows", "mass"]]
            .itertuples()
        ):
            row_indices = indices_by_day.get(day, [])
            current = _RangeCounts(
                np.bincount(
                    value_indices[row_indices], weights[row_indices], len(values)
                ),
                *period_totals,
            )
            if reference.rows:
                yield column_name, day, *_partial_aggregates(values, reference, current)
            if reference_grows or day == _FIXED_REFERENCE_DAY:
                reference = _RangeCounts(
                    *(total + increment for total, increment in zip(reference, current))
                )

    def aggregate_range(
        key: tuple, counts_pdf: pd.DataFrame, totals_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return pd.DataFrame(
            iter_period_aggregates(key[0], counts_pdf, totals_pdf),
            columns=list(_PARTIAL_AGGREGATE_FIELDS),
        )

    row_count_cols = list(_PARTIAL_AGGREGATE_FIELDS)[2:4]
    sum_cols = list(_PARTIAL_AGGREGATE_FIELDS)[4:]
    return build_numeric_report(
        partitioned_df.groupBy("column_name", RANGE_ID_COLUMN)
        .cogroup(_totals_by_range(partitioned_df).groupBy("column", "range"))
        .applyInPandas(
            aggregate_range,
            ", ".join(
                f"{name} {dtype}" for name, dtype in _PARTIAL_AGGREGATE_FIELDS.items()
            ),
        )
        .groupBy(
            F.date_from_unix_date("day").alias(period_col),
            "column_name",
            *row_count_cols,
        )
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def distances_from_history(counts: DataFrame, period_col: str) -> DataFrame:
    """Compute each period's drift against all earlier ones, from counts ``(period_col, column_name, value, count)`` by date."""
    return _period_distances(
        counts.withColumn("day", F.unix_date(period_col)),
        period_col,
        reference_grows=True,
    )


def distances_from_reference(
    counts: DataFrame, period_col: str, reference_counts: DataFrame
) -> DataFrame:
    """Compute each period's drift against fixed reference counts ``(column_name, value, count)``."""
    combined_df = counts.withColumn("day", F.unix_date(period_col)).unionByName(
        reference_counts.withColumn("day", F.lit(_FIXED_REFERENCE_DAY)), True
    )
    return _period_distances(combined_df, period_col, reference_grows=False)
