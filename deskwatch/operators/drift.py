"""Drift detection between a reference dataset and a current dataset.

Rows are first aggregated to *side counts*, ``(*by, value, reference, current)``: the frequency of each value on
each side. All distances and tests are computed from these counts, so even a hot value takes only one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.parsing import parse_created_at, to_finite_doubles
from deskwatch.functions.stats import chi_square_tail, kolmogorov_tail
from deskwatch.operators.frames import (
    create_local_dataframe,
    materialize,
    fill_missing_column_rows,
    unpivot_non_null,
    with_columns_no_inline,
)
from deskwatch.operators.ordering import (
    SKETCH_ACCURACY,
    find_split_boundaries,
    with_running_totals,
    with_position,
)

# The earliest 80% of tickets form the reference dataset.
REFERENCE_SHARE = 0.8

# A column has drifted if its distance is at least DRIFT_THRESHOLD or its p-value is below SIGNIFICANCE.
DRIFT_THRESHOLD = 0.1
SIGNIFICANCE = 0.05

# A numeric column with at most this many distinct values is treated as categorical.
LOW_CARDINALITY_LIMIT = 5
MIN_SCALE = 0.001

SIDES = ("reference", "current")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_INVALID_TIME_SENTINEL = -(2**52)
_GRID_STEP = 0.005


def _created_epoch_seconds() -> Column:
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), parse_created_at())


def _select_time_sort_key(
    tickets_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Select the sort key for the time split: creation time (unparseable first), ticket ID, then ``values``."""
    dated_df = with_columns_no_inline(
        tickets_df,
        second=F.coalesce(_created_epoch_seconds(), F.lit(_INVALID_TIME_SENTINEL)),
    )
    return dated_df.select(
        "second", "ticket_id", *(value.alias(name) for name, value in values.items())
    )


def _reference_size(rows: int) -> int:
    return rows * 4 // 5


def split_by_time(tickets_df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Return each row's chronological position and side. ``values`` break ties between rows of the same ticket."""
    keyed_df = _select_time_sort_key(tickets_df, values)
    side = F.when(
        F.col("position") <= _reference_size(tickets_df.count()), "reference"
    ).otherwise("current")
    return with_position(keyed_df, keyed_df.columns).select(
        "position", "ticket_id", side.alias("side")
    )


def with_side_weights(rows: DataFrame, is_reference: Column) -> DataFrame:
    """Add ``reference`` and ``current`` weight columns: 1 for the row's side and 0 for the other."""
    return rows.withColumn("reference", is_reference.cast("long")).withColumn(
        "current", 1 - F.col("reference")
    )


def count_by_side(
    weighted_df: DataFrame, by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Sum the reference and current weights per group and value."""
    return weighted_df.groupBy(*by, "value").agg(
        *(F.sum(side).alias(side) for side in SIDES)
    )


def count_between_tables(
    reference_df: DataFrame, current_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Compute side counts from separate reference and current tables."""
    weighted_df = with_side_weights(unpivot_non_null(reference_df, values), F.lit(True))
    return count_by_side(
        weighted_df.unionByName(
            with_side_weights(unpivot_non_null(current_df, values), F.lit(False))
        )
    )


def count_by_time_split(
    tickets_df: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Compute side counts for an exact 80/20 chronological split without sorting the table."""
    keyed_df = _select_time_sort_key(tickets_df, values)
    boundary = find_split_boundaries(
        keyed_df, F.lit(0), keyed_df.columns, REFERENCE_SHARE, _reference_size
    ).get(0)
    weighted_df = with_side_weights(
        keyed_df, boundary.covers() if boundary else F.lit(False)
    )
    if boundary and boundary.surplus:
        # The boundary falls within a group of duplicate rows: move the surplus to the current side.
        adjustment = (*boundary.key.values(), -boundary.surplus, boundary.surplus)
        schema = weighted_df.select(*boundary.key, *SIDES).schema
        weighted_df = weighted_df.unionByName(
            create_local_dataframe(tickets_df.sparkSession, [adjustment], schema)
        )
    return count_by_side(
        unpivot_non_null(weighted_df, {name: F.col(name) for name in values}, SIDES)
    )


def count_by_period(
    rows: DataFrame, period_name: str, period: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Return the ``count`` of each value per column and period, excluding rows with a null period."""
    dated_df = with_columns_no_inline(rows, **{period_name: period}).where(
        F.col(period_name).isNotNull()
    )
    return (
        unpivot_non_null(dated_df, values, [period_name])
        .groupBy(period_name, "column_name", "value")
        .count()
    )


def count_week_over_week(daily_counts_df: DataFrame) -> DataFrame:
    """Compute side counts per day, using the same day of the previous week as the reference."""
    day = F.col("day")
    count = F.col("count")
    zero = F.lit(0).cast("long")
    stacked_sides = F.stack(
        F.lit(2), F.date_add(day, 7), count, zero, day, zero, count
    ).alias("day", *SIDES)
    return count_by_side(
        daily_counts_df.select("column_name", "value", stacked_sides),
        ["day", "column_name"],
    )


def _side_sizes() -> list[Column]:
    return [F.sum(side).alias(f"{side}_rows") for side in SIDES]


def _share(count: Column, side: str) -> Column:
    return F.try_divide(count, F.col(f"total_{side}"))


def _cdf_gap(including_value: bool = True) -> Column:
    """Return the absolute difference between the two empirical CDFs at a value, or just below it."""
    reference_cdf, current_cdf = (
        _share(F.col(f"running_{side}") - (0 if including_value else F.col(side)), side)
        for side in SIDES
    )
    return F.abs(reference_cdf - current_cdf)


def _wasserstein(offset: Column) -> Column:
    """Return an aggregate for the area between the CDFs. Summation by parts avoids looking up adjacent rows."""
    return F.sum(offset * (_cdf_gap(including_value=False) - _cdf_gap()))


def _js_divergence() -> Column:
    """Return an aggregate for the Jensen-Shannon divergence between the two value distributions."""
    probabilities = [_share(F.col(side), side) for side in SIDES]
    mixture = (probabilities[0] + probabilities[1]) / 2
    terms = [
        F.when(p > 0, p * F.log(F.try_divide(p, mixture))).otherwise(0.0)
        for p in probabilities
    ]
    return F.sum(terms[0] + terms[1]) / 2


def _js_distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _has_both_sides() -> Column:
    """Return whether a report row has both reference and current data."""
    return (F.col("reference_rows") > 0) & (F.col("current_rows") > 0)


def _flag_drift(report_df: DataFrame) -> DataFrame:
    stats_df = report_df.withColumn(
        "statistic", F.when(_has_both_sides(), F.col("statistic"))
    )
    return stats_df.withColumn(
        "drifted", F.coalesce(F.col("statistic") >= DRIFT_THRESHOLD, F.lit(False))
    )


def build_numeric_report(aggregates_df: DataFrame) -> DataFrame:
    """Report Wasserstein distance in reference standard deviations, or Jensen-Shannon distance for low cardinality.

    Replaces ``distinct_values``, ``area`` (between the CDFs), ``variance`` (of the reference) and ``divergence``
    with ``method``, ``statistic`` and ``drifted``.
    """
    is_continuous = F.col("distinct_values") > LOW_CARDINALITY_LIMIT
    wasserstein = F.col("area") / F.greatest(F.sqrt("variance"), F.lit(MIN_SCALE))
    metric_cols = {
        "method": F.when(is_continuous, "wasserstein").otherwise("jensenshannon"),
        "statistic": F.when(is_continuous, wasserstein).otherwise(
            _js_distance(F.col("divergence"))
        ),
    }
    return _flag_drift(
        aggregates_df.withColumns(metric_cols).drop(
            "distinct_values", "area", "variance", "divergence"
        )
    )


def compute_numeric_distances(counts_df: DataFrame) -> DataFrame:
    """Aggregate side counts per column and report drift with ``build_numeric_report``."""
    value = F.col("value")
    reference = F.col("reference")
    offset = value - _share(F.col("total_mass"), "reference")
    return build_numeric_report(
        with_running_totals(
            counts_df.withColumn("mass", value * reference),
            ["column_name"],
            ["value"],
            [*SIDES, "mass"],
        )
        .groupBy("column_name")
        .agg(
            *_side_sizes(),
            F.count("*").alias("distinct_values"),
            _wasserstein(offset).alias("area"),
            F.sum(offset * offset * _share(reference, "reference")).alias("variance"),
            _js_divergence().alias("divergence"),
        )
    )


def compute_categorical_distances(counts_df: DataFrame) -> DataFrame:
    """Compute each column's Jensen-Shannon distance and the number of categories unseen in the reference."""
    return _flag_drift(
        with_running_totals(counts_df, ["column_name"], ["value"], SIDES)
        .groupBy("column_name")
        .agg(
            *_side_sizes(),
            F.lit("jensenshannon").alias("method"),
            _js_distance(_js_divergence()).alias("statistic"),
            F.count_if(F.col("reference") == 0).alias("new_values"),
        )
    )


def fill_missing_columns(
    report_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Add default rows, marked as not drifted, for columns that have no values on either side."""
    defaults = {
        "reference_rows": 0,
        "current_rows": 0,
        "new_values": 0,
        "method": "jensenshannon",
        "drifted": False,
    }
    fill_values = {
        name: value for name, value in defaults.items() if name in report_df.columns
    }
    return fill_missing_column_rows(report_df, column_names).fillna(fill_values)


def evaluate_dataset_drift(report_df: DataFrame) -> tuple[DataFrame, bool]:
    """Collect a report with one row per column and flag dataset drift if at least half the columns have drifted."""
    rows = report_df.collect()
    has_drift = 2 * sum(row.drifted for row in rows) >= len(rows)
    return (
        create_local_dataframe(
            report_df.sparkSession, rows, report_df.schema
        ).withColumn("dataset_drift", F.lit(has_drift)),
        has_drift,
    )


def kolmogorov_smirnov_tests(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per group, using the asymptotic p-value."""
    n = F.col("reference_rows").cast("double")
    m = F.col("current_rows")
    return (
        with_running_totals(counts_df, by, ["value"], SIDES)
        .groupBy(*by)
        .agg(*_side_sizes(), F.max(_cdf_gap()).alias("statistic"))
        .where(_has_both_sides())
        .withColumn(
            "p_value", kolmogorov_tail(F.col("statistic") * F.sqrt(n * m / (n + m)))
        )
        .withColumn("drifted", F.col("p_value") < SIGNIFICANCE)
    )


def frequency_tests(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a pooled two-proportion z-test for groups with up to two values, otherwise a chi-square goodness-of-fit test.

    A value unseen in the reference makes chi-square infinite, which is reported as a null statistic and a p-value of 0.
    """
    reference, current, n, m = (
        F.col(name) for name in (*SIDES, "total_reference", "total_current")
    )
    expected = reference / n * m
    pooled = (reference + current) / (n + m)
    z = F.try_divide(
        F.abs(reference / n - current / m),
        F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)),
    )
    is_binary = F.count("*") <= 2
    stats_df = (
        with_running_totals(counts_df, by, ["value"], SIDES)
        .where((n > 0) & (m > 0))
        .groupBy(*by)
        .agg(
            *_side_sizes(),
            F.when(is_binary, "z").otherwise("chisquare").alias("method"),
            F.when(is_binary, F.coalesce(F.max(z), F.lit(0.0)))
            .when(
                F.min(reference) > 0,
                F.sum(F.try_divide((current - expected) ** 2, expected)),
            )
            .alias("statistic"),
            F.greatest(F.count("*") - 1, F.lit(1)).alias("degrees"),
        )
    )
    # The square of a standard normal variable is chi-square with one degree of freedom.
    chi_square = F.when(F.col("method") == "z", F.col("statistic") ** 2).otherwise(
        F.col("statistic")
    )
    return (
        stats_df.withColumn(
            "p_value",
            F.coalesce(chi_square_tail(chi_square, F.col("degrees")), F.lit(0.0)),
        )
        .withColumn("drifted", F.col("p_value") < SIGNIFICANCE)
        .drop("degrees")
    )


def significance_tests(counts_df: DataFrame) -> DataFrame:
    """Test each numeric column for drift: Kolmogorov-Smirnov if continuous, a frequency test if low-cardinality."""
    counts_df, by = materialize(counts_df), ["column_name"]
    continuous_cols = [
        name
        for name, count in counts_df.groupBy(*by).count().collect()
        if count > LOW_CARDINALITY_LIMIT
    ]
    is_continuous = F.col("column_name").isin(continuous_cols)
    ks_results_df = kolmogorov_smirnov_tests(
        counts_df.where(is_continuous), by
    ).withColumn("method", F.lit("ks"))
    return frequency_tests(counts_df.where(~is_continuous), by).unionByName(
        ks_results_df
    )


def estimate_distances(
    tickets_df: DataFrame, column_names: tuple[str, ...]
) -> DataFrame:
    """Estimate Wasserstein drift over an approximate 80/20 time split. Shuffle size does not grow with the table.

    Standardised values are quantised to a grid that is linear near the mean and logarithmic in the tails. The grid
    has fewer than 300,000 points for any input and changes the statistic by less than 0.01 plus 0.3%.
    """
    dated_df = with_columns_no_inline(
        tickets_df, second=_created_epoch_seconds()
    ).where(F.col("second").isNotNull())
    cutoff = F.lit(
        dated_df.agg(
            F.percentile_approx("second", REFERENCE_SHARE, SKETCH_ACCURACY)
        ).first()[0]
    ).cast("long")
    values_df = unpivot_non_null(
        with_side_weights(dated_df, F.col("second") <= cutoff),
        to_finite_doubles(column_names),
        SIDES,
    )
    moments_df = (
        values_df.where(F.col("reference") == 1)
        .groupBy("column_name")
        .agg(
            F.avg("value").alias("mean"),
            F.greatest(F.stddev_pop("value"), F.lit(MIN_SCALE)).alias("scale"),
        )
    )
    standardised = (F.col("value") - F.col("mean")) / F.col("scale")
    grid_point = F.rint(
        F.signum(standardised) * F.asinh(F.abs(standardised)) / _GRID_STEP
    )
    # Safe to broadcast: one row of moments per column.
    quantised_df = values_df.join(
        F.broadcast(moments_df), "column_name", "left"
    ).withColumn("value", grid_point)
    column_window = Window.partitionBy("column_name")
    cumulative_df = count_by_side(quantised_df).select(
        "*",
        *(
            F.sum(side).over(column_window.orderBy("value")).alias(f"running_{side}")
            for side in SIDES
        ),
        *(F.sum(side).over(column_window).alias(f"total_{side}") for side in SIDES),
    )
    distance = _wasserstein(F.sinh(F.col("value") * _GRID_STEP))
    stats_df = cumulative_df.groupBy("column_name").agg(
        *_side_sizes(), distance.alias("statistic")
    )
    report_df = fill_missing_columns(_flag_drift(stats_df), column_names)
    cutoff_timestamp = F.timestamp_add("SECOND", cutoff, F.expr(_EPOCH))
    cutoff_iso = F.translate(cutoff_timestamp.cast("string"), " ", "T").alias(
        "cut_time"
    )
    return report_df.select("column_name", cutoff_iso, *report_df.columns[1:])
