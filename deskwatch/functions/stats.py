"""Helpers for ratios, aggregations and the tail probabilities of test statistics."""

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Both Kolmogorov series (for x < 1 and x >= 1) converge to double precision within this many terms.
_KOLMOGOROV_TERMS = range(1, 6)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_where(value: Column, condition: Column) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has multiple distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    return F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("key"), value.alias("value")))
    )["value"]


def kolmogorov_tail(x: Column) -> Column:
    """Return the survival function (upper tail) of the limiting Kolmogorov distribution."""
    x_squared = x * x
    large_x_tail = 2 * sum(
        (-1) ** (k - 1) * F.exp(-2 * k * k * x_squared) for k in _KOLMOGOROV_TERMS
    )
    decay = F.try_divide(F.lit(-math.pi**2 / 8), x_squared)
    cdf_sum = sum(F.exp((2 * k - 1) ** 2 * decay) for k in _KOLMOGOROV_TERMS)
    return (
        F.when(x >= 1, large_x_tail)
        .when(x > 0, 1 - F.try_divide(math.sqrt(math.tau) * cdf_sum, x))
        .otherwise(1.0)
    )


def _chi_square_tail(statistic: float | None, degrees: int) -> float | None:
    if statistic is None:
        return None
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    p_value = math.erfc(math.sqrt(half_statistic)) if degrees % 2 else 0.0
    for twice_power in range(degrees % 2, degrees, 2):
        power = twice_power / 2
        p_value += math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
    return min(p_value, 1.0)


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """Return the chi-square upper tail. Spark has no ``erfc``, so this uses a UDF; apply it to aggregated rows."""

    @F.arrow_udf("double")
    def compute_p_values(
        statistics: pa.Array, degrees_of_freedom: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _chi_square_tail, statistics.to_pylist(), degrees_of_freedom.to_pylist()
            ),
            pa.float64(),
        )

    return compute_p_values(statistic, degrees)
