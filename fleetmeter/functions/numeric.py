"""Numeric expressions that return null for undefined results instead of raising an error or returning NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Every double at or above this magnitude is an integer.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null. Unknown latencies are reported as 0."""
    value = as_column(value)
    return F.when(is_finite(value) & (value > 0), value)


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows that satisfy a condition, ignoring rows where it is null."""
    return F.avg(condition.cast("double"))


def percent_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the percent change from ``baseline`` to ``value``, or null if the baseline is 0."""
    return F.try_divide(
        100.0 * (as_column(value).cast("double") - as_column(baseline)), baseline
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round a double with ties to even. Very large and non-finite values are returned unchanged."""
    value, scale = as_column(value), 10.0**decimals
    return F.when(
        F.abs(value) < _MIN_INTEGRAL_DOUBLE, F.rint(value * scale) / scale
    ).otherwise(value)


def round_to_bigint(value: ColumnOrName) -> Column:
    """Round to a bigint with ties to even. Return null on overflow."""
    return F.rint(value).try_cast("bigint")
