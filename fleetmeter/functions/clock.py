"""Time arithmetic on epoch milliseconds. Results are in UTC regardless of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.numeric import ColumnOrName, as_column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def to_epoch_ms(df: DataFrame, col_name: str) -> Column:
    """Convert a timestamp column to epoch milliseconds. Other types are assumed to be in that unit already."""
    return (
        F.unix_millis(col_name)
        if dict(df.dtypes)[col_name] == "timestamp"
        else F.col(col_name)
    )


def floor_ms(epoch_ms: ColumnOrName, period_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``period_ms``."""
    return as_column(epoch_ms) - F.pmod(epoch_ms, F.lit(period_ms))


def period_index(epoch_ms: ColumnOrName, period_ms: int) -> Column:
    """Return the number of whole periods since the epoch."""
    return F.call_function("div", floor_ms(epoch_ms, period_ms), F.lit(period_ms))


def period_start(epoch_ms: ColumnOrName, period_ms: int) -> Column:
    """Return the start timestamp of the epoch-aligned period containing ``epoch_ms``."""
    return F.timestamp_millis(floor_ms(epoch_ms, period_ms))


def hour_start(epoch_ms: ColumnOrName) -> Column:
    """Return the timestamp truncated to the UTC hour, aliased as ``hour_start``."""
    return period_start(epoch_ms, HOUR_MS).alias("hour_start")


def utc_date(epoch_ms: ColumnOrName) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(period_index(epoch_ms, DAY_MS).cast("int"))


def utc_hour(epoch_ms: ColumnOrName) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(period_index(epoch_ms, HOUR_MS), F.lit(24))


def format_utc(epoch_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as a UTC string, such as ``2026-04-01 00:15:30``."""
    minute, second = (
        F.pmod(period_index(epoch_ms, unit_ms), F.lit(60))
        for unit_ms in (MINUTE_MS, 1000)
    )
    date = utc_date(epoch_ms).cast("string")
    return F.format_string(
        "%s %02d:%02d:%02d", date, utc_hour(epoch_ms), minute, second
    )
