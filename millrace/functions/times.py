"""Date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    greatest,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    window,
)

ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)
SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def get_min_epoch_micros(df: DataFrame, time: Column | str) -> int | None:
    """Return the minimum timestamp in epoch microseconds. Use `timestamp_literal` to convert it back."""
    return df.agg(F.min(unix_micros(time))).first()[0]


def get_max_epoch_micros(
    df: DataFrame, time: Column | str, at_least: int | None = None
) -> int | None:
    """Return the maximum timestamp in epoch microseconds, or `at_least` if that is greater."""
    return df.agg(greatest(F.max(unix_micros(time)), lit(at_least))).first()[0]


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6


def tumbling_window(time: Column | str, size: timedelta) -> Column:
    """Build the epoch-aligned `window` grouping column, with an inclusive start and an exclusive end."""
    return window(time, to_interval_string(size))


def window_bounds(prefix: str = "window") -> tuple[Column, Column]:
    """Return the start and end of a `tumbling_window` as two top-level columns."""
    return col("window.start").alias(f"{prefix}_start"), col("window.end").alias(
        f"{prefix}_end"
    )


def window_start(time: Column | str, size: timedelta) -> Column:
    """Return the start of the epoch-aligned window containing a timestamp."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(size)))


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string with `Z` or an offset as a timestamp; return null for anything else."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    parsed = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), parsed)


def from_epoch_days(days: Column) -> Column:
    """Convert days since 1970-01-01 to a date. Only values that overflow the 32-bit date range become null."""
    return date_from_unix_date(days.try_cast("int"))
