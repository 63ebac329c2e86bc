"""Date and time expressions for TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    format_string,
    hour,
    lit,
    make_dt_interval,
    make_timestamp_ntz,
    minute,
    month,
    second,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    year,
)

LATE_AFTER_HOURS = 24


def interval_since_epoch(timestamp: str) -> Column:
    """Return the interval from the Unix epoch to a TIMESTAMP_NTZ value."""
    return col(timestamp) - _epoch()


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def from_utc_ntz(timestamp: str) -> Column:
    """Invert `to_utc_ntz`. Watermarks require timezone-aware timestamps."""
    return timestamp_micros(timestamp_diff("MICROSECOND", _epoch(), timestamp))


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def compact_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyyMMddHHmmss."""
    fields = (year, month, day, hour, minute, second)
    return format_string(
        "%04d%02d%02d%02d%02d%02d", *(field(timestamp) for field in fields)
    )


def is_late(
    event_time: str, arrival_time: str, hours: int = LATE_AFTER_HOURS
) -> Column:
    """Return whether a row arrived more than `hours` after its event time."""
    return col(arrival_time) > col(event_time) + make_dt_interval(hours=lit(hours))
