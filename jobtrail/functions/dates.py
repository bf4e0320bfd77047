"""Column functions over instants and calendar dates.

Raw archives carry times as ISO-8601 text with an offset.  They are read as
instants that honour the offset, and calendar dates are always taken in UTC,
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """Read ISO-8601 text with an offset as a timestamp.

    NULL stays NULL; any other text that is not a valid instant raises an
    error instead of turning into NULL, whatever the session's ANSI setting.
    """
    text = _col(c)
    parsed = text.try_cast("timestamp")
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).otherwise(
        F.coalesce(parsed, F.raise_error(
            F.concat(F.lit("not an ISO-8601 instant: "), text)).cast("timestamp")))


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(float(_MICROS_PER_DAY)))
    return F.date_from_unix_date(days.cast("int"))


def days_observed(first, last) -> Column:
    """Inclusive calendar span in days, gaps included."""
    return (F.datediff(_col(last), _col(first)) + 1).cast("long")


def week_start(c) -> Column:
    """The Monday on or before a date."""
    d = _col(c)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def seconds_between(start, end) -> Column:
    """Seconds from one instant to another, with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1e6)


def audit_stamp(as_of=None) -> Column:
    """The build instant: ``current_timestamp()``, or a fixed value for repeatable runs."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")
