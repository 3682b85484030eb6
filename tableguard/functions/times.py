"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, trunc

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``."""
    return call_function("div", end - start, interval_literal(unit))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. The index is non-decreasing over time."""
    epoch_micros = elapsed(timestamp_literal(_EPOCH), timestamp, MICROSECOND)
    width_micros = lit(width // MICROSECOND)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp_literal(_EPOCH) + time_bucket(timestamp, HOUR) * interval_literal(
        HOUR
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month containing ``timestamp``."""
    return trunc(timestamp.cast("date"), "month")
