"""UTC calendar and fixed-period arithmetic on timestamps.

Everything is computed from epoch microseconds (``unix_micros``), so results
do not depend on ``spark.sql.session.timeZone``: a day is a UTC day and a
period of N seconds is aligned to multiples of N since 1970-01-01 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from privlake.functions.columns import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(as_column(ts))


def period_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long epoch-aligned period holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    m = epoch_micros(ts)
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_timestamp_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal read as UTC, whatever the session zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(MICROS_PER_SECOND)
