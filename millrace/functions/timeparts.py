"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
These helpers work on microseconds since the epoch instead, so a report's
days and hours are UTC whatever the session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: str | Column, unit_micros: int) -> Column:
    """Truncate an instant to a whole number of ``unit_micros`` since the epoch."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(unit_micros)) * F.lit(unit_micros))


def utc_minute(ts: str | Column) -> Column:
    return utc_floor(ts, MICROS_PER_MINUTE)


def utc_hour(ts: str | Column) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_SECOND))


def parse_utc(text: str | Column, pattern: str) -> Column:
    """Parse wall-clock text as UTC: a '+0000' offset is appended and parsed.

    ``pattern`` describes the text without zone; null when it does not fit.
    """
    return F.try_to_timestamp(F.concat(_c(text), F.lit(" +0000")), F.lit(pattern + " Z"))
