"""Wall-clock time arithmetic that does not depend on the session time zone.

Order times are ``TIMESTAMP_NTZ``.  Spark's ``timestampdiff`` and
``date_format`` pass such values through the session zone and shift those that
fall into a daylight-saving gap, so differences here are taken as day-time
intervals and text comes from the string cast, both zone-free.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def exact_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as ``DECIMAL(20,6)``, exact to the microsecond."""
    interval = (_col(later) - _col(earlier)).cast("interval second")
    return interval.cast("decimal(20,6)")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    return exact_seconds_between(later, earlier).cast("bigint")


def epoch_millis(c: str | Column) -> Column:
    """Whole milliseconds since 1970-01-01 00:00:00 of a wall-clock time read as UTC."""
    seconds = exact_seconds_between(c, F.expr(EPOCH_NTZ))
    return F.floor(seconds * 1000).cast("bigint")


def wall_clock_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a ``TIMESTAMP_NTZ``, fractions dropped."""
    return F.substring(_col(c).cast("string"), 1, 19)


def instant_to_wall_clock(c: str | Column) -> Column:
    """The UTC wall-clock time (``TIMESTAMP_NTZ``) of an instant (``TIMESTAMP``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(EPOCH_NTZ))


def wall_clock_to_instant(c: str | Column) -> Column:
    """The instant (``TIMESTAMP``) of a wall-clock time read as UTC."""
    seconds = exact_seconds_between(c, F.expr(EPOCH_NTZ))
    return F.timestamp_micros((seconds * 1000000).cast("bigint"))


def backdate_create_time(status: str | Column, update_time: str | Column, minutes: str | Column) -> Column:
    """Creation time of a fed order: the update time if unpaid, else ``minutes`` earlier."""
    st, up = _col(status), _col(update_time)
    mins = _col(minutes) if isinstance(minutes, (str, Column)) else F.lit(minutes)
    return F.when(st == "unpaid", up).otherwise(F.timestamp_add("MINUTE", -mins, up))
