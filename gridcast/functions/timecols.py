"""Time-key expressions.

All series timestamps are zone-less wall time (``TIMESTAMP_NTZ``).  The time
dimension numbers hours 1..24 as *hour ending*, so hour 24 of a day is 00:00 of
the next day; every later step uses the day and hour of that timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_ending_ts(day, hour_ending) -> Column:
    """``day`` plus ``hour_ending`` hours as TIMESTAMP_NTZ (hour 24 -> next day 00:00)."""
    return F.timestamp_add(
        "HOUR", _c(hour_ending).cast("int"), _c(day).cast("timestamp_ntz"))


def ts_day(ts) -> Column:
    return _c(ts).cast("date")


def ts_hour(ts) -> Column:
    return F.hour(_c(ts)).cast("int")


def weekday0(ts) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(ts)).cast("int")


def month_of(ts) -> Column:
    return F.month(_c(ts)).cast("int")


def month_start(ts) -> Column:
    """First day of the month of ``ts`` as DATE (no time zone involved)."""
    d = _c(ts).cast("date")
    return F.make_date(F.year(d), F.month(d), F.lit(1))


def year_of(ts) -> Column:
    return F.year(_c(ts)).cast("int")


def utc_date(instant) -> Column:
    """Calendar date in UTC of a zoned TIMESTAMP, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(instant)) / F.lit(86_400_000_000)).cast("int"))


def hour_end_utc_micros(day, hour_ending) -> Column:
    """Microseconds since epoch of ``day + hour_ending`` read as UTC wall time."""
    return (F.unix_date(_c(day)).cast("long") * 86_400
            + _c(hour_ending).cast("long") * 3_600) * 1_000_000


def round_even(c) -> Column:
    """Round to whole units, ties to even (0.5 -> 0, 1.5 -> 2, -2.5 -> -2)."""
    return F.bround(_c(c), 0)


def run_stamp(run_date) -> Column:
    """Two-digit day, month and year of a run date (2021-11-02 -> '021121')."""
    return F.date_format(_c(run_date), "ddMMyy")
