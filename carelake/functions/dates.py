"""Date and age expressions.

All of them work on UTC instants with integer arithmetic, so results do not
depend on the session time zone and stay exact for stays and ages alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_JULIAN_YEAR = 31_557_600  # 365.25 days


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounded toward minus infinity (exact for long inputs)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(_col(ts)), SECONDS_PER_DAY).cast("int"))


def parse_timestamp(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text as a time; unreadable text is an error (ANSI behaviour)."""
    return F.to_timestamp(_col(text), F.lit(fmt))


def parse_timestamp_lenient(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text as a time; unreadable text gives null."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


MESSAGE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d+)?Z)$"


def parse_message_time(text: Column | str) -> Column:
    """Parse a message time: ``yyyy-MM-dd HH:mm:ss`` or ISO form with ``T``,
    an optional fraction and ``Z``. Both are UTC; anything else gives null.

    Only those two shapes are let through; the plain form gets an explicit
    ``Z`` so the result does not depend on the session time zone.
    """
    t = _col(text)
    zoned = F.when(t.endswith("Z"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(MESSAGE_TIME_PATTERN), zoned.try_cast("timestamp"))


def window_end(ts: Column | str, size_seconds: int) -> Column:
    """End of the epoch-aligned, half-open tumbling window of ``size_seconds`` holding ``ts``."""
    size = size_seconds * 1_000_000
    start = floor_div(F.unix_micros(_col(ts)), size) * F.lit(size)
    return F.timestamp_micros(start + F.lit(size))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, rounded down (23:00 -> 01:00 is 0,
    minus two hours is -1). Null when either end is null."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return floor_div(diff, MICROS_PER_DAY).cast("int")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """UTC midnights crossed: date of end minus date of start (23:00 -> 01:00 is 1)."""
    return F.datediff(utc_date(end), utc_date(start))


def age_completed(dob: Column | str, end: Column | str) -> Column:
    """Completed years from dob to end: the year difference, less one when the
    end's (month, day) comes before the birthday's. No cap."""
    b, e = utc_date(dob), utc_date(end)
    before_birthday = (F.month(e) < F.month(b)) | (
        (F.month(e) == F.month(b)) & (F.dayofmonth(e) < F.dayofmonth(b))
    )
    return (F.year(e) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_julian(dob: Column | str, dod: Column | str) -> Column:
    """Seconds from dob to dod divided by 365.25 days, truncated toward zero."""
    seconds = (F.unix_micros(_col(dod)) - F.unix_micros(_col(dob))) / F.lit(1_000_000)
    return (seconds / F.lit(SECONDS_PER_JULIAN_YEAR)).cast("int")


def age_at_admission(dob: Column | str, admit: Column | str) -> Column:
    """Calendar days from the birth date to the admission date, over 365."""
    return (F.datediff(utc_date(admit), utc_date(dob)) / F.lit(365)).cast("double")
