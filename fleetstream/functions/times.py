"""Strict parsing of report times and zone-independent calendar arithmetic.

Spark's casts accept more than the feed's formats (a `Z` suffix, a space
for `T`, one-digit months, three fraction digits for a six-digit pattern),
so each parser first checks the exact shape with an anchored pattern and
only then casts. The cast itself rejects impossible dates (February 30)
and hour 24, which yields null through `try_cast`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd'T'HH:mm:ss with ASCII digits and nothing around it; `$` would let a final newline pass.
_SECONDS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
POSITION_TIME_PATTERN = "^" + _SECONDS + r"\z"
UPDATE_TIME_PATTERN = "^" + _SECONDS + r"\.[0-9]{6}\z"
STORED_UPDATE_TIME_PATTERN = "^" + _SECONDS + r"(\.[0-9]{1,6})?\z"
# Date and time with a fraction of any length or none, as two groups.
WIDE_TIME_PATTERN = "^(" + _SECONDS + r")(?:\.([0-9]{1,9}))?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _guarded_ntz(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_position_time(text: Column) -> Column:
    """`yyyy-MM-dd'T'HH:mm:ss` as TIMESTAMP_NTZ; anything else gives null."""
    return _guarded_ntz(text, POSITION_TIME_PATTERN)


def parse_update_time(text: Column) -> Column:
    """`yyyy-MM-dd'T'HH:mm:ss.SSSSSS` (exactly six digits) as TIMESTAMP_NTZ."""
    return _guarded_ntz(text, UPDATE_TIME_PATTERN)


def parse_stored_update_time(text: Column) -> Column:
    """Update time as stored in the indices: one to six fraction digits, or none."""
    return _guarded_ntz(text, STORED_UPDATE_TIME_PATTERN)


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_day(ts: Column) -> Column:
    """Calendar day of a TIMESTAMP in UTC, whatever the session time zone."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A TIMESTAMP truncated to its hour in UTC, whatever the session time zone."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def ntz_micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one TIMESTAMP_NTZ to another, with no zone involved."""
    return F.timestamp_diff("MICROSECOND", start, end)


def ntz_seconds_floor(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down (so -0.5 s gives -1)."""
    micros = ntz_micros_between(start, end)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("long")
