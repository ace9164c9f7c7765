"""Parsing of minute-precision payment times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy/MM/dd HH:mm, digits exactly as wide as the pattern, and nothing after it.
MINUTE_TIME_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def parse_minute_time(c: str | Column) -> Column:
    """Parse ``yyyy/MM/dd HH:mm`` text into a ``timestamp_ntz``.

    Returns null for text of another shape or an impossible date or time
    (2026/02/30, 25:00). Needs no session time zone.
    """
    s = F.col(c) if isinstance(c, str) else c
    ok = s.rlike(MINUTE_TIME_PATTERN)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    made = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)
    )
    return F.when(ok, made)


def is_minute_time(c: str | Column) -> Column:
    """True when the text is a valid ``yyyy/MM/dd HH:mm`` time."""
    return parse_minute_time(c).isNotNull()


def ntz_seconds(c: str | Column) -> Column:
    """Seconds from 1970 of a time without zone, the same in any session zone."""
    time = F.col(c) if isinstance(c, str) else c
    day = F.to_date(time)
    return F.unix_date(day).cast("long") * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60 + F.second(time)
