"""Event times written as ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EVENT_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?\z"
)


def parse_event_time(raw: Column | str) -> Column:
    """Timestamp without time zone (UTC wall clock), or null.

    The text must be exactly ``yyyy-MM-dd HH:mm:ss``, optionally followed by a
    dot and one to six fraction digits, and must name a real time (no
    February 30th, no hour 24). The result does not depend on the session
    time zone.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw

    def part(pos: int, n: int) -> Column:
        return F.substring(raw, pos, n).cast("int")

    seconds = F.substring(raw, 18, 9).cast("decimal(8,6)")
    return F.when(
        raw.rlike(_EVENT_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds
        ),
    )
