"""Time expressions that never pass through the session time zone.

Readings carry naive local timestamps (``timestamp_ntz``). Spark's
``date_trunc`` casts its input to a zoned timestamp, which would shift clock
hours in zones with non-whole-hour offsets, so hours are rebuilt from their
calendar parts instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_2000 = "2000-01-01 00:00:00"


def clock_hour(ts: Column | str) -> Column:
    """The clock hour containing ``ts`` (minutes and seconds set to zero)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``YYYY-MM-DD HH:MM:SS`` text."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def hour_index(ts: Column) -> Column:
    """Whole clock hours since 1970-01-01 00:00 of the hour containing ``ts``.

    Built from the calendar date and hour of the naive timestamp, so daylight
    saving changes in the session zone cannot shift it (``timestamp_diff``
    casts through the session zone).
    """
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (both clock hours), zone-free."""
    return hour_index(end) - hour_index(start)


def hours_since(ts: Column | str, epoch: str = EPOCH_2000) -> Column:
    """Fractional hours from ``epoch`` (a midnight) to ``ts``, zone-free."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit(epoch[:10]).cast("date")).cast("double")
    seconds = F.date_part(F.lit("SECOND"), ts).cast("double")
    return days * 24.0 + F.hour(ts) + F.minute(ts) / 60.0 + seconds / 3600.0


def add_hours(ts: Column, hours: Column | int) -> Column:
    hours = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", hours, ts)


def cyclical(x: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of ``2 pi x / period``."""
    angle = x.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour of day, weekday (Monday = 0), month and day of year."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "hour_of_day": F.hour(ts).cast("int"),
        "weekday": F.weekday(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day_of_year": F.dayofyear(ts).cast("int"),
    }
