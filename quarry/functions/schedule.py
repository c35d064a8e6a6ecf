"""Flight schedule text (``dd/MM/yy`` dates, ``HH:mm`` times) as timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years are read as 2000 + yy.
CENTURY = 2000


def schedule_timestamp(date_text: Column, time_text: Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` from a date and an ``HH:mm`` time; null if either is null.

    Built from its parts, so the session time zone plays no part.
    """
    d = F.split(date_text, "/", -1)
    t = F.split(time_text, ":", -1)
    return F.try_make_timestamp_ntz(
        years=F.lit(CENTURY) + F.get(d, 2).try_cast("int"),
        months=F.get(d, 1).try_cast("int"),
        days=F.get(d, 0).try_cast("int"),
        hours=F.get(t, 0).try_cast("int"),
        mins=F.get(t, 1).try_cast("int"),
        secs=F.lit(0),
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes between two wall-clock times.

    Counted from days and minutes of the day: a difference of timestamps would
    gain or lose an hour where the session time zone changes its clocks.
    """
    minute = [(F.hour(t) * 60 + F.minute(t)).cast("bigint") for t in (start, end)]
    return F.date_diff(F.to_date(end), F.to_date(start)) * 1440 + minute[1] - minute[0]
