"""Browser-history expressions: WebKit times and URL domains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# WebKit times count microseconds from this instant (UTC).
WEBKIT_EPOCH = dt.datetime(1601, 1, 1)
MICROS_PER_SECOND = 1_000_000
# Text removed from every domain, wherever it occurs.
DOMAIN_STRIP = "www."


def webkit_seconds(micros: Column) -> Column:
    """Whole seconds since 1601, rounded down.

    ``micros - pmod(micros, 10^6)`` is a multiple of 64, so it is exact as a
    double and the division yields the exact whole number of seconds.
    """
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))
    return (whole / F.lit(MICROS_PER_SECOND)).cast("bigint")


def webkit_timestamp(micros: Column) -> Column:
    """A WebKit time as a UTC ``TIMESTAMP_NTZ`` truncated to the second.

    Computed as an offset from ``1601-01-01 00:00:00`` so the session time
    zone plays no part.
    """
    epoch = F.lit(WEBKIT_EPOCH.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", webkit_seconds(micros), epoch)


def webkit_micros(moment: dt.datetime) -> int:
    """The WebKit time of a UTC moment (whole seconds)."""
    delta = moment - WEBKIT_EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND


def in_webkit_range(micros: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= time < end`` on the raw microseconds, so it reaches the scan."""
    return (micros >= F.lit(webkit_micros(start))) & (micros < F.lit(webkit_micros(end)))


def url_domain(url: Column) -> Column:
    """Text after the first ``//`` up to the next ``/``, with every ``www.`` removed.

    Null when the URL is null or has no ``//``. Case, ports, user names and a
    query right after the host are kept.
    """
    start = F.instr(url, "//") + 2
    host = F.substring_index(F.substring(url, start, F.length(url)), "/", 1)
    return F.when(F.instr(url, "//") > 0, F.replace(host, F.lit(DOMAIN_STRIP), F.lit("")))
