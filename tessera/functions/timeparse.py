"""Strict text-to-time parsing.

A text parses only when the whole text has the expected layout *and* names a
real calendar date and time.  The layout is checked with an anchored regular
expression and the calendar with ``try_to_timestamp`` (NULL instead of an
error under ANSI mode), so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_midnight(day: str | _dt.date, after: int = 0) -> Column:
    """Midnight UTC of ``day`` plus ``after`` days, whatever the time zone of the machine."""
    day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(f"{day + _dt.timedelta(days=after)}T00:00:00Z").cast("timestamp")

# Layout of click and ledger times: yyyy-MM-dd HH:mm:ss, nothing else.
SECONDS_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Layout of retail invoice dates: d/M/yyyy H:mm with one- or two-digit day,
# month and hour and two-digit minutes.
RETAIL_LAYOUT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
RETAIL_FORMAT = "d/M/yyyy H:mm"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict(c, layout: str, fmt: str) -> Column:
    """Timestamp of ``c`` when it matches ``layout`` exactly and is a real time, else NULL."""
    c = _col(c)
    return F.when(c.rlike(layout), F.try_to_timestamp(c, F.lit(fmt)))


def parse_seconds(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a UTC timestamp, NULL when it does not parse.

    Every field of the pattern but the year has a fixed width and the
    separators are literals, so a 19-character text that the strict parser
    accepts has exactly the layout; the length test replaces a regular
    expression on this hot path.
    """
    c = _col(c)
    return F.when(F.length(c) == 19, F.try_to_timestamp(c, F.lit(SECONDS_FORMAT)))


def parse_retail(c) -> Column:
    """``d/M/yyyy H:mm`` text to a UTC timestamp, NULL when it does not parse."""
    return parse_strict(c, RETAIL_LAYOUT, RETAIL_FORMAT)


def date_key(c) -> Column:
    """A date or timestamp as an int ``yyyyMMdd`` key."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
