"""Session times. They are UTC throughout, and no result depends on the time zone of the cluster."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldfold.functions.values import as_column, as_number

# More digits than this are milliseconds or junk, not epoch seconds.
EPOCH_DIGITS = 10

# Month names as they are written in time literals such as '2020-jan-01 00:00:00'.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-([a-z]{3}|\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", re.ASCII
)


def parse_epoch_seconds(literal: str) -> int:
    """Turn '2020-jan-01 00:00:00' or '2020-01-01 00:00:00' into epoch seconds, whatever the locale."""
    match = _TIMESTAMP_PATTERN.fullmatch(literal.lower())
    if not match or not (match[2] in MONTHS or match[2].isdigit()):
        raise ValueError(f"{literal!r} is not a time like '2020-jan-01 00:00:00'")
    parts = [
        MONTHS.index(part) + 1 if part in MONTHS else int(part)
        for part in match.groups()
    ]
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp())


def as_seconds(text: Column | str) -> Column:
    """Read a ``time`` value as epoch seconds, or null if it is not usable."""
    return as_number(text, EPOCH_DIGITS)


def utc_timestamp(seconds: Column | str) -> Column:
    """Turn epoch seconds into a timestamp without a zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr(
        "INTERVAL 1 SECOND"
    ) * as_column(seconds)


def format_epoch_time(text: Column | str) -> Column:
    """Show a ``time`` value as 'yyyy-MM-dd HH:mm:ss'.

    This is a cast because ``date_format`` would move a time that the session's zone skips in spring.
    """
    return utc_timestamp(as_seconds(text)).cast("string")


def hour_start(timestamp: Column | str) -> Column:
    """Cut a timestamp without a zone to the hour; ``date_trunc`` would pass through the session's zone."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.expr("INTERVAL 1 HOUR") * F.hour(timestamp)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the calendar week."""
    return F.trunc(as_column(timestamp).cast("date"), "week")
