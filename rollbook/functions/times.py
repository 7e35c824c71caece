"""Column expressions for wall-clock timestamps, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catch-all alternative consumes any other input, so its replacement fails the timestamp cast.
_MONTH_FIRST_TIME_PATTERN = (
    r"(?s)\A(?:(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d?:\d\d?)\z|.*)"
)


def parse_submitted_at(text: Column | str) -> Column:
    """Parse a form timestamp like ``1/18/2023 9:10:58``, with optional zero-padding. Return null for invalid input."""
    return F.regexp_replace(text, _MONTH_FIRST_TIME_PATTERN, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )


def format_submitted_at(time: Column | str) -> Column:
    """Format a timestamp as the forms do, without zero-padding the month, day or hour.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps in a DST gap.
    """
    iso_text = F.call_function("string", time)
    return F.regexp_replace(iso_text, r"\A(\d+)-0?(\d+)-0?(\d+) 0?(\d+)", "$2/$3/$1 $4")


def timestamp_ntz_literal(time: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal that is unaffected by the session time zone."""
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 SECOND"))


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(time), "week")


def floor_to_interval(time: Column, minutes: int) -> Column:
    """Round a timestamp down to the start of its ``minutes``-long interval, with intervals aligned to midnight."""
    midnight = time.cast("date").cast("timestamp_ntz")
    interval = F.expr(f"INTERVAL {minutes:d} MINUTES")
    return midnight + interval * F.call_function("div", time - midnight, interval)
