"""Date parsing, formatting and calendar columns.

All functions return Columns built from Spark's own date functions, so they
run inside whole-stage code generation.  Parsing uses the ``try_`` variants:
a malformed value becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "dd-MM-yyyy"
MONTH_FIRST = "M/d/yyyy"
ISO = "yyyy-MM-dd"

# Offset of the exchange's local time from UTC, in seconds (UTC+05:30).
EXCHANGE_UTC_OFFSET_SECONDS = 5 * 3600 + 30 * 60

_MICROS_PER_DAY = 86_400 * 1_000_000


def parse_period(col: Column | str) -> Column:
    """Month text as ``M/d/yyyy`` when it holds a slash, else ISO ``yyyy-MM-dd``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.contains("/"), F.try_to_date(c, MONTH_FIRST)).otherwise(F.try_to_date(c, ISO))


def local_date(ts: Column | str, offset_seconds: int = EXCHANGE_UTC_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant at a fixed UTC offset.

    Computed from epoch microseconds, so the result does not depend on the
    session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor((F.unix_micros(c) + F.lit(offset_seconds * 1_000_000)) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def is_month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.dayofmonth(c) == 1
