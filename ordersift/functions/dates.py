"""Parsing order dates written in several text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-date formats, tried in this order: (whole-text pattern, Spark pattern).
# Year-month-day with dashes, day/month/year with slashes, month-day-year with dashes;
# day and month take one or two digits, the year exactly four.
DATE_FORMATS = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
]


def parse_mixed_date(col: Column | str, formats: list[tuple[str, str]] = DATE_FORMATS) -> Column:
    """The date named by the first format that matches the whole text and a real day.

    Text that matches no format, or names an impossible day such as 31/02/2024, gives
    null.  ``try_to_date`` keeps ANSI mode from failing the job on bad input, and the
    whole-text pattern rejects padding and two-digit years before parsing.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.when(c.rlike(rx), F.try_to_date(c, fmt)) for rx, fmt in formats])


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
