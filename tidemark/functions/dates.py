"""Date parsing and time-zone independent date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text date is accepted only in this shape (4-digit year, 1- or 2-digit
# month and day); the parser alone would also accept e.g. a 3-digit month.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

_MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text (outer spaces ignored) into a date.

    Anything else - other layouts, impossible dates such as 2024-02-30,
    empty text or NULL - becomes NULL instead of failing the job under ANSI
    mode.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(
        trimmed.rlike(ISO_DATE_SHAPE), F.try_to_date(trimmed, "yyyy-M-d")
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / _MICROS_PER_DAY).cast("int"))


def days_to_utc_date(start: Column | str, ts: Column | str) -> Column:
    """Whole days from the date ``start`` to the UTC date of instant ``ts``."""
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(utc_date(ts), s)
