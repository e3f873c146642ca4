"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def upper_trim(col: Column | str) -> Column:
    """Outer spaces removed, upper case (codes, statuses, states)."""
    return F.upper(F.trim(_c(col)))


def title_words(col: Column | str) -> Column:
    """Outer spaces removed; each space-separated word capitalised, rest lower.

    Words split on spaces only, so ``OB/GYN`` becomes ``Ob/gyn``.
    """
    return F.initcap(F.trim(_c(col)))


def is_blank(col: Column | str) -> Column:
    """True for NULL, empty or spaces-only text."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == F.lit(""))
