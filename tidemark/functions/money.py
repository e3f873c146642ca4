"""Exact money arithmetic on dollar amounts with at most two decimals.

Amounts arrive as doubles.  Summing doubles and rounding the result is not
exact (``round(1.005, 2)`` depends on the binary value), so every amount is
turned into whole cents first, sums and counts are integers, and a mean or a
ratio is rounded half away from zero with exact integer division.  Results go
back to doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(amount: Column | str) -> Column:
    """Whole cents of a dollar amount (NULL stays NULL)."""
    return F.round(_c(amount) * 100).cast("long")


def cents_to_amount(cents_col: Column | str) -> Column:
    """Dollars as a double from whole cents.

    Exact (one correctly rounded division) for totals below 2**53 cents, about
    90 trillion dollars.
    """
    return _c(cents_col).cast("double") / 100.0


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative decimals ``a`` and positive ``b``."""
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def half_up_units(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` in units of ``10**-places``, rounded half away from zero.

    ``num`` and ``den`` are integral.  Runs on 38-digit decimals, so it
    neither overflows nor rounds twice.  NULL when either side is NULL or
    ``den`` is 0.
    """
    n = _c(num).cast(_WIDE) * F.lit(10**places).cast(_WIDE)
    d = _c(den).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    magnitude = _floor_div(F.abs(n) * two + F.abs(d), F.abs(d) * two)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed)


def _units_to_double(units: Column, places: int) -> Column:
    """A count of ``10**-places`` units as the nearest double (one rounding)."""
    if not 0 <= places <= 6:
        raise ValueError("places must be between 0 and 6")
    return (units / F.lit(10**places).cast(_WIDE)).cast("double")


def half_up_quotient(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double."""
    return _units_to_double(half_up_units(num, den, places), places)


def sum_amount(cents_sum: Column | str) -> Column:
    """Dollar total from a sum of cents (already exact to two places)."""
    return cents_to_amount(cents_sum)


def mean_amount(cents_sum: Column | str, count: Column | str) -> Column:
    """Mean in dollars rounded half up to two places, from a cents sum and a count."""
    return _units_to_double(half_up_units(cents_sum, count, 0), 2)
