"""Grouped summaries with exact money measures.

A :class:`Measure` is a set of partial aggregates plus a final expression over
them.  Partials are sums and counts of integers (amounts in cents), so Spark's
partial/final hash aggregation combines them exactly on the map side before
the shuffle; rounding happens once, in the final projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import cents, cents_to_amount, half_up_quotient, mean_amount


@dataclass(frozen=True)
class Measure:
    """One output column: aggregate ``partials`` and a ``final`` expression."""

    name: str
    partials: tuple[tuple[str, Column], ...]
    final: Column


def _p(name: str, suffix: str) -> str:
    return f"__{name}__{suffix}"


def row_count(name: str) -> Measure:
    return Measure(name, ((_p(name, "n"), F.count(F.lit(1))),), F.col(_p(name, "n")))


def count_where(name: str, condition: Column) -> Measure:
    """Rows where ``condition`` is true (0, never NULL)."""
    return Measure(name, ((_p(name, "n"), F.count_if(condition)),), F.col(_p(name, "n")))


def distinct_count(name: str, column: str) -> Measure:
    """Exact number of distinct non-NULL values."""
    return Measure(
        name, ((_p(name, "d"), F.count_distinct(F.col(column))),), F.col(_p(name, "d"))
    )


def money_sum(name: str, column: str) -> Measure:
    """Exact sum of a 2-place amount, NULLs skipped, NULL when all are NULL."""
    return Measure(
        name, ((_p(name, "c"), F.sum(cents(column))),), cents_to_amount(_p(name, "c"))
    )


def money_sum_or_zero(name: str, column: str, where: Column | None = None) -> Measure:
    """Exact sum over rows matching ``where``; 0.0 when there are none."""
    amount = cents(column) if where is None else F.when(where, cents(column))
    return Measure(
        name,
        ((_p(name, "c"), F.sum(amount)),),
        cents_to_amount(F.coalesce(F.col(_p(name, "c")), F.lit(0))),
    )


def money_mean(name: str, column: str) -> Measure:
    """Mean of non-NULL amounts, rounded half up to 2 places."""
    return Measure(
        name,
        ((_p(name, "c"), F.sum(cents(column))), (_p(name, "n"), F.count(column))),
        mean_amount(_p(name, "c"), _p(name, "n")),
    )


def maximum(name: str, column: str) -> Measure:
    return Measure(name, ((_p(name, "m"), F.max(column)),), F.col(_p(name, "m")))


def money_ratio(name: str, numerator: Measure, denominator: Measure, places: int = 4) -> Measure:
    """Ratio of two :func:`money_sum` measures, rounded half up.

    0.0 when the denominator total is 0; NULL when either total is NULL.  The
    partials of both inputs must also be part of the same summary.
    """
    num = F.col(_p(numerator.name, "c"))
    den = F.col(_p(denominator.name, "c"))
    final = (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.lit(0.0))
        .otherwise(half_up_quotient(num, den, places))
    )
    return Measure(name, (), final)


def count_ratio(name: str, numerator: Measure, denominator: Measure, places: int = 4) -> Measure:
    """Ratio of two count measures, rounded half up; NULL when the denominator is 0."""
    return Measure(
        name, (), half_up_quotient(numerator.final, denominator.final, places)
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Group by ``keys`` (NULL is a group of its own) and compute ``measures``."""
    partials = _unique_partials(measures)
    grouped = df.groupBy(*keys).agg(*partials)
    return grouped.select(*keys, *[m.final.alias(m.name) for m in measures])


def _unique_partials(measures: Sequence[Measure]) -> list[Column]:
    seen: dict[str, Column] = {}
    for m in measures:
        for name, expr in m.partials:
            seen.setdefault(name, expr.alias(name))
    return list(seen.values())


def rollup_summary(
    df: DataFrame,
    keys: Sequence[str],
    level_names: Sequence[str],
    measures: Sequence[Measure],
    level_column: str = "grouping_level",
) -> DataFrame:
    """Summaries at every prefix of ``keys``, from all keys down to the grand total.

    ``level_names[i]`` names the level that keeps the first ``len(keys) - i``
    keys.  A NULL data value stays a group of its own at every level; the
    level column tells a subtotal from a NULL value.  Distinct counts are
    computed per level, never added up.
    """
    if len(level_names) != len(keys) + 1:
        raise ValueError("rollup_summary needs one level name per key, plus the grand total")
    partials = _unique_partials(measures)
    gid = F.grouping_id(*keys)
    level = None
    for dropped, label in enumerate(level_names):
        # grouping_id has a 1 bit for every rolled-up key (last key = bit 0).
        code = (1 << dropped) - 1
        level = (F.when(gid == code, F.lit(label)) if level is None
                 else level.when(gid == code, F.lit(label)))
    grouped = df.rollup(*keys).agg(level.alias(level_column), *partials)
    return grouped.select(level_column, *keys, *[m.final.alias(m.name) for m in measures])


def ordered_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a summary for presentation: ascending by its keys, NULL groups first.

    Only for display or export; stored tables are not sorted (a global sort is
    a range shuffle the writers do not need).
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
