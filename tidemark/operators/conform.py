"""Cleaning rules and star enrichment.

Rules are data: a :class:`RowRule` names the condition a row must meet; the
first rule a row breaks is its reject reason.  Enrichment left-joins a fact
to any number of keyed dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A named condition a valid row satisfies."""

    name: str
    condition: Column


def all_rules(rules: Sequence[RowRule]) -> Column:
    """True when every rule holds (a NULL condition counts as broken)."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & F.coalesce(rule.condition, F.lit(False))
    return cond


def first_broken_rule(rules: Sequence[RowRule]) -> Column:
    """Name of the first rule the row breaks, NULL when it breaks none."""
    expr = None
    for rule in rules:
        broken = ~F.coalesce(rule.condition, F.lit(False))
        expr = F.when(broken, F.lit(rule.name)) if expr is None else expr.when(broken, F.lit(rule.name))
    return expr if expr is not None else F.lit(None).cast("string")


def keep_valid(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    return df.where(all_rules(rules))


def rejected(df: DataFrame, rules: Sequence[RowRule], reason_column: str = "reject_reason") -> DataFrame:
    return df.withColumn(reason_column, first_broken_rule(rules)).where(
        F.col(reason_column).isNotNull()
    )


@dataclass(frozen=True)
class Dimension:
    """A keyed dimension for :func:`enrich`.

    ``frame`` must hold at most one row per non-NULL ``key`` value and have
    no column names in common with the fact other than ``key``.  ``hot_keys``
    lists key values that carry a large share of the fact rows (see
    :func:`hot_keys`); their fact rows are spread over ``salts`` join tasks.
    A ``small`` dimension is sent whole to every executor, so the fact stays
    where it is, hot keys or not; see :func:`fits_broadcast`.
    """

    frame: DataFrame
    key: str
    hot_keys: tuple = ()
    salts: int = 32
    small: bool = False


SALT = "_join_salt"

# Some 200 MB of names, cities and codes in memory.
BROADCAST_ROWS = 1_000_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a dimension of so many rows can be ``small``.

    The optimizer guesses sizes from files, and then moves a large fact through a
    shuffle for a dimension just over its threshold.  Counting the rows of a
    Parquet table reads only its footers.
    """
    return rows.count() <= BROADCAST_ROWS


def hot_keys(fact: DataFrame, key: str, share: float = 0.01) -> list:
    """Key values holding more than ``share`` of the fact's rows.

    Two aggregations over the key column alone (partial counts combine
    map-side); at most ``1 / share`` values come back to the driver.
    """
    total = fact.count()
    if total == 0:
        return []
    counts = (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > F.lit(share * total))
    )
    return [r[0] for r in counts.select(key).collect()]


def salted_left_join(fact: DataFrame, dim: Dimension, spread_by: str) -> DataFrame:
    """Left join that splits each hot key's fact rows over ``dim.salts`` tasks.

    Fact rows of a hot key get a salt from a hash of ``spread_by``; the
    dimension row of a hot key is repeated once per salt (a bounded copy: one
    row per hot key and salt).  Other keys join with salt 0.
    """
    hot = list(dim.hot_keys)
    is_hot = F.col(dim.key).isin(hot)
    salted_fact = fact.withColumn(
        SALT,
        F.when(is_hot, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(dim.salts))).otherwise(F.lit(0)),
    )
    salted_dim = dim.frame.withColumn(
        SALT,
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(dim.salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return salted_fact.join(salted_dim, on=[dim.key, SALT], how="left").drop(SALT)


def enrich(fact: DataFrame, dimensions: Sequence[Dimension], spread_by: str | None = None) -> DataFrame:
    """Left-join ``fact`` to each dimension on its key.

    Orphan facts keep NULL attributes; NULL keys match nothing.  A join hint is
    given for ``small`` dimensions only: else the optimizer and adaptive execution pick a broadcast only when
    the dimension's measured size is under the broadcast threshold, and split
    skewed key partitions at run time.  Dimensions with known ``hot_keys``
    are joined with :func:`salted_left_join`, spreading by ``spread_by``.
    """
    out = fact
    for dim in dimensions:
        if dim.small:
            out = out.join(F.broadcast(dim.frame), on=dim.key, how="left")
        elif dim.hot_keys and spread_by is not None:
            out = salted_left_join(out, dim, spread_by)
        else:
            out = out.join(dim.frame, on=dim.key, how="left")
    return out
