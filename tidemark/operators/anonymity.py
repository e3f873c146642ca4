"""Groups made coarser until each covers enough individuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coarsening_levels(groups: DataFrame, size: str, k: int, levels: Sequence[Sequence[str]]) -> DataFrame:
    """``groups`` with the first ``level`` at which at least ``k`` individuals share its columns.

    ``groups`` has one row per combination and its number of individuals in
    ``size``.  Each of ``levels`` names the columns compared there, NULL being a value
    like others.  Groups placed at one level no longer count at the next.  Groups
    that no level can hide have level NULL.
    """
    placed = groups.withColumn("level", F.lit(None).cast("int"))
    for number, columns in enumerate(levels):
        together = Window.partitionBy(*columns)
        left = F.sum(F.when(F.col("level").isNull(), F.col(size))).over(together)
        placed = placed.withColumn("level", F.coalesce("level", F.when(left >= k, F.lit(number))))
    return placed
