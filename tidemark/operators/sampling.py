"""Exact-size reproducible samples per group, without sorting whole groups.

Every row gets a pseudo-random number ``u`` in [0, 1) from a 64-bit hash of
(seed, id).  A group of ``n`` rows keeps its ``k = max(1, ceil(fraction * n))``
rows with the smallest ``u``.  Sorting a whole group in one task would put a
hot group (one provider can hold a large share of all claims) on a single
executor, so the sample is drawn in two steps:

1. rows whose ``u`` is below a per-group threshold a few standard deviations
   above ``k / n`` become candidates - about ``k`` rows per group;
2. only the candidates are ranked; a group that (very rarely) got fewer than
   ``k`` candidates is ranked over all of its rows instead, so the result is
   always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RES = 2**53


def uniform_hash(seed: int, *cols: str):
    return (F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(_RES)) / float(_RES))


def sample_per_group(
    df: DataFrame,
    group: str,
    row_id: str,
    fraction: float,
    seed: int,
    count_column: str = "group_count",
) -> DataFrame:
    """``max(1, ceil(fraction * n))`` rows of each group, drawn without replacement.

    The same seed and input give the same sample.  Adds ``count_column``
    (the group's ``n``).
    """
    scored = df.withColumn("_u", uniform_hash(seed, row_id))
    sizes = (
        df.groupBy(group)
        .agg(F.count(F.lit(1)).alias(count_column))
        .withColumn("_k", F.greatest(F.lit(1), F.ceil(F.lit(fraction) * F.col(count_column))))
        .withColumn(
            "_p",
            F.least(
                F.lit(1.0),
                (F.col("_k") + F.sqrt(F.col("_k")) * 8 + 16) / F.col(count_column),
            ),
        )
    )
    scored = scored.join(sizes, group)
    candidates = scored.where(F.col("_u") < F.col("_p"))
    drawn = candidates.groupBy(group).agg(F.count(F.lit(1)).alias("_got"))
    short = sizes.join(drawn, group, "left").where(F.coalesce("_got", F.lit(0)) < F.col("_k")).select(group)
    extra = scored.join(short, group, "left_semi").where(F.col("_u") >= F.col("_p"))
    pool = candidates.unionByName(extra)
    w = Window.partitionBy(group).orderBy("_u", row_id)
    picked = pool.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col("_k"))
    return picked.drop("_u", "_k", "_p", "_rn")
