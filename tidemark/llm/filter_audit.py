"""How filters interact: what each one removes in every order in which they may run.

Documents that fail the same filters in the same part of the corpus are
one cell with counts, so there are at most ``2**filters`` cells a part.  Each cell
is folded along every order of the filters, which says for each step what happens
to its documents.  The steps of all cells are then added up place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: Column, valued: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step, with counts of rows.

    ``filters`` maps one letter to the condition under which a row fails;
    ``valued`` maps the names of further counts to conditions on the removed rows.
    A condition that is NULL doesn't hold, and the NULL part is the empty string.

    The columns are ``part``, ``filter_order``, ``step``, and for the filter of
    that step: ``kept`` after it, ``removed`` by it, ``redundant`` (rows that fail it
    but were removed before), ``unique_fails`` (rows that fail no other),
    one count for each of ``valued``, and ``shapley``: what the filter removes in
    all orders together.  Without rows the result is empty.
    """
    letters = list(filters)
    failing = F.concat(*[F.when(condition, F.lit(letter)).otherwise("") for letter, condition in filters.items()])
    cells = (
        rows.select(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            failing.alias("failing"),
            *[F.coalesce(condition, F.lit(False)).alias(name) for name, condition in valued.items()],
        )
        .groupBy("part", "failing")
        .agg(F.count(F.lit(1)).alias("size"), *[F.count_if(F.col(name)).alias(name) for name in valued])
    )
    counts = ["kept", "removed", "redundant", "unique_fails", *valued]
    steps_type = f"array<struct<{', '.join(f'{name}: long' for name in counts)}>>"
    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations(letters)])

    def counted(condition: Column, name: str, of: str = "size") -> Column:
        return F.when(condition, F.col(of)).otherwise(F.lit(0)).cast("long").alias(name)

    def step(state: Column, letter: Column) -> Column:
        fails, before = F.contains(F.col("failing"), letter), state.gone
        removed = fails & ~before
        result = F.struct(
            counted(~fails & ~before, "kept"),
            counted(removed, "removed"),
            counted(fails & before, "redundant"),
            counted(F.col("failing") == letter, "unique_fails"),
            *[counted(removed, name, name) for name in valued],
        )
        return F.struct((before | fails).alias("gone"), F.concat(state.steps, F.array(result)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(steps_type).alias("steps"))
    folded = F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state.steps)))

    def added(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.struct(*[(x[name] + y[name]).alias(name) for name in counts]))

    # a part has at most 2**filters cells
    merged = cells.select("part", folded.alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("cells"))
    total = F.aggregate(F.slice("cells", 2, 2 ** len(letters)), F.col("cells")[0], added)
    placed = merged.select("part", F.posexplode(total).alias("place", "found")).select(
        "part",
        orders[F.floor(F.col("place") / len(letters)).cast("int")].alias("letters"),
        (F.col("place") % len(letters) + 1).alias("step"),
        "found.*",
    )
    own = placed.withColumn("letter", F.element_at("letters", F.col("step")))
    shares = own.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return own.join(shares, ["part", "letter"]).select(
        "part", F.array_join("letters", "").alias("filter_order"), "step", *counts, "shapley"
    )


def first_of_equal_texts(rows: DataFrame, id_column: str, digest: str) -> DataFrame:
    """``rows`` with a column ``is_first``: no row with a smaller id has the same ``digest``.

    Joined by id as well, so that a text with many copies doesn't end up in one task.
    """
    firsts = rows.groupBy(F.col(digest).alias("first_digest")).agg(F.min(id_column).alias("first_id"))
    same = F.col(id_column).eqNullSafe(F.col("first_id")) & (F.col(digest) == F.col("first_digest"))
    joined = rows.join(firsts, same, "left")
    return joined.withColumn("is_first", F.col("first_digest").isNotNull()).drop("first_id", "first_digest")
