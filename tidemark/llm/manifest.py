"""Merkle manifest of a dataset: one root for all rows, and a witness for each.

Rows are the leaves of one tree per group, such as a source.  Every ``WIDTH``
consecutive nodes have one parent, until one node remains; the trees' roots are
in turn the leaves of a last tree, whose root stands for the dataset.  Digests are
SHA-256 in hex, and a parent is the digest of its children's, concatenated.

Tasks append the leaves of aligned blocks one after the other.  While a subtree is
open, the rows below it hold partial witnesses; completing a run of siblings extends
them.  The roots of the blocks are appended in the same way, and extend the
witnesses of all rows in their blocks, until each tree has a single block.  So no
task ever holds more than a block, whatever share of the rows a group has.

Siblings have most of their witness in common, so it is kept once for ``WIDTH`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import working_table

WIDTH = 16  # children of a node
HEIGHT = 3  # levels of a block, which has WIDTH**HEIGHT leaves
BLOCK = WIDTH**HEIGHT
DIGEST = 64  # characters
STEPS = "array<struct<place: int, digests: string>>"  # the runs above a node, and its or its ancestor's place in each


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value after its length in bytes and a colon, and NULL as a dash."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))


def merkle_witnesses(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``subroot``, the dataset's ``root`` and a ``witness``.

    ``leaves`` has the columns ``tree``, ``id`` and ``leaf``, a digest; any others
    are kept, except that ``position`` is replaced by the leaf's place in its tree.
    Leaves are in order of ``id``, NULL first, then of ``leaf``; repeated rows
    are leaves of their own.  Trees are in order of their names, NULL first, which
    is a tree like any other.  A witness lists the digests ``left`` and ``right``
    of the nodes from the leaf up to the root; a lone leaf has none.  Without
    rows the result is empty.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    placed = ranked(named, ["id", "leaf"])
    inner = _appended(placed.select("tree", "position", F.col("leaf").alias("digest")))
    subroots = inner[-1].where("run = 0").select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest"))
    trees = ranked(subroots, ["id"])
    outer = _appended(trees.select("tree", "position", "digest"))

    upper = outer[-1].withColumns({"subroot": F.lit(""), "whole": F.col("root")})
    for lower in outer[-2::-1]:
        upper = _extended(lower, upper)
    spots = trees.select(F.col("id").alias("name"), F.col("position").alias("spot"), F.col("digest").alias("subroot"))
    last = inner[-1].join(spots, F.col("tree") == F.col("name")).drop("root", "name").withColumnRenamed("tree", "own")
    upper = _extended(last.withColumns({"tree": F.lit(""), "block": F.col("spot")}), upper.drop("subroot"))
    upper = upper.drop("tree", "spot").withColumnRenamed("own", "tree")
    for lower in inner[-2::-1]:
        upper = _extended(lower, upper)

    above = upper.select("tree", "run", "steps", "subroot", F.col("whole").alias("root"))
    found = placed.withColumn("run", F.floor(F.col("position") / WIDTH)).join(above, ["tree", "run"])
    witness = F.transform(
        _placed("steps", F.col("position")),
        lambda step: F.struct(
            F.substring(step.digests, F.lit(1), step.place * DIGEST).alias("left"),
            F.substring(step.digests, (step.place + 1) * DIGEST + 1, F.lit(WIDTH * DIGEST)).alias("right"),
        ),
    )
    name = F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1))
    return found.withColumns({"witness": witness, "tree": name}).drop("run", "steps")


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` within their ``tree``, from 0.

    Rows are dealt into ranges and counted, so that a large tree is numbered by
    many tasks.
    """
    parts = working_table(
        rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "manifest-ranges"
    )
    counts = parts.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("tree").orderBy("part")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    numbered = parts.withColumn("position", within).join(counts.select("tree", "part", before.alias("before")), ["tree", "part"])
    return working_table(
        numbered.withColumn("position", F.col("position") + F.col("before") - 1).drop("part", "before"), "manifest-rows"
    )


def _appended(nodes: DataFrame) -> list[DataFrame]:
    """The runs of leaves with their witnesses within blocks, then those of the blocks' roots, and so on.

    Each frame has the columns ``tree``, ``block``, ``run``, ``steps`` and
    ``root``, the last one being the block's.
    """
    rounds = []
    while not rounds or not rounds[-1].where("block > 0").isEmpty():
        if rounds:
            nodes = rounds[-1].where(F.col("run") % (BLOCK // WIDTH) == 0).select("tree", F.col("block").alias("position"), F.col("root").alias("digest"))
        block = F.floor(F.col("position") / BLOCK)
        large = nodes.where(F.col("position") == BLOCK).select("tree", F.lit(True).alias("large"))
        ordered = (
            nodes.join(large, "tree", "left")
            .select("tree", block.alias("block"), "position", "digest", F.coalesce("large", F.lit(False)).alias("large"))
            .repartition("tree", "block")
            .sortWithinPartitions("tree", "block", "position")
        )
        schema = f"tree string, block long, run long, steps {STEPS}, root string"
        rounds.append(working_table(ordered.mapInArrow(_append_all, schema), "manifest-runs"))
    return rounds


def _placed(steps: str, position: Column) -> Column:
    """The runs above the node at ``position``, given its own run, whose place is still open, and those above it."""
    place = (position % WIDTH).cast("int")
    return F.transform(steps, lambda step: F.struct(F.coalesce(step.place, place).alias("place"), step.digests))


def _extended(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """The witnesses of ``lower``, extended by those of its blocks in ``upper``."""
    above = upper.select("tree", F.col("run").alias("parent"), F.col("steps").alias("above"), *[c for c in ("subroot", "whole") if c in upper.columns])
    joined = lower.drop("root").withColumn("parent", F.floor(F.col("block") / WIDTH)).join(above, ["tree", "parent"])
    return joined.withColumn("steps", F.concat("steps", _placed("above", F.col("block")))).drop("parent", "above")


class OpenBlock:
    """A block under construction: the open run of each level, and the witnesses below it."""

    def __init__(self):
        self.open: list[list[tuple[str, list]]] = [[] for _ in range(HEIGHT + 1)]
        self.witnesses: list[list[tuple[int | None, str]]] = []

    def append(self, digest: str) -> None:
        self._add(0, digest, [])

    def _add(self, level: int, digest: str, below: list) -> None:
        self.open[level].append((digest, below))
        if level < HEIGHT and len(self.open[level]) == WIDTH:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Form the parent of a level's open run, and extend all witnesses below by the run."""
        run, self.open[level] = self.open[level], []
        digests = "".join(digest for digest, _ in run)
        if not level:
            self.witnesses.append([(None, digests)])  # the place differs between its leaves
            below = [self.witnesses[-1]]
        else:
            below = [witness for _, witnesses in run for witness in witnesses]
            for place, (_, witnesses) in enumerate(run):
                for witness in witnesses:
                    witness.append((place, digests))
        self._add(level + 1, sha256(digests.encode()).hexdigest(), below)

    def close(self, whole: bool) -> str:
        """The block's root; a block that is a ``whole`` tree ends as soon as one node remains."""
        for level in range(HEIGHT):
            if whole and sum(map(len, self.open)) == 1:
                break
            if self.open[level]:
                self._complete(level)
        if not self.witnesses:
            self.witnesses.append([])  # a lone leaf
        return next(run[0][0] for run in self.open if run)


def _append_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append nodes, sorted by block and position, to their blocks."""
    key, block = None, OpenBlock()

    def closed() -> pa.RecordBatch:
        tree, number, large = key
        root, first = block.close(whole=not large), number * (BLOCK // WIDTH)
        steps = [[{"place": place, "digests": digests} for place, digests in witness] for witness in block.witnesses]
        size = len(steps)
        columns = [
            pa.array([tree] * size),
            pa.array([number] * size, pa.int64()),
            pa.array(range(first, first + size), pa.int64()),
            pa.array(steps, pa.list_(pa.struct({"place": pa.int32(), "digests": pa.string()}))),
            pa.array([root] * size),
        ]
        return pa.RecordBatch.from_arrays(columns, ["tree", "block", "run", "steps", "root"])

    for batch in batches:
        for *found, digest in zip(*(batch[c].to_pylist() for c in ("tree", "block", "large", "digest")), strict=True):
            if found != key:
                if key:
                    yield closed()
                key, block = found, OpenBlock()
            block.append(digest)
    if key:
        yield closed()
