"""Groups of near-duplicate documents, found with SetSketch registers.

A document is the set of its word shingles.  Its sketch has one register per
hash function: the smallest hash of the set, seen as an exponential variate
and truncated to a power of ``BASE``, so that a register fits a byte.
Registers of a union are the maxima of the registers, and two sets agree on a
register about as often as their Jaccard similarity says.

1. Documents with the same set collapse into one node, whatever their number.
2. Runs of registers are the bands.  Nodes that share a band are candidates:
   first each with the band's hub, the node that shares its bands with the
   most others.  The hub of a large group of copies is close to nearly all of
   them, so as many pairs as the group has members join it.
3. A pair goes on if the likeliest similarity, given both set sizes and how
   the registers compare, is not clearly below the threshold.
4. The full sets decide.
5. What shares a band but is not connected yet is compared by full sets, block
   by block: a node with the whole cluster of the others, where a cluster is a
   connected group and the nodes that were only tested against it.  So no pair
   of nodes with a common band is left out, save those already connected.

Two sets at the threshold of 0.8 share a band with a probability above
0.9999, and more similar ones almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import working_table
from tidemark.llm.texts import encoded, lower_words, shingle_codes, small_batches, word_codes
from tidemark.operators.graph import connected_components

REGISTERS = 256
BAND, STEP = 8, 4  # registers in a band, and from one band's start to the next one's
BASE = 1.2
SHIFT = 20  # keeps the registers of all sets of up to 2**32 shingles within a byte
FACTORS = np.random.default_rng(7).integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
SPREADS = 4  # standard deviations that an estimate may lie below the threshold
BLOCK = 256 << 10  # bytes of shingle sets compared at once with as many others


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Documents are linked when their shingle sets have at least ``percent`` %
    of their union in common; ``component_id`` is the smallest id reachable by
    links, and only that document is ``kept``.  A text of fewer than ``words``
    words is one shingle.  NULL, empty and blank texts have no shingle and are
    linked with nothing.  Rows that repeat an id count as one document; a row
    without id gets no component and is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profiles = working_table(
        texts.mapInArrow(partial(_profiles, width=words), "id long, n long, print binary, registers binary"),
        "near-duplicates-profiles",
    )
    nodes = working_table(
        profiles.where("n > 0 AND id IS NOT NULL")
        .groupBy("print", "n")
        .agg(F.min("id").alias("node"), F.first("registers").alias("registers")),
        "near-duplicates-nodes",
    )
    labels = _linked(nodes, texts, words, percent)
    groups = (
        nodes.select("print", "n", "node")
        .join(labels, "node", "left")
        .select("print", "n", F.coalesce("label", "node").alias("component"))
    )
    return (
        profiles.select("id", "n", "print")
        .join(groups, ["print", "n"], "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
        )
    )


def _linked(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, label)`` of the nodes that share a band with others."""
    wrapped = F.concat("registers", F.substring("registers", 1, BAND))
    bands = nodes.select(
        "node",
        F.explode(
            F.array(*[F.xxhash64(F.lit(at), F.substring(wrapped, at + 1, BAND)) for at in range(0, REGISTERS, STEP)])
        ).alias("band"),
    )
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = working_table(bands.join(shared, "band"), "near-duplicates-bands")
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    sets = working_table(
        texts.where("id IS NOT NULL")
        .join(company.select(F.col("node").alias("id")), "id", "left_semi")
        .dropDuplicates(["id"])
        .mapInArrow(partial(_sets, width=words), "node long, members binary"),
        "near-duplicates-sets",
    )
    hubs = members.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("hub"))
    led = members.join(hubs, "band")
    spokes = led.where("node <> hub.node").select("node", F.col("hub.node").alias("hub"))
    pairs = spokes.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    links = _confirmed(pairs, nodes, sets, percent)

    labels = working_table(
        sets.select("node", F.octet_length("members").cast("long").alias("bytes"))
        .join(connected_components(links, "a", "b"), "node", "left")
        .select("node", "bytes", F.coalesce("label", "node").alias("label"), F.col("label").isNull().alias("alone")),
        "near-duplicates-labels",
    )
    nearest = led.groupBy("node").agg(F.max("hub").alias("hub")).select("node", F.col("hub.node").alias("hub"))
    placed = working_table(
        labels.join(nearest, "node")
        .join(labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label")), "hub")
        .withColumn("cluster", F.when(F.col("alone"), F.col("hub_label")).otherwise(F.col("label")))
        .drop("hub", "hub_label"),
        "near-duplicates-clusters",
    )
    tests = working_table(_open_tests(members.where("size > 2"), placed), "near-duplicates-open")
    merged = connected_components(_linked_to_clusters(tests, placed, sets, percent), "a", "b").toDF("label", "merged")
    return labels.join(merged, "label", "left").select("node", F.coalesce("merged", "label").alias("label"))


def _open_tests(members: DataFrame, placed: DataFrame) -> DataFrame:
    """``(node, bytes, total, cluster)``: nodes and the clusters that they must be compared with.

    Of two clusters that share a band, the members of the smaller one there are
    compared with the larger one.  Within a cluster, only nodes without links are.
    """
    totals = placed.groupBy("cluster").agg(F.sum("bytes").alias("total"))
    tagged = members.select("band", "node").join(
        placed.join(totals, "cluster").select("node", "bytes", "alone", F.struct("total", "cluster").alias("own")), "node"
    )
    others = tagged.groupBy("band", F.col("own").alias("other")).agg(F.count(F.lit(1)).alias("present"))
    return (
        tagged.join(others, "band")
        .where("own < other OR (own = other AND alone AND present > 1)")
        .select("node", "bytes", "other.*")
        .distinct()
    )


def _linked_to_clusters(tests: DataFrame, placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of labels between which the full sets show a link.

    Both sides are dealt into blocks of about ``BLOCK`` bytes, and a row holds
    two blocks, so that no row is made for a single pair of texts.
    """
    blocks = tests.groupBy("cluster").agg(
        F.ceil(F.sum("bytes") / BLOCK).alias("asking"), F.ceil(F.first("total") / BLOCK).alias("held")
    )
    labelled = sets.join(placed.select("node", "label"), "node")

    def dealt(frame: DataFrame, count: str, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("node"), F.col(count)).alias(f"{name}_part")
        block = F.collect_list(F.struct("label", "members")).alias(name)
        rows = frame.select("node", "cluster").join(blocks, "cluster").join(labelled, "node")
        return rows.groupBy("cluster", "held", part).agg(block)

    asking = dealt(tests, "asking", "a").withColumn("b_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("held") - 1)))
    both = asking.join(dealt(placed, "held", "b").drop("held"), ["cluster", "b_part"]).select("a", "b")
    return working_table(both.mapInArrow(partial(_block_links, percent=percent), "a long, b long"), "near-duplicates-links")


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""

    def side(frame: DataFrame, name: str, *columns: str) -> DataFrame:
        return frame.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    likely = (
        pairs.distinct()
        .join(side(nodes, "a", "n", "registers"), "a")
        .join(side(nodes, "b", "n", "registers"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .mapInArrow(partial(_likely, threshold=percent / 100), "a long, b long")
    )
    checked = (
        likely.join(side(sets, "a", "members"), "a")
        .join(side(sets, "b", "members"), "b")
        .mapInArrow(partial(_similar, percent=percent), "a long, b long")
    )
    return working_table(checked, "near-duplicates-links")


def _shingles(text: str | None, codes, width: int) -> np.ndarray:
    return np.unique(shingle_codes(encoded(lower_words(text), codes), width))


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    codes = word_codes()
    for batch in small_batches(batches):
        sizes, prints, registers = [], [], []
        for text in batch["text"].to_pylist():
            found = _shingles(text, codes, width)
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()))
            registers.append(sketch(found).tobytes())
        columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(registers, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "print", "registers"])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set of 64-bit codes."""
    lowest = np.full(REGISTERS, 2**32 - 1, np.uint32)
    low_codes = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(low_codes), 512):
        np.minimum(lowest, (low_codes[start : start + 512, None] * FACTORS).min(axis=0), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32)
    return np.clip(SHIFT - np.log(exponential) / np.log(BASE), 0, 255).astype(np.uint8)


def estimated_similarity(sizes_a, sizes_b, registers_a, registers_b) -> np.ndarray:
    """Likeliest Jaccard similarities of sets of known sizes, one pair of sets per row."""
    higher = (registers_a > registers_b).sum(axis=1)[:, None]
    lower = (registers_a < registers_b).sum(axis=1)[:, None]
    equal = registers_a.shape[1] - higher - lower
    share_a = (sizes_a / (sizes_a + sizes_b))[:, None]
    share_b = 1 - share_a
    guesses = np.minimum(share_a / share_b, share_b / share_a) * np.linspace(0, 1, 201)

    def differs(rest: np.ndarray) -> np.ndarray:
        return np.clip(-np.log(1 - np.maximum(rest, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    a_higher, b_higher = differs(share_a - share_b * guesses), differs(share_b - share_a * guesses)
    neither = np.clip(1 - a_higher - b_higher, 1e-12, 1)
    likelihood = higher * np.log(a_higher) + lower * np.log(b_higher) + equal * np.log(neither)
    return np.take_along_axis(guesses, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _likely(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    least = threshold - SPREADS * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    for whole in batches:
        for start in range(0, len(whole), 1000):
            batch = whole.slice(start, 1000)
            a, b = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b")
            )
            estimates = estimated_similarity(batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), a, b)
            yield batch.select(["a", "b"]).filter(pa.array(estimates >= least))


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    codes = word_codes()
    for batch in small_batches(batches):
        found = [_shingles(text, codes, width).tobytes() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.binary())], ["node", "members"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "members_a"):
        linked = []
        for a, b in zip(batch["members_a"], batch["members_b"], strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _block_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of different labels with a link between a text of block ``a`` and one of block ``b``."""

    def unpacked(block: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
        members = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.values.field("members")]
        return block.values.field("label").to_numpy(), members

    for batch in batches:
        linked = set()
        for a, b in zip(batch["a"], batch["b"], strict=True):
            (labels_a, sets_a), (labels_b, sets_b) = unpacked(a), unpacked(b)
            sizes = np.array([len(x) for x in sets_b])
            vocabulary, places = np.unique(np.concatenate(sets_b), return_inverse=True)
            for label, members in zip(labels_a.tolist(), sets_a, strict=True):
                nearest = members[np.minimum(np.searchsorted(members, vocabulary), len(members) - 1)]
                common = np.add.reduceat((nearest == vocabulary)[places].astype(np.int32), np.cumsum(sizes) - sizes)
                similar = 100 * common >= percent * (len(members) + sizes - common)
                linked.update((label, other) for other in set(labels_b[similar].tolist()) - {label})
        ones, others = zip(*linked, strict=True) if linked else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ones, pa.int64()), pa.array(others, pa.int64())], ["a", "b"])
