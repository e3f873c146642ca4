"""Packing of documents into training sequences by column generation.

Documents are tokenised and cut into pieces of full sequence length and one
remainder.  Packing the remainders is a cutting-stock problem: a linear program
over patterns, each a multiset of piece lengths that fits one sequence, covers
the histogram of lengths with as few sequences as possible.  It starts with
simple patterns, and a knapsack dynamic program keeps finding the pattern worth
most at the current prices until none can shorten the packing noticeably.
Whole uses of the patterns are then laid out, what rounding leaves over is
packed first-fit, and the ranked pieces of each length take their places.

The driver sees only the histogram and the patterns, whose numbers depend on
the sequence length and not on the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.storage import working_table
from tidemark.llm.texts import Remembered, small_batches

UNITS = 512  # lengths are planned in so many steps per sequence
GAP = 0.001  # the linear program stops this close to its optimum
RANKED = 1_000_000  # pieces that one task ranks


class Pattern(NamedTuple):
    pieces: dict[int, int]  # number of pieces by length in units
    sequences: int


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``length`` tokens.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``; ``with_ids`` adds the ids
    themselves in that binary form.  ``tokenizer`` is the JSON text of a
    tokenizer.  Every document ends with ``end_id``, so NULL and empty texts
    have one token.  Repeated rows are packed each on its own.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, units int, piece long"
    cut = partial(_pieces, tokenizer=tokenizer, end_id=end_id, length=length, with_ids=with_ids)
    pieces = working_table(texts.mapInArrow(cut, schema + ", ids binary" * with_ids), "packing-pieces")

    demand = dict(pieces.groupBy("units").count().collect())  # at most ``UNITS`` rows
    layout = _Layout(plan_patterns(demand, UNITS))
    placed = _ranked(pieces, sum(demand.values())).mapInArrow(
        partial(_placed, layout=layout), schema + ", ids binary" * with_ids + ", sequence_id long"
    )
    in_order = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "doc_id", "start", "piece")
    before = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)  # repeated rows each have a place
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        (F.sum("length").over(before) - F.col("length")).alias("offset"),
        *["ids"] * with_ids,
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, length: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    encode, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    for batch in small_batches(batches, limit=2 << 20):
        rows, columns = [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            numbers = np.frombuffer(encode(text or "") + end, "<u4")
            for start in range(0, len(numbers), length):
                part = numbers[start : start + length].tobytes()
                units = -(-len(part) // 4 * UNITS // length)
                rows.append(row)
                columns.append((start, len(part) // 4, zlib.crc32(part), len(numbers), units, part))
        starts, lengths, sums, totals, units, parts = map(list, zip(*columns, strict=True))
        longs = [pa.array(c, pa.int64()) for c in (starts, lengths, sums, totals)]
        salts = np.array(sums, np.int64) * 2**20 + np.array(starts) % 2**20 + np.array(rows)
        out = [batch["doc_id"].take(pa.array(rows)), *longs, pa.array(units, pa.int32()), pa.array(salts)]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "units", "piece"]
        yield pa.RecordBatch.from_arrays(out + [pa.array(parts, pa.binary())] * with_ids, names + ["ids"] * with_ids)


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, from words that are each encoded once.

    That holds for tokenizers that drop white space and case and part
    punctuation from letters; with others, whole texts are encoded.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.ids = Remembered(self._word, limit=1_000_000)
        sample, parts = "Ab, c. Déjà", ["ab", ",", "c", ".", "déjà"]
        self.by_word = self._encoded(sample) == b"".join(map(self._encoded, parts))

    def __call__(self, text: str) -> bytes:
        # str.split() also parts words at these four characters, which are no white space to tokenizers
        if not self.by_word or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._encoded(text)
        return b"".join(map(self.ids.__getitem__, text.split()))

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if word[-1] in ",.;:!?" and word[-2:-1].isalpha():
            return self.ids[word[:-1]] + self.ids[word[-1]]
        if word.isalpha() and max(word) < "\u0100" and not word.islower():
            return self.ids[word.lower()]
        return self._encoded(word)


@cache
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that later ones know the words."""
    return WordEncoder(Tokenizer.from_str(tokenizer))


def plan_patterns(demand: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold exactly ``demand``, a number of pieces by length, in few sequences."""
    left = Counter(demand)
    plan = []
    for pieces, uses in _fractional_plan(demand, capacity):
        whole = min(int(uses + 1e-6), *(left[size] // n for size, n in pieces.items()))
        if whole > 0:
            plan.append(Pattern(pieces, whole))
            left.subtract({size: n * whole for size, n in pieces.items()})
    open_sequences: list[tuple[int, Counter]] = []
    for size in sorted(left, reverse=True):
        for _ in range(left[size]):
            k = next((k for k, (room, _) in enumerate(open_sequences) if room >= size), len(open_sequences))
            room, pieces = open_sequences.pop(k) if k < len(open_sequences) else (capacity, Counter())
            pieces[size] += 1
            open_sequences.insert(k, (room - size, pieces))
    return plan + [Pattern(dict(pieces), 1) for _, pieces in open_sequences]


def _fractional_plan(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], float]]:
    """Patterns and their uses in a nearly optimal solution of the linear program."""
    sizes = np.array(sorted(size for size, n in demand.items() if n))
    if not len(sizes):
        return []
    wanted = np.array([demand[size] for size in sizes], float)
    wanted *= 1 + np.linspace(0, 1e-7, len(sizes))  # keeps degenerate steps from going in circles
    patterns = np.diag(capacity // sizes).astype(float)  # one pattern per column
    inverse = np.diag(1 / np.diag(patterns))
    uses = inverse @ wanted
    while True:
        prices = inverse.sum(axis=0)
        pattern, value = _dearest_pattern(sizes, prices, capacity)
        if value <= 1 + GAP:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        patterns[:, out] = pattern
        uses = uses - ratios[out] * change
        uses[out] = ratios[out]
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    order = np.argsort(-uses)
    return [({int(sizes[i]): int(patterns[i, k]) for i in np.flatnonzero(patterns[:, k])}, float(uses[k])) for k in order]


def _dearest_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The pattern whose pieces are worth most, by dynamic programming over the room used."""
    worth = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if n := fitting[room]:
            values = prices[:n] + worth[room - sizes[:n]]
            best = int(values.argmax())
            if values[best] > worth[room]:
                worth[room], last[room] = values[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern, float(worth[capacity])


class _Layout:
    """For each length, the ranks at which a new pattern starts, and how that one is filled."""

    def __init__(self, plan: list[Pattern]):
        runs: dict[int, list[tuple[int, int, int]]] = {}
        filled: Counter[int] = Counter()
        sequence = 0
        for pieces, sequences in plan:
            for size, n in pieces.items():
                runs.setdefault(size, []).append((filled[size], n, sequence))
                filled[size] += n * sequences
            sequence += sequences
        self.runs = {size: np.array(found).T for size, found in runs.items()}

    def sequences(self, size: int, ranks: np.ndarray) -> np.ndarray:
        first, each, sequence = self.runs[size]
        run = np.searchsorted(first, ranks, "right") - 1
        return sequence[run] + (ranks - first[run]) // each[run]


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with ``rank``, from 0 without gaps among those of equal ``units``.

    Equally long pieces may be a large share of all, so they are dealt into
    parts of about ``RANKED`` pieces that are ranked side by side.
    """
    part = F.pmod(F.xxhash64("doc_id", "start", "piece"), F.lit(total // RANKED + 16)).alias("part")
    dealt = pieces.select("*", part)
    sizes = dealt.groupBy("units", "part").count()
    earlier = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("units", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("units", "part").orderBy("doc_id", "start", "piece")
    return (
        dealt.join(offsets, ["units", "part"])
        .withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
        .select(*pieces.columns, "rank")
    )


def _placed(batches: Iterator[pa.RecordBatch], layout: _Layout) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units, ranks = batch["units"].to_numpy(), batch["rank"].to_numpy()
        sequences = np.zeros(len(batch), np.int64)
        for size in np.unique(units):
            own = units == size
            sequences[own] = layout.sequences(int(size), ranks[own])
        names = batch.schema.names[:-1]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(sequences)], [*names, "sequence_id"])
