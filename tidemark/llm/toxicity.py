"""Toxicity scores from the votes of the nearest labelled examples.

A bounded sample of labelled documents provides the examples.  Texts are TF-IDF
vectors over the words of the examples, with document frequencies from the whole
corpus.  A word that is surely more frequent in toxic than in clean examples
weighs more; what a few chance occurrences may explain adds nothing, and no word
is taken away.

The examples most similar by cosine are found exactly with a block-max inverted
index.  It knows the largest weight that each word has in each block of examples,
which bounds the cosines there.  The most promising blocks are searched first, and
then only those that may hold an example as near as the ones found.  The examples vote with weights
that fall with the distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import working_table
from tidemark.llm.texts import small_batches

WORD = re.compile(r"\w+")
BLOCK = 128  # examples in a block of the index
FIRST = 4  # blocks that are searched before others are skipped
PLAIN = 0.001  # weight of words that don't mark toxic examples; one in all of these and no clean one has 1 more
ERRORS = 2  # standard errors by which a difference of rates must exceed chance
ROUNDING = 1e-6  # cosines that differ by less are equal
CLOSEST = 0.01  # added to distances, so that an equal example doesn't outvote all others


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, and the lengths of these ranges."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), sizes


def word_weights(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Weight of words from the numbers of toxic and clean examples that hold them.

    Both rates shrink towards the word's rate in all examples, and only what
    their difference has beyond its error counts.
    """
    if not n_toxic or not n_clean:
        return np.ones(len(toxic))
    overall = (toxic + clean) / (n_toxic + n_clean)
    lead = (toxic + overall) / (n_toxic + 1) - (clean + overall) / (n_clean + 1)
    error = np.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_clean))
    return np.maximum(lead - ERRORS * error, 0) + PLAIN


class ToxicityModel:
    """Block-max inverted index of labelled examples as unit vectors.

    ``terms`` and ``counts`` hold the words of all examples as positions in
    ``words``, one example after the other; ``sizes`` says how many each has.
    """

    def __init__(
        self,
        words: list[str],
        weights: np.ndarray,
        ids: np.ndarray,
        toxic: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        neighbours: int = 15,
    ):
        self.words, self.weights, self.neighbours = words, weights, neighbours
        rows = np.repeat(np.arange(len(ids)), sizes)
        values = counts * weights[terms]
        lengths = np.sqrt(np.bincount(rows, values**2, len(ids)))
        values = values / np.where(lengths == 0, 1, lengths)[rows]
        order = _similar_together(rows, terms, values, len(ids))
        self.ids, self.toxic = ids[order], toxic[order]
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))

        by_term = np.lexsort((place[rows], terms))
        self.places, self.values = place[rows][by_term], values[by_term].astype(np.float32)
        cells = terms[by_term].astype(np.int64) * (len(ids) // BLOCK + 1) + self.places // BLOCK
        self.cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))  # a cell holds the postings of a term in a block
        self.cell_ends = np.append(self.cell_starts[1:], len(cells))
        self.cell_blocks = (self.places[self.cell_starts] // BLOCK).astype(np.int64)
        self.cell_maxima = np.maximum.reduceat(self.values, self.cell_starts) if len(cells) else self.values
        self.term_starts = np.searchsorted(terms[by_term][self.cell_starts], np.arange(len(words) + 1))

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {word: k for k, word in enumerate(self.words)}

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Words of ``text`` that examples hold, and their weights in its unit vector."""
        words = words_of(text)
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))
        terms, counts = np.unique(found[found >= 0], return_counts=True)
        values = counts * self.weights[terms]
        return terms, values / (np.sqrt(values @ values) or 1)

    def nearest(self, terms: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, with all that are as near as the last of them."""
        cells, sizes = ranges(self.term_starts[terms], self.term_starts[terms + 1])
        blocks, factors = self.cell_blocks[cells], np.repeat(values, sizes)
        bounds = np.bincount(blocks, self.cell_maxima[cells] * factors, -(-len(self.ids) // BLOCK))

        def search(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            held = chosen[blocks]
            postings, sizes = ranges(self.cell_starts[cells[held]], self.cell_ends[cells[held]])
            sums = np.bincount(self.places[postings], self.values[postings] * np.repeat(factors[held], sizes), len(self.ids))
            places = np.flatnonzero(np.repeat(chosen, BLOCK)[: len(self.ids)])
            return places, sums[places]

        def last_of(cosines: np.ndarray) -> float:
            return np.partition(cosines, -self.neighbours)[-self.neighbours] if len(cosines) > self.neighbours else 0.0

        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[: FIRST + self.neighbours // BLOCK]] = True
        places, cosines = search(first)
        least = last_of(cosines)
        others = ~first & (bounds >= least - ROUNDING)
        if others.any():
            more = search(others)
            promising = more[1] >= least - ROUNDING
            places, cosines = np.append(places, more[0][promising]), np.append(cosines, more[1][promising])
        near = cosines >= last_of(cosines) - ROUNDING
        return places[near], cosines[near]

    def judged(self, text: str | None) -> tuple[float, list[int]]:
        """Share of toxic votes, and the ids of the nearest examples; of equally near ones the lowest."""
        if not len(self.ids):
            return 0.0, []
        near, cosines = self.nearest(*self.vector(text))
        votes = 1 / (1 - np.minimum(cosines, 1) + CLOSEST)
        first = np.lexsort((self.ids[near], -cosines.round(6)))[: self.neighbours]
        return float(min(votes @ self.toxic[near] / votes.sum(), 1)), self.ids[near][first].tolist()


def _similar_together(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, examples: int) -> np.ndarray:
    """An order of the examples by the word that binds each to most others, so that blocks differ and can be skipped."""
    binding = values * np.bincount(terms, minlength=1)[terms]
    strongest = np.full(examples, -1)
    order = np.lexsort((binding, rows))
    last = np.flatnonzero(np.diff(rows[order], append=-1))
    strongest[rows[order][last]] = terms[order][last]
    return np.argsort(strongest, kind="stable")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 4_000,
    sample_bytes: int = 16 << 20,
    neighbours: int = 15,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from labelled rows, drawn evenly by a hash of their ids.

    They are at most ``sample`` rows with ``sample_bytes`` of text in total, and
    none with more than a hundredth of that.  So the index fits the driver and
    every task, whatever the size of the corpus.  Document frequencies are
    counted over all of ``docs``.  Labels that are NULL, or whose document is
    missing or NULL, teach nothing.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    chosen = (
        labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("toxic"))
        .where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # ``sample`` pairs of numbers at most: small enough to broadcast
    known = working_table(
        texts.where(F.octet_length("text") <= sample_bytes // 100)
        .join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["doc_id"]),
        "toxicity-sample",
    )
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    within = known.select("doc_id", so_far.alias("so_far")).where(F.col("so_far") <= sample_bytes)
    rows = known.join(F.broadcast(within), "doc_id").orderBy("doc_id").toArrow()

    numbers: dict[str, int] = {}
    found = [
        np.unique(np.array([numbers.setdefault(word, len(numbers)) for word in words_of(text)], np.int64), return_counts=True)
        for text in rows["text"].to_pylist()
    ]
    toxic, sizes = rows["toxic"].to_numpy() == 1, np.array([len(terms) for terms, _ in found], int)
    terms, counts = (np.concatenate([np.array([], np.int64), *[pair[k] for pair in found]]) for k in (0, 1))
    marked = np.repeat(toxic, sizes)
    held = [np.bincount(terms[marked == which], minlength=len(numbers)) for which in (True, False)]

    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    counted = texts.select("text").mapInArrow(partial(_frequencies, shared=shared), "term long, n long")
    frequencies = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(len(numbers) + 1)
    holding[frequencies["term"].to_numpy()] = frequencies["n"].to_numpy()
    weights = np.log((holding[-1] + 1) / (holding[:-1] + 1)) + 1
    weights *= word_weights(*held, int(toxic.sum()), int((~toxic).sum()))
    return ToxicityModel(list(numbers), weights, rows["doc_id"].to_numpy(), toxic, sizes, terms, counts, neighbours)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, score, evidence)`` for each row of ``docs``.

    ``score`` is the weighted share of toxic votes, between 0 and 1;
    ``evidence`` lists the ids of the nearest examples, of equally near ones
    the lowest; all of them vote.  To NULL and empty texts all examples are
    equally near.  Without any example all scores are 0.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(partial(_scored, shared=shared), f"doc_id {kind}, score double, evidence array<long>")


def _frequencies(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Texts that hold each word of the examples; the number after the last word stands for all texts."""
    numbers: dict[str, int] = shared.value
    counts = np.zeros(len(numbers) + 1, np.int64)
    for batch in small_batches(batches):
        for text in batch["text"].to_pylist():
            counts[[numbers[word] for word in numbers.keys() & words_of(text)]] += 1
        counts[-1] += len(batch)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "n"])


def _scored(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model: ToxicityModel = shared.value
    for batch in small_batches(batches):
        results = [model.judged(text) for text in batch["text"].to_pylist()]
        scores, evidence = pa.array([r[0] for r in results], pa.float64()), pa.array([r[1] for r in results], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], scores, evidence], ["doc_id", "score", "evidence"])
