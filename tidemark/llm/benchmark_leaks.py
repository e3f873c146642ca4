"""Benchmark items that turn up in a corpus, verbatim or with other parameters.

Texts become templates: numbers, names and units of measure are replaced by
typed placeholders.  Windows of template words are joined between items and
documents by hash.  Where they meet, the names behind the placeholders must
correspond one to one within the passage: a question with ``Tom`` replaced by
``Ann`` throughout is still that question, a passage where one name stands for
two is not.  Numbers and units vary freely, as other parameters may coincide.
A document leaks an item when such passages hold the given share of the item's
windows or words, a long run of its words, or all of its words but a single one.

A capitalised word is a name within a sentence.  Where a sentence begins, it is
one unless the benchmark mostly writes that word in lower case; so ``Tom`` is a
name there and ``The`` is not.

Only windows that may belong to an item leave the first pass over the
documents.  A bitmap of fixed size tells which ones; it depends on the
benchmark alone, and false alarms end in the join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import working_table
from tidemark.llm.texts import Remembered, shingle_codes, small_batches

BITS = 2**22
TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d]+|[.!?:\n]")
UNITS = frozenset(
    "mm cm m km g kg mg l ml s ms h min cents dollars euros pounds inches feet yards miles grams kilograms litres liters "
    "metres meters kilometres kilometers seconds minutes hours days weeks months years degrees percent".split()
)
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
BREAK, CAPITAL, MEASURE, DIGITS = 4, 5, 6, 7  # the last three bits of a token's code; 0 for ordinary words
WINDOW_SCHEMA = "{} {}, window long, place long, slots array<long>, before array<long>, after array<long>"


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    words: int = 5,
    share: float = 0.8,
    run: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``(doc_id, item_id, matched, windows, share, reworded)``, one row per document and item leaked.

    ``matched`` of the item's ``windows`` occur in the document; ``reworded``
    tells that a number, name or unit differs.  ``run`` consecutive words of an
    item are a leak whatever their share.  Documents that leak nothing
    have no row.  Items of fewer than ``words`` words are one window and match only
    with the same words.  Items without words, and NULL texts or ids, match
    nothing.  Repeated rows add nothing.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL")
    uses = items.select("text").mapInArrow(_word_uses, "word long, lower int")
    ordinary = _bitmap(uses.groupBy("word").agg(F.sum("lower").alias("lower")).where("lower > 0"), "word")
    items = working_table(_windows(items, "item_id", words, ordinary).distinct(), "leaks-items")
    sizes = items.groupBy("item_id").agg(
        F.count_distinct("window").alias("windows"), (F.max("place") + words).alias("item_words")
    )
    short = [row[0] for row in items.where("place < 0").select(-F.col("place")).distinct().collect()]  # below ``words``

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = _windows(texts.where("doc_id IS NOT NULL"), "doc_id", words, ordinary, _bitmap(items, "window"), short)
    item_windows = items.withColumnsRenamed({name: f"item_{name}" for name in ("place", "slots", "before", "after")})
    matches = found.join(item_windows, "window").select(
        "doc_id",
        "item_id",
        "window",
        "item_place",
        "slots",
        "item_slots",
        (F.col("place") - F.col("item_place")).alias("shift"),
        _begins_with("before", "item_before").alias("same_before"),
        _begins_with("after", "item_after").alias("same_after"),
    )
    matches = working_table(matches, "leaks-matches")
    passage = ["doc_id", "item_id", "shift"]
    # names by their mark; NULL for numbers and units, which the counts leave out
    ours, theirs = (F.when(F.col(c).bitwiseAND(7) == int(NAME), F.col(c)) for c in ("item_slots", "slots"))
    values = (
        matches.select(*passage, F.explode(F.arrays_zip("item_slots", "slots")).alias("pair"))
        .select(*passage, "pair.*")
        .distinct()
        .groupBy(passage)
        .agg(
            F.count(ours).alias("pairs"),
            F.count_distinct(theirs).alias("theirs"),
            F.count_distinct(ours).alias("ours"),
            F.max(F.col("slots") != F.col("item_slots")).alias("reworded"),
        )
    )
    sound = matches.join(values, passage, "left").where(
        "pairs IS NULL OR (pairs = theirs AND pairs = ours)"
    )
    places = F.sort_array(F.collect_set(F.struct("shift", "item_place")))
    enough = (
        (F.col("share") >= share)
        | (_covered("places.item_place", words) >= share * F.col("item_words"))
        | (_longest_run("places") + words - 1 >= run)
        | _one_word_changed(words)
    )
    return (
        sound.groupBy("doc_id", "item_id")
        .agg(
            F.count_distinct("window").alias("matched"),
            F.min(F.coalesce("reworded", F.lit(False))).alias("reworded"),
            places.alias("places"),
            F.min(F.struct("item_place", (~F.col("same_before")).alias("other_before"))).alias("first"),
            F.max(F.struct("item_place", "same_after")).alias("last"),
        )
        .join(sizes, "item_id")
        .withColumn("share", F.col("matched") / F.col("windows"))
        .where(enough)
        .select("doc_id", "item_id", "matched", "windows", "share", "reworded")
    )


def _bitmap(codes: DataFrame, column: str) -> np.ndarray:
    """One bit for each remainder of the ``column`` by ``BITS``."""
    place = F.pmod(column, F.lit(BITS))
    bits = codes.groupBy((place / 64).cast("long").alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")
    )
    bitmap = np.zeros(BITS // 64, np.int64)
    for cell, value in bits.collect():  # at most BITS / 64 rows
        bitmap[cell] = value
    return bitmap


def _holds(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes & (BITS - 1)
    return (bitmap[bit >> 6] >> (bit & 63) & 1).astype(bool)


def _begins_with(words: str, start: str) -> Column:
    return F.slice(words, 1, F.size(start)) == F.col(start)


def _one_word_changed(words: int) -> Column:
    """Whether the windows without a match are just those that one changed word touches.

    Where the changed word is so near an end of the item that no window fits
    beyond it, the words there must be the same too.
    """
    first, last = F.col("first.item_place"), F.col("last.item_place")
    final = F.col("item_words") - words
    found = F.size(F.array_distinct("places.item_place"))
    at_start, at_end, gapless = first == 0, last == final, found == last - first + 1
    return (
        (at_start & at_end & (found >= final + 1 - words))
        | (at_end & gapless & (first <= words) & ~F.col("first.other_before"))
        | (at_start & gapless & (last >= final - words) & F.col("last.same_after"))
    )


def _covered(places: str, words: int) -> Column:
    """Number of item words in the windows that begin at ``places``."""
    none = F.lit(0).cast("long")
    return F.aggregate(
        F.array_sort(F.array_distinct(places)),
        F.struct(none.alias("words"), none.alias("end")),
        lambda seen, place: F.struct(
            (seen["words"] + place + words - F.greatest(seen["end"], place)).alias("words"), (place + words).alias("end")
        ),
        lambda seen: seen["words"],
    )


def _longest_run(places: str) -> Column:
    """Largest number of windows that follow each other in one passage; ``places`` are sorted by passage."""
    none = F.lit(-1).cast("long")
    start = F.struct(none.alias("shift"), none.alias("place"), F.lit(0).alias("run"), F.lit(0).alias("longest"))

    def further(seen: Column, at: Column) -> Column:
        follows = (at["shift"] == seen["shift"]) & (at["item_place"] == seen["place"] + 1)
        run = F.when(follows, seen["run"] + 1).otherwise(1)
        longest = F.greatest(seen["longest"], run)
        return F.struct(at["shift"].alias("shift"), at["item_place"].alias("place"), run.alias("run"), longest.alias("longest"))

    return F.aggregate(places, start, further, lambda seen: seen["longest"])


def _windows(
    texts: DataFrame,
    key: str,
    words: int,
    ordinary: np.ndarray,
    wanted: np.ndarray | None = None,
    short: Sequence[int] | None = None,
) -> DataFrame:
    """Windows of all texts; with ``wanted``, those in this bitmap, and windows of the ``short`` lengths too.

    Without, a text of fewer than ``words`` words is a window by itself.  The
    place of a short window is its length, negated.  ``before`` and ``after`` are
    the words next to the window, nearest first, leaving out the adjacent one.
    """
    kind = texts.schema[key].dataType.simpleString()
    find = partial(_found, words=words, ordinary=ordinary, wanted=wanted, short=short)
    return texts.mapInArrow(find, WINDOW_SCHEMA.format(key, kind))


def _token_code(token: str) -> int:
    if token in ".!?:\n":
        return BREAK
    lower = token.lower()
    code = xxhash.xxh3_64_intdigest(lower) & ~7
    if token[0].isdigit():
        return code | DIGITS
    if lower in UNITS:
        return code | MEASURE
    return code | CAPITAL if token[0].isupper() else code


def _chunk_codes(chunk: str) -> bytes:
    """Codes of the tokens in a run of text without white space."""
    tokens = [chunk] if chunk.isalpha() else TOKEN.findall(chunk)
    return b"".join([_token_code(token).to_bytes(8, "little") for token in tokens])


def _tokens(texts: list[str | None], codes: Remembered) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens: number of their text, code without its kind, and kind.  A break precedes each text."""
    start = np.uint64(BREAK).tobytes()
    parts = [start + b"".join(map(codes.__getitem__, (text or "").replace("\n", " . ").split())) for text in texts]
    raw = np.frombuffer(b"".join(parts), np.uint64)
    owners = np.repeat(np.arange(len(parts)), [len(part) // 8 for part in parts])
    return owners, raw & ~np.uint64(7), (raw & np.uint64(7)).astype(np.uint8)


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with 1 where they are in lower case and -1 where they are capitalised within a sentence."""
    codes = Remembered(_chunk_codes)
    for batch in small_batches(batches, limit=1 << 20):
        _, raw, kinds = _tokens(batch["text"].to_pylist(), codes)
        uses = (kinds == 0).astype(np.int32)
        uses[1:] -= (kinds[1:] == CAPITAL) & (kinds[:-1] != BREAK)
        words = (raw >> np.uint64(3)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(words[uses != 0]), pa.array(uses[uses != 0])], ["word", "lower"])


def templates(
    texts: list[str | None], codes: Remembered, ordinary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all templates: number of their text, code, value behind the placeholder (0 for plain words), own code.

    The last three bits of a value are its placeholder's number.  A unit
    follows a number.  A word that begins a sentence is no name if it is among
    the ``ordinary`` ones.
    """
    owners, raw, kinds = _tokens(texts, codes)
    number, name, unit = kinds == DIGITS, kinds == CAPITAL, kinds == MEASURE
    begins = np.flatnonzero(name[1:] & (kinds[:-1] == BREAK)) + 1
    name[begins] = ~_holds(ordinary, (raw[begins] >> np.uint64(3)).view(np.int64))
    unit[1:] &= number[:-1]
    template, values = raw.copy(), np.zeros_like(raw)
    for slots, placeholder in ((number, NUMBER), (name, NAME), (unit, UNIT)):
        values[slots] = raw[slots] | placeholder
        template[slots] = placeholder
    words = kinds != BREAK
    return owners[words], template[words], values[words], raw[words]


def _found(
    batches: Iterator[pa.RecordBatch],
    words: int,
    ordinary: np.ndarray,
    wanted: np.ndarray | None,
    short: Sequence[int] | None,
) -> Iterator[pa.RecordBatch]:
    codes = Remembered(_chunk_codes)
    for batch in small_batches(batches, limit=1 << 20):
        owners, template, values, plain = templates(batch["text"].to_pylist(), codes, ordinary)
        starts = np.searchsorted(owners, np.arange(len(batch) + 1))
        template, values = template.view(np.int64), values.view(np.int64)
        for width in [words, *(range(1, words) if short is None else short)]:
            if len(owners) < width:
                continue
            coded = template.view(np.uint64) if width == words else plain
            hashes = shingle_codes(coded, width).view(np.int64)
            within = owners[: len(hashes)] == owners[width - 1 :]
            if wanted is not None:
                within &= _holds(wanted, hashes)
            elif width < words:
                within &= np.diff(starts)[owners[: len(hashes)]] == width
            at = np.flatnonzero(within)
            first, end = starts[owners[at]], starts[owners[at] + 1]
            if width == words:
                places = at - first
                slots = [values[k : k + words][values[k : k + words] != 0] for k in at]
                before = [template[max(a, k - words) : max(a, k - 1)][::-1] for k, a in zip(at, first, strict=True)]
                after = [template[k + words + 1 : min(b, k + 2 * words)] for k, b in zip(at, end, strict=True)]
            else:
                places = np.full(len(at), -width)
                slots = before = after = [[]] * len(at)
            lists = [pa.array(numbers, pa.list_(pa.int64())) for numbers in (slots, before, after)]
            columns = [batch[0].take(pa.array(owners[at])), pa.array(hashes[at]), pa.array(places), *lists]
            names = [batch.schema.names[0], "window", "place", "slots", "before", "after"]
            yield pa.RecordBatch.from_arrays(columns, names)
