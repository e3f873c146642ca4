"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds
those of its letters: each is rotated by its place, then they are multiplied.
The vectors of all trigrams of a text, bundled by addition, are its profile; a
language's prototype is the profile of its sample texts, less what all
languages have in common.  A text gets the language whose prototype has the
largest cosine with its profile.

Bundling is linear, so the products of a prototype with a text's profile are
the sums of its products with the trigrams.  Each task computes those once per
distinct trigram.  The length of a profile follows from the trigram counts,
as different trigram vectors are nearly orthogonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import small_batches

DIMENSIONS = 2048
LETTERS = 128  # number 0 stands for all that lies between words
UNDETERMINED = "und"


@cache
def _letter_numbers() -> np.ndarray:
    """The number of each code point: a-z have their own, other letters share the rest."""
    code_points = np.arange(0x110000)
    numbers = 27 + code_points % (LETTERS - 27)
    numbers[ord("a") : ord("z") + 1] = range(1, 27)
    is_letter = np.fromiter((chr(c).isalpha() for c in code_points), bool, len(code_points))
    return np.where(is_letter, numbers, 0).astype(np.uint32)


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(3).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))


def trigrams(text: str | None) -> np.ndarray:
    """Numbers of the letter trigrams of ``text``, word ends included; none without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], _letter_numbers()[points], [0]]).astype(np.uint32)
    letters = letters[np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])]
    if len(letters) < 3:
        return letters[:0]
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def trigram_vectors(numbers: np.ndarray) -> np.ndarray:
    vectors = _letter_vectors()
    first, second, third = numbers // LETTERS**2, numbers // LETTERS % LETTERS, numbers % LETTERS
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def language_prototypes(samples: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """Unit vectors of the languages in ``samples``; rows without language or letters don't count.

    All samples are read.  What reaches the driver is one vector per language.
    """
    known = samples.select(
        F.col(language_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")
    ).where("lang IS NOT NULL")
    counts = (
        known.mapInArrow(_counted, "lang string, trigram long, n double")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
    )
    sums = (
        counts.mapInArrow(_bundled, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
    )
    profiles: dict[str, np.ndarray] = {}
    for lang, at, value in sums.collect():
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[at] = value
    units = {lang: profile / np.linalg.norm(profile) for lang, profile in sorted(profiles.items())}
    common = np.mean(list(units.values()), axis=0) if len(units) > 1 else 0
    return {lang: (unit - common) / np.linalg.norm(unit - common) for lang, unit in units.items()}


def identify_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``docs``.

    ``score`` is the cosine with the predicted language's prototype, at least
    0.  Of equal cosines the first language in alphabetical order wins.  Texts
    that are NULL or have no letter are undetermined, with score 0.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(_identified, prototypes=prototypes), f"doc_id {kind}, lang_pred string, score double"
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language, each text with the same total weight."""
    for batch in small_batches(batches):
        by_language: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found, counts = np.unique(trigrams(text), return_counts=True)
            if len(found):
                by_language.setdefault(lang, []).append((found, counts / np.linalg.norm(counts)))
        for lang, parts in by_language.items():
            found, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            sums = np.bincount(place, np.concatenate([p[1] for p in parts]))
            columns = [pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "trigram", "n"])


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for whole in batches:
        for start in range(0, len(whole), 2000):
            batch = whole.slice(start, 2000)
            langs, numbers, n = (batch[k].to_numpy(zero_copy_only=False) for k in range(3))
            vectors = trigram_vectors(numbers)
            for lang in set(langs):
                own = langs == lang
                sums[lang] = sums.get(lang, 0) + n[own] @ vectors[own]
    if sums:
        profiles = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), profiles], ["lang", "profile"])


def _identified(batches: Iterator[pa.RecordBatch], prototypes: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    languages = sorted(prototypes)
    matrix = np.array([prototypes[lang] for lang in languages], np.float32).reshape(-1, DIMENSIONS).T
    row_of = np.full(LETTERS**3, -1, np.int32)
    products = np.zeros((0, len(languages)), np.float32)
    for batch in small_batches(batches, limit=2 << 20):
        found = [trigrams(text) for text in batch["text"].to_pylist()]
        new = np.unique(np.concatenate(found))
        new = new[row_of[new] < 0]
        row_of[new] = np.arange(len(products), len(products) + len(new))
        parts = [trigram_vectors(new[k : k + 2000]) @ matrix for k in range(0, len(new), 2000)]
        products = np.concatenate([products, *parts])
        predicted, scores = [], []
        for numbers in found:
            if not len(numbers) or not languages:
                predicted.append(UNDETERMINED)
                scores.append(0.0)
                continue
            ordered = np.sort(numbers)
            counts = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
            length = np.sqrt(DIMENSIONS * np.square(counts, dtype=float).sum())
            cosines = products[row_of[numbers]].sum(axis=0, dtype=float) / length
            predicted.append(languages[int(cosines.argmax())])
            scores.append(float(np.clip(cosines.max(), 0, 1)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(predicted, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
        )
