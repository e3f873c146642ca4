"""Text helpers used inside Python tasks: bounded batches and word codes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Value = TypeVar("Value")


class Remembered(dict):
    """Values of ``compute`` by key, each computed once; emptied when it gets large.

    Words repeat a lot, so most look-ups are plain dictionary hits; the limit
    bounds the memory of a task whatever vocabulary it meets.
    """

    def __init__(self, compute: Callable[[object], Value], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def word_codes() -> Remembered:
    """64-bit codes of words given as bytes."""
    return Remembered(xxhash.xxh3_64_intdigest)


def encoded(words: list, codes: Remembered) -> np.ndarray:
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with only A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingle_codes(words: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` words; of the whole text when it has fewer."""
    width = min(width, len(words))
    if not width:
        return words
    runs = len(words) - width + 1
    codes = words[:runs].copy()
    for k in range(1, width):
        codes *= np.uint64(0x9E3779B97F4A7C15)
        codes += words[k : k + runs]
    return mixed(codes)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit depends on every input bit."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Slices of about ``limit`` bytes of ``column``, so that long texts don't pile up."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(False))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end
