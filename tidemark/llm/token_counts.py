"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a word.  A dynamic
program over the word's characters carries only the best score so far and the
number of pieces that reach it.  Ties go the tokenizer's way: of two equally
good pieces that end at one place the longer wins, since a later start
replaces an earlier one only when its score is strictly higher.

Pieces never cross a word start, which the vocabulary marks with U+2581, so
the best split of a text is made of the best splits of its words, and each
distinct word is solved once per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import Remembered, small_batches

WORD_START = "▁"
UNKNOWN_PENALTY = 10  # an unknown character scores so much below the worst piece
GRID = 2**20  # scores are multiples of 1 / GRID, so that sums are exact and ties are real


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with unigram scores from their rank.

    Byte, control and unknown pieces are left out.  The file lists pieces from
    frequent to rare; the piece at rank r gets the logarithm of Zipf's 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(k)
        for k in range(model.get_piece_size())
        if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))
    ]
    return [(piece, -round(math.log(rank) * GRID) / GRID) for rank, piece in enumerate(pieces, 1)]


def count_tokens(
    docs: DataFrame, vocabulary: Sequence[tuple[str, float]], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, n_words, n_tokens, score)`` for each row of ``docs``.

    Words lie between white space.  A character outside the vocabulary counts
    as its UTF-8 bytes.  NULL, empty and blank texts have no tokens and score
    0; repeated rows are counted each on its own.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(_counted, vocabulary=list(vocabulary)), f"doc_id {kind}, n_words long, n_tokens long, score double"
    )


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: list[tuple[str, float]]) -> Iterator[pa.RecordBatch]:
    solved = Remembered(WordSplitter(vocabulary).best)
    for batch in small_batches(batches):
        rows = []
        for text in batch["text"].to_pylist():
            words = (text or "").split()
            results = np.fromiter(chain.from_iterable(map(solved.__getitem__, words)), float, 2 * len(words))
            rows.append((len(words), results[::2].sum(), results[1::2].sum()))
        words, tokens, scores = np.array(rows).T
        columns = [batch["doc_id"], pa.array(words.astype(int)), pa.array(tokens.astype(int)), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens", "score"])


class WordSplitter:
    """Best splits of words into pieces of a scored vocabulary."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def best(self, word: str) -> tuple[int, float]:
        """Number of pieces and total score of the best split of ``word``."""
        marked = WORD_START + word
        pieces_to: list[list[tuple[int, float]]] = [[] for _ in marked]
        for last, match in self.matches.iter(marked):
            pieces_to[last].append(match)
        counts, scores = [0], [0.0]
        for end, matches in enumerate(pieces_to, 1):
            count, best = 0, -math.inf
            for length, score in sorted(matches, reverse=True):
                if (total := scores[end - length] + score) > best:
                    count, best = counts[end - length] + 1, total
            if not any(length == 1 for length, _ in matches) and (total := scores[end - 1] + self.unknown) > best:
                count, best = counts[end - 1] + len(marked[end - 1].encode("utf-8", "surrogatepass")), total
            counts.append(count)
            scores.append(best)
        return counts[-1], scores[-1]
