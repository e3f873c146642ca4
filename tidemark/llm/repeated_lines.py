"""Removal of lines that many documents repeat, with an index of line hashes that grows batch by batch.

The index consists of runs sorted by hash.  A run says for each line in how many
documents of its batches it is, and the largest id among them.  A new batch is
anti-joined with the runs: lines that are known to be frequent, and in a larger id
too, have nothing to add.  The others become a run of the first level.  When a
level has ``RUNS`` runs they are merged into one of the next, so that few runs are
read and each entry is rewritten only once a level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import working_folder, working_table
from tidemark.llm.texts import small_batches

RUNS = 3  # runs of a level before they are merged
SPREAD = 16  # tasks among which the documents with one line are dealt
ENTRY = "line binary, n long, last long"


class LineIndex:
    """Sorted runs of line hashes in ``folder``; ``levels`` lists the runs of each level."""

    def __init__(self, spark: SparkSession, folder: str, documents: int = 5):
        self.spark, self.folder, self.documents = spark, folder, documents
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def entries(self) -> DataFrame:
        """``(line, n, last)`` of all lines; ``n`` may leave out documents once it reaches ``documents``."""
        paths = [path for level in self.levels for path in level]
        runs = self.spark.read.schema(ENTRY).parquet(*paths) if paths else self.spark.createDataFrame([], ENTRY)
        return _merged(runs)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(id, line)``, one row per document and line."""
        own = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
        if any(self.levels):
            settled = self.entries().where(F.col("n") >= self.documents).select(F.col("line").alias("known"), F.col("last").alias("known_last"))
            own = own.join(settled, (F.col("line") == F.col("known")) & (F.col("last") <= F.col("known_last")), "left_anti")
        self.levels[0].append(self._write(own))
        for level, runs in enumerate(self.levels):
            if len(runs) >= RUNS:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(_merged(self.spark.read.schema(ENTRY).parquet(*runs))))
                self.levels[level] = []

    def _write(self, run: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/run-{self.written}"
        run.sortWithinPartitions("line").write.mode("overwrite").parquet(path)
        return path


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line").agg(F.sum("n").alias("n"), F.max("last").alias("last"))


def drop_repeated_lines(
    docs: DataFrame,
    documents: int = 5,
    characters: int = 40,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for each row of ``docs``, without repeated lines.

    Lines are equal apart from white space at their ends and the case of A-Z.
    Those of at least ``characters`` characters that ``documents`` documents hold
    stay in the one with the largest id only, however often they are in it.

    NULL and empty texts have one empty line.  Rows that repeat an id each count
    as a document, and keep or lose the same lines.  A row without id keeps all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    hashed = texts.where("id IS NOT NULL").mapInArrow(partial(_line_hashes, characters=characters), "id long, line binary")
    folder = working_folder(spark, "repeated-lines")
    hashed.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("id long, line binary, batch long").parquet(f"{folder}/lines")
    index = LineIndex(spark, folder, documents)
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch))

    frequent = index.entries().where(F.col("n") >= documents)
    frequent = frequent.withColumn("part", F.explode(F.array(*[F.lit(k).cast("long") for k in range(SPREAD)])))
    dealt = lines.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(SPREAD)))
    repeated = dealt.join(frequent, ["line", "part"]).where("id < last").groupBy("id").agg(F.collect_set("line").alias("repeated"))
    schema = "doc_id long, text string, n_lines long, n_dropped long"
    found = working_table(repeated, "repeated-lines-by-document").hint("merge")  # grows with the corpus: never broadcast
    return texts.join(found, "id", "left").mapInArrow(_without, schema)


def line_hash(line: bytes, characters: int) -> bytes | None:
    """Hash of a line apart from outer white space and the case of A-Z; None if it is shorter than ``characters``."""
    line = line.strip()
    if len(line) < characters or (len(line) < 4 * characters and len(line.decode("utf-8", "replace")) < characters):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def _line_hashes(batches: Iterator[pa.RecordBatch], characters: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        ids, hashes = [], []
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found = {line_hash(line, characters) for line in _lines(text)} - {None}
            ids += [doc_id] * len(found)
            hashes += found
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], ["id", "line"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts, sizes, dropped = [], [], []
        for text, repeated in zip(batch["text"].to_pylist(), batch["repeated"].to_pylist(), strict=True):
            lines = _lines(text)
            sizes.append(len(lines))
            if repeated:
                repeated = set(repeated)
                lines = [line for line in lines if line_hash(line, 0) not in repeated]
            texts.append(b"\n".join(lines).decode("utf-8", "surrogatepass"))
            dropped.append(sizes[-1] - len(lines))
        columns = [batch["id"], pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])
