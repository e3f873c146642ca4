"""Small documents that the corpus tests build; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", "   \n\t", "one", "Ünïcode – ß 中文 🙂", "x" * 50_000, "a\x1cb \x00 c", "1 2 3", "one"]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents 0, 1, ... with these texts, and further columns that operators use as names themselves."""
    rows = [(k, text, "en", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, id long")


def invented_text(words: int, seed: int) -> list[str]:
    random_ = random.Random(seed)
    return ["".join(random_.choices("abcdeilmnorst", k=random_.randint(2, 6))) for _ in range(words)]
