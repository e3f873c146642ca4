"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor or a restart never goes
back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.benchmark_leaks import benchmark_leaks
from tidemark.llm.exact_duplicates import exact_duplicates
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import END_OF_DOCUMENT, read, tokenizer_json
from tidemark.llm.storage import working_table
from tidemark.llm.toxicity import fit_toxicity, score_toxicity


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``rejected``; documents without id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    return without(docs, score_toxicity(docs, model).where("score >= 0.5"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, benchmark_leaks(docs, read(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_json(), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = working_table(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
