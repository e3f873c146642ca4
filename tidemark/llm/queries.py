"""The corpus operators applied to whole tables, as functions of ``(spark, folder)``.

``folder`` holds ``documents.parquet``, ``pages.parquet``, ``benchmark.parquet``
and ``labels.parquet``.  Tokenizer files come from ``tokenizers``, by default
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.benchmark_leaks import benchmark_leaks
from tidemark.llm.exact_duplicates import exact_duplicates, lower_ascii
from tidemark.llm.filter_audit import audit_filters, first_of_equal_texts
from tidemark.llm.languages import identify_languages, language_prototypes
from tidemark.llm.manifest import folded, leaf_digest, merkle_witnesses
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.repeated_lines import drop_repeated_lines
from tidemark.llm.sharding import assign_shards
from tidemark.llm.storage import working_table
from tidemark.llm.token_counts import count_tokens, ranked_vocabulary
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.llm.url_rules import Rule, judge_urls

SHARDS = [f"shard-{k:03}" for k in range(256)]
URL_RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
END_OF_DOCUMENT = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(parts: int) -> Column:
    """A document's part for held-out tests: the remainder of its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of words."""
    return near_duplicates(read(spark, folder, "documents"), words=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read(spark, folder, "documents")
    held_out = fold(3) == 1
    predicted = identify_languages(docs, language_prototypes(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other parameters."""
    return benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 256, with the text's size for a check of the balance."""
    docs = read(spark, folder, "documents").select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return assign_shards(docs, ["doc_id"], SHARDS)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every text, apart from the case of A-Z."""
    return exact_duplicates(read(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_json(tokenizers), END_OF_DOCUMENT)


def tokenizer_json(tokenizers: str | None = None) -> str:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents")
    held_out = fold(5) == 0
    model = fit_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary of 32,000 pieces."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, folder, "documents"), ranked_vocabulary(model))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents by source, and a drill that must expose changed texts.

    In every fifth document A-Z are lower-cased after the manifest was made;
    ``verified`` says whether the document as it is now still leads to the root.
    """
    docs = read(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*fields, F.col("text"))
    changed = leaf_digest(*fields, lower_ascii(F.col("text")))
    leaves = docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
        F.when(fold(5) == 0, changed).otherwise(leaf).alias("present"),
    )
    siblings = F.transform("witness", lambda step: F.concat(step.left, step.right))
    found = merkle_witnesses(leaves).withColumn("folded_root", folded(F.col("present"), F.col("witness")))
    return found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they may run.

    Documents fail when they (A) have fewer than 200 words, (B) repeat more than
    half of their words, (C) have more than 2 % capitals, (D) hold a special
    character or (E) repeat the text of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, ascii_uppercase, ""))
    docs = read(spark, folder, "documents").select("doc_id", "source", text.alias("text"), words.alias("words"))
    measured = docs.select(
        "doc_id", "source", F.sha2("text", 256).alias("digest"),
        F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        (100 * capitals > 2 * F.length("text")).alias("shouts"), F.col("text").rlike("[#$%&*|]").alias("special"),
    )
    judged = read(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = first_of_equal_texts(working_table(measured, "filter-measures"), "doc_id", "digest").join(judged, "doc_id", "left")
    filters = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": F.col("shouts"),
        "D": F.col("special"),
        "E": ~F.col("is_first"),
    }
    return audit_filters(rows, filters, F.col("source"), {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because at least five hold them, and the digest of the rest."""
    found = drop_repeated_lines(read(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
