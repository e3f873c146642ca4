"""Exact deduplication with a streaming query whose state never expires.

Each document is reduced to the SHA-256 digest of its normalised text, its id
and the file that holds it.  A streaming aggregation reads these rows and
keeps, for each digest ever seen, the document to keep and the number of
documents; RocksDB holds this state on disk and in the checkpoint, so it may
outgrow memory and a stopped run goes on where it was.  Documents whose digest
was seen before are hits, and their full text is compared with that of the
document kept.  Texts that differ in spite of equal digests are told apart by
the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import working_folder, working_table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # without this every partition of the state reserves megabytes of disk that it may never fill
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def lower_ascii(text: Column) -> Column:
    """The text with only A-Z lower-cased."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalized(text: Column) -> Column:
    """The text with only A-Z lower-cased; NULL counts as empty."""
    return lower_ascii(F.coalesce(text.cast("string"), F.lit("")))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)`` for each row of ``docs``.

    Of equal texts the row with the largest id is kept.  NULL, empty and
    repeated texts need no special care: NULL equals the empty text.  A row
    without id is kept only if no row with an id has its text.  Rows that
    repeat both id and text stand for one document and are kept together.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), normalized(F.col(text_column)).alias("text"))
    folder = working_folder(spark, "exact-duplicates")
    arrivals = texts.select("id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("place"))
    arrivals.write.parquet(f"{folder}/arrivals")
    seen = remember_digests(spark, f"{folder}/arrivals", folder)
    found = spark.read.parquet(f"{folder}/arrivals").join(seen, "digest", "left")

    members = found.where("size > 1 AND id IS NOT NULL").select("id", "digest", "keep_id").distinct()
    hits = working_table(texts.join(members, "id"), "exact-duplicates-hits")
    kept_texts = hits.where("id = keep_id").select("digest", F.col("text").alias("kept_text")).distinct()
    false_hits = hits.join(kept_texts, "digest").where("text <> kept_text").select("digest").distinct()
    if not false_hits.isEmpty():
        found = _told_apart(texts.select("id", "text", digest(F.col("text")).alias("digest")), found, false_hits)
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def remember_digests(spark: SparkSession, arrivals: str, folder: str) -> DataFrame:
    """``(digest, keep_id, keep_place, size)`` of all rows that ever arrived in ``arrivals``.

    Call it again with the same ``folder`` when files were added, or after a
    stop: state and progress are kept there, and only new files are read.
    """
    session = spark.newSession()  # the state settings hold for this query only
    for key, value in STATE_SETTINGS.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/seen/batch={batch}")

    schema = "id long, digest string, place string"
    (
        session.readStream.schema(schema)
        .option("maxBytesPerTrigger", 64 << 30)
        .parquet(arrivals)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "place")).alias("keep"), F.count(F.lit(1)).alias("size"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .foreachBatch(store)
        .start()
        .awaitTermination()
    )
    changes = spark.read.schema(
        "digest string, keep struct<id: long, place: string>, size long, batch long"
    ).parquet(f"{folder}/seen")
    latest = changes.groupBy("digest").agg(F.max("keep").alias("keep"), F.max("size").alias("size"))
    return latest.select("digest", F.col("keep.id").alias("keep_id"), F.col("keep.place").alias("keep_place"), "size")


def _told_apart(texts: DataFrame, found: DataFrame, false_hits: DataFrame) -> DataFrame:
    """Group the documents of ambiguous digests by their full texts."""
    unclear = texts.join(false_hits, "digest", "left_semi")
    groups = unclear.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("size"))
    columns = ["id", "digest", "keep_id", "size"]
    clear = found.join(false_hits, "digest", "left_anti")
    return clear.select(columns).unionByName(unclear.join(groups, ["digest", "text"]).select(columns))
