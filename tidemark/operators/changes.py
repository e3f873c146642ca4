"""Change tracking: watermarks, impacted keys and partitions, pending sets.

A *watermark* here is a stored maximum ingestion time, unrelated to Structured
Streaming's event-time watermark.  Comparisons are strict: a row is new when
its change time is later than the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from tidemark.operators.conform import fits_broadcast
from tidemark.sources.tables import read_table_or_empty


def high_watermark(df: DataFrame, column: str):
    """Greatest value of ``column``; None for an empty table."""
    return df.agg(F.max(column)).first()[0]


def changed_since(df: DataFrame, column: str, watermark) -> DataFrame:
    """Rows whose change time is strictly after ``watermark`` (all rows if None)."""
    if watermark is None:
        return df
    return df.where(F.col(column) > F.lit(watermark))


def impacted_keys(
    facts: DataFrame,
    fact_key: str,
    watermark,
    dimensions: Sequence[tuple],
    change_column: str = "ingested_at",
) -> DataFrame:
    """Distinct non-NULL fact keys changed after ``watermark``, or whose
    dimension row (matched on the named foreign key) changed after it.

    A dimension is ``(rows, foreign key)``, with a watermark of its own as a
    third member where its feed has come further or less far than the facts.
    Each dimension test is a left-semi join on the changed dimension keys, so
    it needs no distinct on the dimension side.  With no watermark every
    non-NULL key is impacted.
    """
    keyed = facts.where(F.col(fact_key).isNotNull())
    if watermark is None:
        return keyed.select(fact_key).distinct()
    parts = [changed_since(keyed, change_column, watermark).select(fact_key)]
    for dim, fk, *own in dimensions:
        since = own[0] if own else watermark
        changed = changed_since(dim.where(F.col(fk).isNotNull()), change_column, since)
        parts.append(keyed.join(changed.select(fk), on=fk, how="left_semi").select(fact_key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def impacted_rows(
    facts: DataFrame,
    fact_key: str,
    watermark,
    dimensions: Sequence[tuple],
    change_column: str = "ingested_at",
) -> DataFrame:
    """The whole rows of the ``facts`` that :func:`impacted_keys` names, for facts with one row per key.

    They are picked in one pass.  Facts stay where they are as long as few enough
    dimension rows changed; see :func:`fits_broadcast`.
    """
    rows = facts.where(F.col(fact_key).isNotNull())
    if watermark is None:
        return rows
    hit = F.col(change_column) > F.lit(watermark)
    for number, (dim, fk, *own) in enumerate(dimensions):
        changed = changed_since(dim.where(F.col(fk).isNotNull()), change_column, own[0] if own else watermark)
        flag = f"_changed_{number}"
        keys = changed.select(fk).distinct().withColumn(flag, F.lit(True))
        rows = rows.join(F.broadcast(keys) if fits_broadcast(keys) else keys, fk, "left")
        hit = hit | F.col(flag).isNotNull()
    return rows.where(hit).select(facts.columns)


def impacted_partitions(
    before: DataFrame,
    after: DataFrame,
    keys: DataFrame,
    key: str,
    partition_column: str,
    keep_null: bool = False,
) -> DataFrame:
    """Partitions the impacted ``keys`` occupied ``before`` and occupy ``after``.

    A key that moves partition contributes both.  NULL partitions are left out
    unless ``keep_null``.
    """
    old = before.join(keys, on=key, how="left_semi").select(partition_column)
    new = after.join(keys, on=key, how="left_semi").select(partition_column)
    out = old.unionByName(new).distinct()
    if not keep_null:
        out = out.where(F.col(partition_column).isNotNull())
    return out


def distinct_partitions(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    out = df.select(column).distinct()
    return out if keep_null else out.where(F.col(column).isNotNull())


# --- pending partition sets, kept as append-only control tables -------------

PENDING_SCHEMA = StructType(
    [
        StructField("consumer", StringType(), False),
        StructField("claim_month", DateType(), True),
        StructField("run_id", StringType(), False),
        StructField("marked_at", TimestampType(), True),
    ]
)


class PendingSet:
    """Months a producer marked for a consumer, until the consumer acknowledges.

    Marks and acknowledgements are appended to two Parquet tables, so a crash
    never loses a mark: a month stays pending until the consumer appends the
    exact marks it read, after all of its writes.  Months marked meanwhile
    stay pending.  Each consumer has its own set.
    """

    def __init__(self, spark: SparkSession, root: str, column: str = "claim_month"):
        self.spark = spark
        self.marks_path = f"{root}/pending_marks"
        self.acks_path = f"{root}/pending_acks"
        self.column = column

    def _read(self, path: str) -> DataFrame:
        return read_table_or_empty(self.spark, path, PENDING_SCHEMA)

    def mark(self, consumers: Sequence[str], months: Sequence, run_id: str, marked_at=None) -> None:
        rows = [(c, m, run_id, marked_at) for c in consumers for m in months]
        if rows:
            self.spark.createDataFrame(rows, PENDING_SCHEMA).write.mode("append").parquet(
                self.marks_path
            )

    def pending_marks(self, consumer: str) -> DataFrame:
        marks = self._read(self.marks_path).where(F.col("consumer") == consumer)
        acks = self._read(self.acks_path).where(F.col("consumer") == consumer)
        return marks.join(
            acks,
            (marks["run_id"] == acks["run_id"])
            & marks["claim_month"].eqNullSafe(acks["claim_month"]),
            "left_anti",
        )

    def pending(self, consumer: str) -> DataFrame:
        """The consumer's pending months, each once."""
        return self.pending_marks(consumer).select("claim_month").distinct()

    def acknowledge(self, marks: DataFrame) -> None:
        """Record that the consumer has applied exactly these marks."""
        marks.select(*[f.name for f in PENDING_SCHEMA.fields]).write.mode("append").parquet(
            self.acks_path
        )


WATERMARK_SCHEMA = StructType(
    [
        StructField("job", StringType(), False),
        StructField("watermark", TimestampType(), True),
        StructField("run_id", StringType(), False),
    ]
)


class Watermarks:
    """Per-job high watermarks, appended after a job's writes complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/watermarks"

    def get(self, job: str):
        df = read_table_or_empty(self.spark, self.path, WATERMARK_SCHEMA)
        return df.where(F.col("job") == job).agg(F.max("watermark")).first()[0]

    def store(self, job: str, watermark, run_id: str) -> None:
        self.spark.createDataFrame([(job, watermark, run_id)], WATERMARK_SCHEMA).write.mode(
            "append"
        ).parquet(self.path)


BATCH_SCHEMA = StructType(
    [
        StructField("job", StringType(), False),
        StructField("received_at", TimestampType(), True),
        StructField("source_file", StringType(), True),
    ]
)


class LateBatchError(ValueError):
    """A file turned up that should have been applied before files already applied."""


class AppliedBatches:
    """The delivered files each job has applied, to tell late files from repeated ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/applied_batches"

    def require_known(self, job: str, rows: DataFrame) -> None:
        """Raise if ``rows``, all at or before the watermark, hold a file never applied."""
        known = read_table_or_empty(self.spark, self.path, BATCH_SCHEMA).where(F.col("job") == job)
        files = ["received_at", "source_file"]
        late = rows.select(files).distinct().join(known.select(files), files, "left_anti").first()
        if late:
            raise LateBatchError(
                f"{job}: {late.source_file}, received {late.received_at}, arrived after later files were applied; "
                "rebuild the table from all files in order"
            )

    def store(self, job: str, rows: DataFrame) -> None:
        files = rows.select(F.lit(job).alias("job"), "received_at", "source_file").distinct()
        files.coalesce(1).write.mode("append").parquet(self.path)
