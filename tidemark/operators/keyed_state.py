"""Keyed state over arriving batches: fingerprint, quarantine, change-only upsert.

Rows arrive in batches (all rows sharing one ``received_at``).  For each
business key a batch either

* delivers one content (identical lines count once) - the key is *accepted*
  for that batch: an ``insert`` if the key is new, an ``update`` if the
  content's fingerprint differs from the stored one, else ``unchanged``;
* delivers two or more different contents - the key is ``quarantined`` for
  that batch and keeps its prior row.

A stored row is replaced only when its fingerprint changes, so its
``source_file`` and ``ingested_at`` belong to the earliest batch that
delivered the current content since its last change.  Rows whose key is NULL
are identified by their fingerprint: one stored row per distinct content.

Applying batches one at a time and applying many at once give the same
result, because the state of a key is a pure function of its ordered
sequence of accepted contents.  :func:`classify_batches` therefore handles a
single daily batch, a backlog of thousands, or a full replay with the same
plan: window functions that all share a single exchange and sort by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.functions.hashing import row_fingerprint

# Identity of a row whose business key is NULL: its fingerprint.
NULL_KEY_IDENTITY = "_null_key_hash"

INSERT, UPDATE, UNCHANGED, QUARANTINED = "insert", "update", "unchanged", "quarantined"


def stamp_lineage(rows: DataFrame, columns: Sequence[str], dataset_name: str) -> DataFrame:
    """Business columns unchanged, then ``source_file``, ``record_hash``,
    ``ingested_at`` (the batch's arrival time) and ``record_source``.

    ``rows`` carries ``source_file`` and ``received_at``; every row of one
    batch therefore gets the same ingestion time.
    """
    return rows.select(
        *[F.col(c) for c in columns],
        F.col("source_file"),
        row_fingerprint(columns).alias("record_hash"),
        F.col("received_at").alias("ingested_at"),
        F.lit(dataset_name).alias("record_source"),
    )


def without_fingerprints(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The keyed table as it is stored: ``record_hash`` is NULL where it follows from the ``columns``.

    Fingerprints don't compress and would take over half the table's space.
    Only those that differ are kept, as of a row delivered with -0.0.
    """
    differs = F.col("record_hash") != row_fingerprint(columns)
    return table.withColumn("record_hash", F.when(differs, F.col("record_hash")))


def with_fingerprints(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A table stored by :func:`without_fingerprints`, with every ``record_hash``."""
    return table.withColumn("record_hash", F.coalesce("record_hash", row_fingerprint(columns)))


def _identity_cols(key: str) -> list[str]:
    return [key, NULL_KEY_IDENTITY]


def _without_negative_zeros(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """-0.0 and 0.0 are the same content."""
    doubles = [c for c in columns if rows.schema[c].dataType == DoubleType()]
    return {c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in doubles}


def classify_batches(
    stamped: DataFrame,
    key: str,
    columns: Sequence[str],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Outcome of every (key, batch) in ``stamped``, applied after ``stored``.

    ``stamped`` has the business ``columns`` plus ``source_file``,
    ``record_hash`` and ``ingested_at`` (the batch time) - the output of
    :func:`stamp_lineage`.  ``stored`` is an existing keyed table with the
    same columns (its rows are treated as already-accepted versions); every
    batch in ``stamped`` must be later than every row of ``stored``.

    Returns one row per (identity, batch) with the batch's content
    (``record_hash`` and the business columns; for a quarantined key the
    smallest fingerprint), ``outcome``, ``previous_hash`` (the stored
    fingerprint before the batch), ``version_count`` (distinct contents of the
    key in the batch), ``run_ingested_at`` / ``run_source_file`` (lineage of
    the current content after the batch) and ``is_latest`` (last accepted
    batch of the identity).  Rows coming from ``stored`` have outcome NULL.
    """
    lines = stamped.select(
        *columns,
        "source_file",
        F.col("ingested_at").alias("batch_at"),
        F.lit(None).cast("string").alias("_stored_hash"),
        F.lit(False).alias("_stored"),
        F.when(F.col(key).isNull(), F.col("record_hash")).alias(NULL_KEY_IDENTITY),
    )
    if stored is not None:
        lines = lines.unionByName(
            stored.select(
                *columns,
                "source_file",
                F.col("ingested_at").alias("batch_at"),
                F.when(F.col("record_hash") != row_fingerprint(columns), F.col("record_hash")).alias("_stored_hash"),
                F.lit(True).alias("_stored"),
                F.when(F.col(key).isNull(), F.col("record_hash")).alias(NULL_KEY_IDENTITY),
            )
        )
    # The only exchange.  Fingerprints are taken after it: random text doesn't
    # compress and would double the bytes moved.  Only a stored one that differs,
    # as that of a row delivered with -0.0, is moved.
    lines = (
        lines.repartition(*_identity_cols(key))
        .withColumn("record_hash", F.coalesce("_stored_hash", row_fingerprint(columns)))
        .withColumns(_without_negative_zeros(stamped, columns))
    )

    by_key = Window.partitionBy(*_identity_cols(key))
    in_order = by_key.orderBy("batch_at", "record_hash", "source_file")
    same_batch = by_key.orderBy("batch_at").rangeBetween(0, 0)
    content = F.struct(*columns)  # compared itself: different contents may share a fingerprint
    # The finer ordering is computed first so the per-batch window reuses its sort.
    versions = (
        lines.withColumn("_prev_at", F.lag("batch_at").over(in_order))
        .withColumns(
            {
                "_least": F.min(content).over(same_batch),
                "_greatest": F.max(content).over(same_batch),
                "version_count": F.size(F.collect_set(content).over(same_batch)),
                "batch_line_count": F.count(F.lit(1)).over(same_batch),
            }
        )
        # One representative row per (identity, batch): smallest fingerprint,
        # then smallest file name.
        .where(F.col("_prev_at").isNull() | (F.col("_prev_at") != F.col("batch_at")))
        .withColumn("_conflict", ~F.col("_least").eqNullSafe(F.col("_greatest")))
    )
    accepted_order = by_key.orderBy("batch_at")
    accepted = versions.where(~F.col("_conflict"))
    prev_hash = F.lag("record_hash").over(accepted_order)
    accepted = (
        accepted.withColumn("previous_hash", prev_hash)
        .withColumn(
            "_changed",
            F.col("previous_hash").isNull() | (F.col("previous_hash") != F.col("record_hash")),
        )
        .withColumn(
            "outcome",
            F.when(F.col("_stored"), F.lit(None).cast("string"))
            .when(F.col("previous_hash").isNull(), F.lit(INSERT))
            .when(F.col("_changed"), F.lit(UPDATE))
            .otherwise(F.lit(UNCHANGED)),
        )
    )
    upto = accepted_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    accepted = (
        accepted.withColumn(
            "run_ingested_at",
            F.last(F.when(F.col("_changed"), F.col("batch_at")), ignorenulls=True).over(upto),
        )
        .withColumn(
            "run_source_file",
            F.last(F.when(F.col("_changed"), F.col("source_file")), ignorenulls=True).over(upto),
        )
        .withColumn("is_latest", F.lead("batch_at").over(accepted_order).isNull())
    )
    quarantined = versions.where(F.col("_conflict")).select(
        *versions.columns,
        F.lit(None).cast("string").alias("previous_hash"),
        F.lit(False).alias("_changed"),
        F.lit(QUARANTINED).alias("outcome"),
        F.lit(None).cast("timestamp").alias("run_ingested_at"),
        F.lit(None).cast("string").alias("run_source_file"),
        F.lit(False).alias("is_latest"),
    )
    out = accepted.unionByName(quarantined)
    return out.select(
        *columns,
        "record_hash",
        "source_file",
        F.col("batch_at").alias("received_at"),
        "outcome",
        "previous_hash",
        "version_count",
        "batch_line_count",
        "run_ingested_at",
        "run_source_file",
        "is_latest",
        "_stored",
        NULL_KEY_IDENTITY,
    )


def latest_state(classified: DataFrame, columns: Sequence[str], dataset_name: str) -> DataFrame:
    """The keyed table after every classified batch: one row per identity."""
    return classified.where(F.col("is_latest")).select(
        *[F.col(c) for c in columns],
        F.col("run_source_file").alias("source_file"),
        F.col("record_hash"),
        F.col("run_ingested_at").alias("ingested_at"),
        F.lit(dataset_name).alias("record_source"),
    )


def keyed_upsert_if_changed(
    stored: DataFrame | None,
    batches: DataFrame,
    key: str,
    columns: Sequence[str],
    dataset_name: str,
) -> DataFrame:
    """Apply stamped ``batches`` (any number, in arrival order) to ``stored``."""
    classified = classify_batches(batches, key, columns, stored)
    return latest_state(classified, columns, dataset_name)


def change_feed(classified: DataFrame, key: str) -> DataFrame:
    """Each insert and update the batches caused, for non-NULL keys."""
    return classified.where(
        F.col(key).isNotNull() & F.col("outcome").isin(INSERT, UPDATE)
    ).select(
        F.col(key),
        "received_at",
        F.col("outcome").alias("change_type"),
        "record_hash",
        "previous_hash",
    )


def version_history(classified: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Type-2 history: one row per batch that inserted or changed a non-NULL key.

    ``valid_to`` is the next version's ``valid_from`` (NULL for the current
    one), so versions of a key never overlap.
    """
    changes = classified.where(
        F.col(key).isNotNull() & F.col("outcome").isin(INSERT, UPDATE)
    )
    nxt = Window.partitionBy(*_identity_cols(key)).orderBy("received_at")  # rows are dealt like this already
    return changes.select(
        *[F.col(c) for c in columns],
        "record_hash",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(nxt).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def conflicting_keys(classified: DataFrame, key: str) -> DataFrame:
    """Keys delivered with two or more different contents within one batch."""
    return classified.where(
        F.col(key).isNotNull() & (F.col("outcome") == F.lit(QUARANTINED))
    ).select(
        F.col(key).alias("key_value"),
        "received_at",
        F.col("batch_line_count").alias("line_count"),
        F.col("version_count").cast("long").alias("version_count"),
    )


def latest_delivered(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], arrival: str) -> tuple[DataFrame, DataFrame]:
    """The row that each combination of ``keys`` was last delivered with, and the rows that can't be applied.

    Unlike the change-only upsert, every delivery counts, the unchanged ones
    too.  Rows with a NULL key, and different contents for the same keys in one
    batch (rows of one ``arrival``), go to the second frame and leave the row
    of earlier batches in place.
    """
    lines = rows.select(*columns, arrival).distinct()
    keyed = F.lit(True)
    for key in keys:
        keyed &= F.col(key).isNotNull()
    contents = lines.where(keyed).groupBy(*keys, arrival).agg(F.count(F.lit(1)).alias("contents"), F.first(F.struct(*columns)).alias("row"))
    latest = (
        contents.where("contents = 1")
        .groupBy(*keys)
        .agg(F.max_by("row", arrival).alias("row"), F.max(arrival).alias(arrival))
        .select("row.*", arrival)
    )
    conflicts = lines.join(contents.where("contents > 1"), [*keys, arrival], "left_semi")
    return latest, conflicts.unionByName(lines.where(~keyed))
