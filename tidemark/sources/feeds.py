"""Delivered feeds.

A feed folder holds one Parquet table per dataset (``claim_feed``,
``member_feed``, ``provider_feed``): the union of every delivered file, one
row per delivered line, with ``source_file`` and ``received_at``.  Raw CSV
deliveries can be read with :func:`read_csv_delivery`, which produces the
same shape.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.sources.spec import FeedSpec
from tidemark.sources.tables import shuffles_removed

# Keeps every value as it is: outer spaces, quotes, backslashes and line breaks
# within fields.  Only the empty text can't be told from NULL.
EXACT_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
DELIVERY = "delivery"  # names the folders of CSV files: arrival in microseconds since 1970, a space, any name


def feed_path(feed_dir: str, spec: FeedSpec) -> str:
    return os.path.join(feed_dir, f"{spec.feed_table}.parquet")


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    spec: FeedSpec,
    received_after=None,
    received_until=None,
) -> DataFrame:
    """The feed of ``spec`` with its declared all-nullable schema.

    ``received_after`` (exclusive) and ``received_until`` (inclusive) cut the
    feed by arrival time; both filters reach the Parquet scan.
    """
    df = spark.read.schema(spec.feed_schema).parquet(feed_path(feed_dir, spec))
    if received_after is not None:
        df = df.where(F.col("received_at") > F.lit(received_after))
    if received_until is not None:
        df = df.where(F.col("received_at") <= F.lit(received_until))
    return df


def read_csv_delivery(
    spark: SparkSession,
    paths: str | Sequence[str],
    spec: FeedSpec,
    received_at: datetime,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delivered CSV files with the declared schema, as feed rows.

    Columns bind by position.  No parse mode is forced, so a malformed field
    becomes NULL.  ``source_file`` is the path of each file; every row gets
    the one ``received_at`` of the delivery.
    """
    reader = spark.read.schema(spec.schema).option("header", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    return df.select(
        *spec.columns,
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(received_at).cast("timestamp").alias("received_at"),
    )


def write_csv_files(rows: DataFrame, folder: str, spec: FeedSpec) -> None:
    """Write feed rows as delivered CSV files, compressed: one for each ``source_file`` and ``received_at``."""
    delivery = F.concat_ws(" ", F.unix_micros("received_at"), "source_file")
    files = rows.select(*spec.columns, delivery.alias(DELIVERY)).repartition(DELIVERY)
    with shuffles_removed(rows.sparkSession):
        files.write.partitionBy(DELIVERY).options(**EXACT_CSV, quoteAll="true", compression="gzip").csv(f"{folder}/{spec.name}")


def _arrival() -> Column:
    return F.timestamp_micros(F.split_part(DELIVERY, F.lit(" "), F.lit(1)).cast("long")).alias("received_at")


def read_csv_files(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """All CSV files of one dataset below ``folder``, as feed rows.

    They lie in ``<dataset>/delivery=<arrival> <name>/``.  A filter on
    ``received_at`` opens only the files that arrived then.
    """
    schema = StructType([*spec.schema.fields, StructField(DELIVERY, StringType())])
    files = spark.read.schema(schema).options(**EXACT_CSV).csv(f"{folder}/{spec.name}")
    return files.select(
        *spec.columns,
        F.col("_metadata.file_path").alias("source_file"),
        _arrival(),
    )


def list_csv_files(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """``source_file`` and ``received_at`` of all files that ``read_csv_files`` reads, without opening them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv*").load(f"{folder}/{spec.name}")
    return files.select(F.col("_metadata.file_path").alias("source_file"), _arrival())
