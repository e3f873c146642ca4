"""The register of members and the plans they were enrolled in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.keyed_state import latest_delivered
from tidemark.plans.model import MEMBERS
from tidemark.session import work_dir
from tidemark.sources import tables as T
from tidemark.sources.feeds import read_feed

KEYS = ["member_id", "plan_id"]
COLUMNS = [*KEYS, *(column for column in MEMBERS.columns if column not in KEYS)]
SCHEMA = StructType([MEMBERS.feed_schema[column] for column in COLUMNS]).add("last_confirmed_at", "timestamp")


def confirm_member_plans(spark: SparkSession, root: str, feed_rows: DataFrame) -> None:
    """Merge delivered member rows into the register stored under ``root``.

    Each delivery replaces the row of its member and plan; a member who changed
    plan keeps one row for each.  Rows that can't be applied are added to the
    table beside it.  Merging the same rows again changes nothing.
    """
    register, quarantine = f"{root}/register", f"{root}/quarantine"
    delivered = feed_rows.withColumnRenamed("received_at", "last_confirmed_at")
    latest, refused = latest_delivered(delivered, KEYS, COLUMNS, "last_confirmed_at")
    stored = T.read_table_or_empty(spark, register, SCHEMA)
    merged = (
        stored.unionByName(latest)
        .groupBy(KEYS)
        .agg(F.max_by(F.struct(*SCHEMA.names), "last_confirmed_at").alias("row"))
        .select("row.*")
    )
    refused = refused.unionByName(T.read_table_or_empty(spark, quarantine, SCHEMA)).distinct()
    merged, refused = T.materialize(merged), T.materialize(refused)
    T.write_table(refused, quarantine)
    T.write_table(merged, register)


def member_plan_register(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per member and plan with the details last delivered, after all batches."""
    root = work_dir(spark, "member-plans")
    confirm_member_plans(spark, root, read_feed(spark, feed_dir, MEMBERS))
    return T.read_table(spark, f"{root}/register", SCHEMA)
