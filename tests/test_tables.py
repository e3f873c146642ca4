"""Partition replacement and pending sets."""

from __future__ import annotations

import datetime as dt
import os
import time
from urllib.parse import unquote, urlparse

from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from tidemark.operators.changes import PendingSet
from tidemark.sources import tables as T

SCHEMA = StructType([StructField("v", IntegerType()), StructField("m", DateType())])
JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def test_replace_listed_partitions_only(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    T.write_table(
        spark.createDataFrame([(1, JAN), (2, FEB), (3, MAR), (4, None)], SCHEMA), path, partition_by=["m"]
    )
    jan_files = sorted(os.listdir(os.path.join(path, "m=2024-01-01")))
    T.replace_partitions(spark, spark.createDataFrame([(20, FEB)], SCHEMA), path, "m", [FEB, MAR, None], SCHEMA)
    rows = sorted(tuple(r) for r in T.read_table(spark, path, SCHEMA).collect())
    assert rows == [(1, JAN), (20, FEB)]
    assert sorted(os.listdir(os.path.join(path, "m=2024-01-01"))) == jan_files
    T.replace_partitions(spark, spark.createDataFrame([], SCHEMA), path, "m", [], SCHEMA)
    assert T.read_table(spark, path, SCHEMA).count() == 2


def test_pending_set_accumulates_and_acknowledges(spark, scratch_dir):
    pending = PendingSet(spark, scratch_dir)
    pending.mark(["gold"], [JAN], "run1")
    pending.mark(["gold"], [FEB, JAN], "run2")
    read = pending.pending_marks("gold").checkpoint()
    assert sorted(r[0] for r in pending.pending("gold").collect()) == [JAN, FEB]
    pending.mark(["gold"], [MAR], "run3")
    pending.acknowledge(read)
    assert [r[0] for r in pending.pending("gold").collect()] == [MAR]
    assert pending.pending("metrics").count() == 0


def test_a_materialised_frame_is_stored_compressed(spark):
    rows = spark.range(200_000).selectExpr("id", "concat('landing/claims/', id % 7) AS file", "CAST(NULL AS date) AS day")
    stored = T.materialize(rows)
    files = stored.inputFiles()
    assert sum(os.path.getsize(unquote(urlparse(name).path)) for name in files) < 2_000_000
    assert stored.dtypes == rows.dtypes
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 200_000
    assert T.materialize(rows.where("false")).isEmpty()


def _shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(k).getName().startswith("shuffle_") for k in range(files.size()))


def test_a_job_leaves_neither_steps_nor_shuffles(spark, scratch_dir):
    steps = []

    @T.removes_steps
    def job(spark, path):
        rows = T.materialize(spark.range(1000).repartition("id"))
        steps.extend(rows.inputFiles())
        T.write_table(rows.repartition("id"), path)

    spark._jvm.System.gc()
    before = _shuffle_files(spark)
    path = os.path.join(scratch_dir, "t")
    job(spark, path)
    until = time.monotonic() + 10
    while _shuffle_files(spark) > before and time.monotonic() < until:
        time.sleep(0.1)
    assert _shuffle_files(spark) <= before
    assert steps and not any(os.path.exists(unquote(urlparse(name).path)) for name in steps)
    assert spark.read.parquet(path).count() == 1000
    assert T.materialize(spark.range(3)).count() == 3  # outside of jobs copies stay
