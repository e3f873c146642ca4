"""Working tables: intermediate results kept in the shared checkpoint folder.

An intermediate result that several later steps read is written once as
Parquet under ``spark.checkpoint.dir``.  Losing an executor then costs a re-read,
not a recomputation, and every executor sees the same files.  The folders are
the library's own and are removed when the Spark application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_root


def working_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder in the shared checkpoint folder, removed when Spark stops."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def working_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new working folder and return a frame that reads it."""
    path = f"{working_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
