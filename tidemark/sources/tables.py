"""Parquet layer tables: declared-schema reads and partition replacement.

Tables are plain Parquet folders, optionally partitioned by one column.
Writes that replace data always go through Spark's own overwrite modes:

* :func:`write_table` - whole-table write (static overwrite drops vanished
  partitions) or append;
* :func:`replace_partitions` - replace exactly a listed set of partitions:
  listed partitions with new rows are rewritten (dynamic overwrite), listed
  partitions without rows are emptied (static ``INSERT OVERWRITE`` of that one
  partition from an empty input), unlisted partitions are not touched.

A frame that reads the table it rewrites must be cut from its lineage first
(:func:`materialize`, a copy in the shared checkpoint folder).
A swap of several partitions is not atomic, so the jobs keep every step
replayable: redoing a replacement with the same rows gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import work_dir

# Fingerprints and ids take up to half the space that they take with the default codec.
COMPRESSION = "zstd"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the copies that the running job has made.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0)
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read with the declared schema, columns in declared order.

    Partition columns come back at their declared position (Spark would move
    them to the end), and an empty partitioned table still reads.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if table_exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write a whole table; an overwrite replaces every partition (static mode)."""
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the writes inside go when each write ends.

    Else they stay until the driver happens to collect its garbage, and a job of
    many steps fills the disks with them.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write the rows to the shared checkpoint folder and read them from there.

    Compressed by column, they take a fraction of the space of an RDD checkpoint,
    which also computes its last stage twice.  Within a job marked with
    :func:`removes_steps` the copy lasts as long as the job.
    """
    path = work_dir(df.sparkSession, "steps")
    steps = _STEPS.get()
    if steps is not None:
        steps.append(path)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def removes_steps(job: Callable) -> Callable:
    """Marks a job, given the session first, that returns no frame: its materialised steps are removed when it ends."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        steps: list[str] = []
        outer = _STEPS.set(steps)
        try:
            return job(spark, *args, **kwargs)
        finally:
            _STEPS.reset(outer)
            for step in steps:
                path = spark._jvm.org.apache.hadoop.fs.Path(step)
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    return run


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if hasattr(value, "isoformat") and not hasattr(value, "hour"):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def replace_partitions(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    partition_column: str,
    values: Sequence,
    schema: StructType,
) -> None:
    """Replace exactly the listed partitions of the table at ``path``.

    ``new_rows`` (declared ``schema``) must fall inside ``values`` and must
    not read the table itself (materialise it first).  An empty list is a
    no-op.  Listed partitions without new rows disappear.
    """
    listed = list(dict.fromkeys(values))
    if not listed:
        return
    outside = new_rows.where(
        ~F.coalesce(
            F.col(partition_column).isin([v for v in listed if v is not None]), F.lit(False)
        )
        & ~(F.col(partition_column).isNull() & F.lit(None in listed))
    )
    if not outside.isEmpty():
        raise ValueError("new rows fall outside the partitions being replaced")
    ordered = new_rows.select(*[f.name for f in schema.fields])
    if not table_exists(spark, path):
        write_table(ordered, path, partition_by=[partition_column])
        return
    with shuffles_removed(spark):
        (
            ordered.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy(partition_column)
            .parquet(path)
        )
    present = {
        r[0] for r in new_rows.select(partition_column).distinct().collect()
    }
    emptied = [v for v in listed if v not in present]
    if emptied:
        _empty_partitions(spark, path, partition_column, emptied, schema)


def _empty_partitions(
    spark: SparkSession, path: str, partition_column: str, values: Sequence, schema: StructType
) -> None:
    """Remove listed partitions through a static overwrite with no rows."""
    name = f"tidemark_swap_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        for f in schema.fields
        if f.name != partition_column
    )
    part_type = next(f.dataType.simpleString() for f in schema.fields if f.name == partition_column)
    data_cols = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema.fields
        if f.name != partition_column
    )
    spark.sql(
        f"CREATE TABLE {name} ({cols}, `{partition_column}` {part_type}) USING parquet "
        f"PARTITIONED BY (`{partition_column}`) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE {name} PARTITION (`{partition_column}` = {_sql_literal(value)}) "
                f"SELECT {data_cols} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
