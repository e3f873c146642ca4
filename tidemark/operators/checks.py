"""Declarative data-quality checks, evaluated in one pass per table.

A :class:`Suite` is a list of :class:`Check` values.  :func:`evaluate` turns
every row-level check into one conditional count and computes them all in a
single aggregation (one scan, partial counts combined map-side), then unpivots
the one-row result into one row per check.  Only that small report - one row
per check - ever reaches the driver, when the gate decides whether to fail.

Check kinds: ``columns_match`` (names in order), ``not_null``, ``in_set``,
``between`` (inclusive, either bound optional), ``regex`` (full match) and
``contains_set`` (each required value occurs at least once).  Except for
``not_null``, NULL values never break a check.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

log = logging.getLogger(__name__)

COLUMNS_MATCH = "columns_match"
NOT_NULL = "not_null"
IN_SET = "in_set"
BETWEEN = "between"
REGEX = "regex"
CONTAINS_SET = "contains_set"

REPORT_SCHEMA = StructType(
    [
        StructField("check_type", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("unexpected_count", LongType(), True),
        StructField("success", BooleanType(), True),
    ]
)

VERDICT_SCHEMA = StructType(
    [
        StructField("layer", StringType(), True),
        StructField("dataset_name", StringType(), True),
        StructField("checks", LongType(), True),
        StructField("failed_checks", ArrayType(StringType(), True), True),
        StructField("success", BooleanType(), True),
    ]
)


@dataclass(frozen=True)
class Check:
    check_type: str
    column: str | None = None
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    pattern: str | None = None
    columns: tuple[str, ...] = ()


def columns_match(columns: Sequence[str]) -> Check:
    return Check(COLUMNS_MATCH, columns=tuple(columns))


def not_null(column: str) -> Check:
    return Check(NOT_NULL, column)


def in_set(column: str, values: Sequence) -> Check:
    return Check(IN_SET, column, values=tuple(values))


def between(column: str, min_value: float | None = None, max_value: float | None = None) -> Check:
    return Check(BETWEEN, column, min_value=min_value, max_value=max_value)


def matches(column: str, pattern: str) -> Check:
    return Check(REGEX, column, pattern=pattern)


def contains(column: str, values: Sequence) -> Check:
    return Check(CONTAINS_SET, column, values=tuple(values))


@dataclass(frozen=True)
class Suite:
    layer: str
    dataset: str
    checks: tuple[Check, ...] = field(default_factory=tuple)

    @property
    def name(self) -> str:
        return f"{self.layer}.{self.dataset}.quality"


class QualityGateError(RuntimeError):
    """Raised after every report is stored, naming each failed table."""


def _broken(check: Check) -> Column:
    c = F.col(check.column)
    if check.check_type == NOT_NULL:
        return c.isNull()
    if check.check_type == IN_SET:
        return c.isNotNull() & ~c.isin(list(check.values))
    if check.check_type == BETWEEN:
        cond = F.lit(False)
        if check.min_value is not None:
            cond = cond | (c < F.lit(check.min_value))
        if check.max_value is not None:
            cond = cond | (c > F.lit(check.max_value))
        return c.isNotNull() & cond
    if check.check_type == REGEX:
        return c.isNotNull() & ~c.rlike(check.pattern)
    raise ValueError(f"not a row-level check: {check.check_type}")


def evaluate(df: DataFrame, suite: Suite) -> DataFrame:
    """One row per check: type, column, unexpected_count, success."""
    present = set(df.columns)
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    entries: list[tuple[str, str | None, Column]] = []
    for i, check in enumerate(suite.checks):
        if check.check_type == COLUMNS_MATCH:
            differs = 0 if list(df.columns) == list(check.columns) else 1
            entries.append((check.check_type, None, F.lit(differs).cast("long")))
        elif check.column not in present:
            entries.append((check.check_type, check.column, F.col("__rows")))
        elif check.check_type == CONTAINS_SET:
            names = []
            for j, value in enumerate(check.values):
                name = f"__c{i}_{j}"
                aggs.append(F.count_if(F.col(check.column) == F.lit(value)).alias(name))
                names.append(name)
            absent = sum((F.when(F.col(n) == 0, 1).otherwise(0) for n in names), F.lit(0))
            entries.append((check.check_type, check.column, absent.cast("long")))
        else:
            name = f"__c{i}"
            aggs.append(F.count_if(_broken(check)).alias(name))
            entries.append((check.check_type, check.column, F.col(name)))
    counts = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("check_type"),
                    F.lit(c).cast("string").alias("column_name"),
                    v.cast("long").alias("unexpected_count"),
                )
                for t, c, v in entries
            ]
        )
    ).alias("r")
    return counts.select(rows).select(
        "r.check_type",
        "r.column_name",
        "r.unexpected_count",
        (F.col("r.unexpected_count") == 0).alias("success"),
    )


def verdict(report: DataFrame, suite: Suite) -> DataFrame:
    """One row: layer, dataset, number of checks, sorted failed check types, success."""
    return report.agg(
        F.count(F.lit(1)).alias("checks"),
        F.array_sort(
            F.collect_set(F.when(~F.col("success"), F.col("check_type")))
        ).alias("failed_checks"),
    ).select(
        F.lit(suite.layer).alias("layer"),
        F.lit(suite.dataset).alias("dataset_name"),
        "checks",
        "failed_checks",
        (F.size("failed_checks") == 0).alias("success"),
    )


def store_report(
    spark: SparkSession, report_rows: list[dict], suite: Suite, results_dir: str
) -> str:
    """Write the suite's report as one JSON document, replacing the last one.

    The document holds the overall ``success``, ``layer``, ``dataset_name``,
    the suite name and every check's result, at
    ``<results_dir>/<layer>/<dataset>``.  It is written with Spark, so the
    results folder can live on any shared file system.
    """
    doc = {
        "suite_name": suite.name,
        "layer": suite.layer,
        "dataset_name": suite.dataset,
        "success": all(r["success"] for r in report_rows),
        "results": report_rows,
    }
    path = os.path.join(results_dir, suite.layer, suite.dataset)
    (
        spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "value string")
        .coalesce(1)
        .write.mode("overwrite")
        .text(path)
    )
    return path


def run_gate(
    spark: SparkSession,
    tables: Sequence[tuple[Suite, DataFrame]],
    results_dir: str | None = None,
    fail_on_error: bool = True,
    enabled: bool = True,
) -> DataFrame:
    """Validate every table, store each report, then fail naming every failure.

    All tables are validated even after one fails.  With ``fail_on_error``
    false, failures are only logged.  With ``enabled`` false nothing runs and
    the result has no rows.
    """
    if not enabled:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    verdicts = []
    failures = []
    for suite, df in tables:
        report = evaluate(df, suite)
        rows = [r.asDict() for r in report.collect()]
        if results_dir is not None:
            store_report(spark, rows, suite, results_dir)
        failed = sorted({r["check_type"] for r in rows if not r["success"]})
        verdicts.append((suite.layer, suite.dataset, len(rows), failed, not failed))
        if failed:
            failures.append(f"{suite.layer}.{suite.dataset}: {', '.join(failed)}")
    if failures:
        message = "quality checks failed for " + "; ".join(failures)
        if fail_on_error:
            raise QualityGateError(message)
        log.warning(message)
    return spark.createDataFrame(verdicts, VERDICT_SCHEMA)
