"""Warehouse SQL forms of the silver and gold tables, run with ``spark.sql``.

The statements in ``sql/`` read temp views: ``bronze_claims``,
``bronze_members`` and ``bronze_providers`` for the enrichment, and
``silver_member_claims`` for the reports.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.conform import fits_broadcast
from tidemark.plans import reports
from tidemark.plans.model import PROVIDERS
from tidemark.sources.feeds import read_feed

BROADCAST_PROVIDERS = "/*+ BROADCAST(p) */"


def statement(name: str) -> str:
    return resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()


def register_bronze_views(spark: SparkSession, feed_dir: str) -> None:
    reports.bronze_claims(spark, feed_dir).createOrReplaceTempView("bronze_claims")
    reports.bronze_members(spark, feed_dir).createOrReplaceTempView("bronze_members")
    reports.bronze_providers(spark, feed_dir).createOrReplaceTempView("bronze_providers")


def register_silver_view(spark: SparkSession, feed_dir: str) -> None:
    reports.member_claims(spark, feed_dir).createOrReplaceTempView("silver_member_claims")


def sql_member_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The silver enrichment as one SQL statement over the bronze views."""
    register_bronze_views(spark, feed_dir)
    enriched = statement("member_claims_enriched")
    if not fits_broadcast(read_feed(spark, feed_dir, PROVIDERS)):
        enriched = enriched.replace(BROADCAST_PROVIDERS, "")
    return spark.sql(enriched)


def sql_claim_quality_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly claim metrics as one SQL statement over the silver view."""
    register_silver_view(spark, feed_dir)
    return _typed(spark.sql(statement("claim_quality_metrics")))


def sql_monthly_cost(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly cost report as one SQL statement over the silver view."""
    register_silver_view(spark, feed_dir)
    return _typed(spark.sql(statement("monthly_claim_cost_summary")))


def sql_provider_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Provider specialty report as one SQL statement over the silver view."""
    register_silver_view(spark, feed_dir)
    return _typed(spark.sql(statement("provider_specialty_summary")))


def _typed(df: DataFrame) -> DataFrame:
    """Rounded decimal measures back to doubles, like the DataFrame reports."""
    out = df
    for field in df.schema.fields:
        if field.dataType.typeName() == "decimal":
            out = out.withColumn(field.name, F.col(field.name).cast("double"))
    return out
