"""Warehouse SQL forms equal the DataFrame reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import reports, warehouse


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sql_forms_equal_dataframe_forms(spark):
    folder = data_dir("odd")
    _same(warehouse.sql_claim_quality_metrics(spark, folder), reports.claim_quality_metrics(spark, folder))
    _same(warehouse.sql_provider_summary(spark, folder), reports.provider_specialty(spark, folder))
    monthly = reports.monthly_cost(spark, folder)
    cols = [c for c in monthly.columns if c not in ("paid_to_billed_ratio", "source_max_last_touched_at")]
    _same(
        warehouse.sql_monthly_cost(spark, folder),
        monthly.select(*cols, "paid_to_billed_ratio", "source_max_last_touched_at"),
    )
    enriched = reports.member_claims(spark, folder).withColumn(
        "claim_month", F.to_utc_timestamp(F.col("claim_month").cast("timestamp"), spark.conf.get("spark.sql.session.timeZone"))
    )
    _same(warehouse.sql_member_claims(spark, folder), enriched)


def test_sql_enrichment_leaves_claims_in_place_for_few_providers(spark, monkeypatch):
    """One provider may carry a tenth of all claims, so its claims shouldn't be shuffled to one task."""
    monkeypatch.setattr(warehouse, "fits_broadcast", lambda rows: few)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for few, joins in ((True, 1), (False, 0)):
            plan = warehouse.sql_member_claims(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
            assert plan.count("BroadcastHashJoin") == joins
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
