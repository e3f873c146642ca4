"""Reports equal their reference SQL, evaluated by DuckDB on the same feeds."""

from __future__ import annotations

from functools import partial

import pytest

from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_frame
from tidemark.plans import reference_sql as R
from tidemark.plans import history, reports, warehouse

CASES = {
    "bronze_claims": (reports.bronze_claims, R.BRONZE_CLAIMS),
    "bronze_members": (reports.bronze_members, R.BRONZE_MEMBERS),
    "bronze_providers": (reports.bronze_providers, R.BRONZE_PROVIDERS),
    "member_claims": (reports.member_claims, R.MEMBER_CLAIMS),
    "claim_quality_metrics": (reports.claim_quality_metrics, R.CLAIM_QUALITY_METRICS),
    "monthly_cost": (reports.monthly_cost, R.MONTHLY_COST),
    "provider_specialty": (reports.provider_specialty, R.PROVIDER_SPECIALTY),
    "profile_claims": (reports.profile_claims, R.PROFILE_CLAIMS),
    "rejected_claims": (reports.rejected_claims, R.REJECTED_CLAIMS),
    "feed_watermarks": (reports.feed_watermarks, R.FEED_WATERMARKS),
    "sql_member_claims": (warehouse.sql_member_claims, R.SQL_MEMBER_CLAIMS),
    "sql_monthly_cost": (warehouse.sql_monthly_cost, R.SQL_MONTHLY_COST),
    "profile_members": (reports.profile_members, R.PROFILE_MEMBERS),
    "profile_providers": (reports.profile_providers, R.PROFILE_PROVIDERS),
    "orphan_claims": (reports.orphan_claims, R.ORPHAN_CLAIMS),
    "provider_denial_rates": (reports.provider_denial_rates, R.PROVIDER_DENIAL_RATES),
    "out_of_state_claims": (reports.out_of_state_claims, R.OUT_OF_STATE_CLAIMS),
    "top_members_by_paid": (reports.top_members_by_paid, R.TOP_MEMBERS_BY_PAID),
    "top_diagnoses_by_paid": (reports.top_diagnoses_by_paid, R.TOP_DIAGNOSES_BY_PAID),
    "monthly_cost_rollup": (reports.monthly_cost_rollup, R.MONTHLY_COST_ROLLUP),
    "member_year_to_date_paid": (reports.member_year_to_date_paid, R.MEMBER_YEAR_TO_DATE_PAID),
    "suspected_duplicate_billing": (reports.suspected_duplicate_billing, R.SUSPECTED_DUPLICATE_BILLING),
    "claim_lag_profile": (reports.claim_lag_profile, R.CLAIM_LAG_PROFILE),
    "stamp_lineage": (reports.stamp_claim_lineage, R.STAMP_LINEAGE),
    "clean_claims": (reports.clean_claims, R.CLEAN_CLAIMS),
    "standardize_members": (reports.standardized_members, R.STANDARDIZE_MEMBERS),
    "standardize_providers": (reports.standardized_providers, R.STANDARDIZE_PROVIDERS),
    "claim_change_feed": (reports.claim_change_feed, R.CLAIM_CHANGE_FEED),
    "member_history": (reports.member_history, R.MEMBER_HISTORY),
    "provider_history": (reports.provider_history, R.PROVIDER_HISTORY),
    "conflicting_duplicates": (reports.conflicting_duplicates, R.CONFLICTING_DUPLICATES),
    "plan_state_cost_trend": (reports.plan_state_cost_trend, R.PLAN_STATE_COST_TREND),
    "mask_member_claims": (partial(reports.mask_member_claims, salt="made-up salt"), R.MASK_MEMBER_CLAIMS),
    "member_claims_as_of": (history.member_claims_as_of, R.MEMBER_CLAIMS_AS_OF),
    "restated_monthly_cost": (history.restated_monthly_cost, R.RESTATED_MONTHLY_COST),
    "impacted_claim_keys": (history.impacted_claim_keys, R.IMPACTED_CLAIM_KEYS),
    "impacted_claim_months": (history.impacted_claim_months, R.IMPACTED_CLAIM_MONTHS),
    "gold_catch_up_months": (history.gold_catch_up_months, R.GOLD_CATCH_UP_MONTHS),
    "pending_months": (history.pending_months, R.PENDING_MONTHS),
    "file_load_audit": (history.file_load_audit, R.FILE_LOAD_AUDIT),
    "member_provider_components": (reports.member_provider_components, R.MEMBER_PROVIDER_COMPONENTS),
    "paid_outliers_by_procedure": (reports.paid_outliers_by_procedure, R.PAID_OUTLIERS_BY_PROCEDURE),
}


QUALITY = {
    f"quality_{layer}_{dataset}": (layer, dataset)
    for layer, dataset in [
        ("bronze", "claims"),
        ("bronze", "members"),
        ("bronze", "providers"),
        ("silver", "member_claims"),
        ("silver", "claim_quality_metrics"),
        ("gold", "monthly_cost_by_plan_state"),
        ("gold", "provider_specialty_summary"),
    ]
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, folder, name):
    build, sql = CASES[name]
    feed_dir = data_dir(folder)
    assert_same_rows(build(spark, feed_dir), duckdb_frame(feed_dir, sql))


@pytest.mark.parametrize("name", sorted(QUALITY))
def test_quality_report_matches_reference_sql(spark, name):
    layer, dataset = QUALITY[name]
    feed_dir = data_dir("odd")
    assert_same_rows(
        reports.quality_report(spark, feed_dir, layer, dataset),
        duckdb_frame(feed_dir, R.quality_report_sql(layer, dataset)),
    )


def test_quality_gate_matches_reference_sql(spark):
    feed_dir = data_dir("odd")
    assert_same_rows(reports.quality_gate(spark, feed_dir), duckdb_frame(feed_dir, R.QUALITY_GATE_SILVER))
