"""Silver metrics and gold reports of the claims model, declared as measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import summaries as S

CLAIM_METRICS_KEYS = ["claim_month", "plan_id", "claim_status"]
MONTHLY_COST_KEYS = ["claim_month", "plan_id", "member_state"]
PROVIDER_SPECIALTY_KEYS = ["claim_month", "provider_specialty", "provider_state"]


def claim_quality_metrics(member_claims: DataFrame) -> DataFrame:
    """Per month, plan and status: rows, billed and paid totals, mean patient
    responsibility and the latest change time of the rows."""
    return S.summarize(
        member_claims,
        CLAIM_METRICS_KEYS,
        [
            S.row_count("claim_count"),
            S.money_sum("total_billed_amount", "billed_amount"),
            S.money_sum("total_paid_amount", "paid_amount"),
            S.money_mean("average_patient_responsibility", "patient_responsibility"),
            S.maximum("source_max_last_touched_at", "last_touched_at"),
        ],
    )


def monthly_cost_measures() -> list[S.Measure]:
    billed = S.money_sum("total_billed_amount", "billed_amount")
    paid = S.money_sum("total_paid_amount", "paid_amount")
    return [
        S.row_count("total_claims"),
        S.distinct_count("distinct_members", "member_id"),
        S.distinct_count("distinct_providers", "provider_id"),
        billed,
        paid,
        S.money_mean("average_paid_amount", "paid_amount"),
        S.maximum("source_max_last_touched_at", "last_touched_at"),
        S.money_ratio("paid_to_billed_ratio", paid, billed, 4),
    ]


def monthly_cost_by_plan_state(member_claims: DataFrame) -> DataFrame:
    """Per month, plan and member state: volumes, exact distinct members and
    providers, cost totals, mean paid, latest change time and paid/billed."""
    return S.summarize(member_claims, MONTHLY_COST_KEYS, monthly_cost_measures())


def provider_specialty_summary(member_claims: DataFrame) -> DataFrame:
    """Per month, provider specialty and provider state: volumes, distinct
    providers and members, paid total, mean patient responsibility and
    high-cost claims."""
    return S.summarize(
        member_claims,
        PROVIDER_SPECIALTY_KEYS,
        [
            S.row_count("total_claims"),
            S.distinct_count("distinct_providers", "provider_id"),
            S.distinct_count("distinct_members", "member_id"),
            S.money_sum("total_paid_amount", "paid_amount"),
            S.money_mean("average_patient_responsibility", "patient_responsibility"),
            S.count_where("high_cost_claim_count", F.col("is_high_cost_claim")),
            S.maximum("source_max_last_touched_at", "last_touched_at"),
        ],
    )


def monthly_cost_rollup(member_claims: DataFrame) -> DataFrame:
    """Monthly cost with subtotals per month and plan, per month, and overall."""
    return S.rollup_summary(
        member_claims,
        MONTHLY_COST_KEYS,
        ["month_plan_state", "month_plan", "month", "all"],
        [
            S.row_count("total_claims"),
            S.distinct_count("distinct_members", "member_id"),
            S.distinct_count("distinct_providers", "provider_id"),
            S.money_sum("total_billed_amount", "billed_amount"),
            S.money_sum("total_paid_amount", "paid_amount"),
        ],
    )


def profile_claims(bronze_claims: DataFrame) -> DataFrame:
    """Raw claims by stored status: rows, missing keys, negative paid amounts."""
    return S.summarize(
        bronze_claims,
        ["claim_status"],
        [
            S.row_count("claim_count"),
            S.count_where("missing_claim_id_count", F.col("claim_id").isNull()),
            S.count_where("missing_member_id_count", F.col("member_id").isNull()),
            S.count_where("missing_provider_id_count", F.col("provider_id").isNull()),
            S.count_where("negative_paid_amount_count", F.col("paid_amount") < 0),
        ],
    )


def _blank(col: str):
    return F.col(col).isNull() | (F.trim(F.col(col)) == "")


def profile_members(bronze_members: DataFrame) -> DataFrame:
    """Raw members by stored plan: rows and missing ids, names, birth dates, states."""
    return S.summarize(
        bronze_members,
        ["plan_id"],
        [
            S.row_count("member_count"),
            S.count_where("missing_member_id_count", F.col("member_id").isNull()),
            S.count_where("missing_full_name_count", _blank("full_name")),
            S.count_where("missing_date_of_birth_count", F.col("date_of_birth").isNull()),
            S.count_where("missing_state_count", _blank("state")),
        ],
    )


def profile_providers(bronze_providers: DataFrame) -> DataFrame:
    """Raw providers by stored specialty: rows and missing ids, names, NPIs, states."""
    return S.summarize(
        bronze_providers,
        ["specialty"],
        [
            S.row_count("provider_count"),
            S.count_where("missing_provider_id_count", F.col("provider_id").isNull()),
            S.count_where("missing_provider_name_count", _blank("provider_name")),
            S.count_where("missing_npi_count", _blank("npi")),
            S.count_where("missing_state_count", _blank("state")),
        ],
    )
