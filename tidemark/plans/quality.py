"""The seven quality suites of the claims model, one per layer table."""

from __future__ import annotations

from tidemark.operators import checks as Q
from tidemark.plans.model import (
    CLAIM_METRICS_SCHEMA,
    CLAIMS,
    MEMBER_CLAIMS_SCHEMA,
    MEMBERS,
    MONTHLY_COST_SCHEMA,
    PROVIDER_SPECIALTY_SCHEMA,
    PROVIDERS,
    columns_of,
)

# Exactly two upper-case ASCII letters, and exactly ten ASCII digits.  \A and
# \z anchor the whole text (a trailing newline does not match).
STATE_PATTERN = r"\A[A-Z]{2}\z"
NPI_PATTERN = r"\A[0-9]{10}\z"

# Claim statuses accepted in bronze (as delivered) and in silver (normalised).
RAW_CLAIM_STATUSES = ("paid", "denied", "pending", "PAID", "DENIED", "PENDING")
CLAIM_STATUSES = ("PAID", "DENIED", "PENDING")
GENDERS = ("F", "M", "U", "O")


def _suite(layer: str, dataset: str, *checks: Q.Check) -> Q.Suite:
    return Q.Suite(layer, dataset, tuple(checks))


SUITES: dict[tuple[str, str], Q.Suite] = {
    ("bronze", "claims"): _suite(
        "bronze",
        "claims",
        Q.columns_match(CLAIMS.bronze_columns),
        *[
            Q.not_null(c)
            for c in (
                "claim_id",
                "member_id",
                "provider_id",
                "service_date",
                "paid_amount",
                "record_hash",
                "ingested_at",
            )
        ],
        Q.in_set("claim_status", RAW_CLAIM_STATUSES),
        Q.between("billed_amount", 0),
        Q.between("paid_amount", 0),
        Q.contains("record_source", ["claims"]),
    ),
    ("bronze", "members"): _suite(
        "bronze",
        "members",
        Q.columns_match(MEMBERS.bronze_columns),
        *[Q.not_null(c) for c in ("member_id", "full_name", "plan_id", "record_hash")],
        Q.in_set("gender", GENDERS),
        Q.matches("state", STATE_PATTERN),
        Q.contains("record_source", ["members"]),
    ),
    ("bronze", "providers"): _suite(
        "bronze",
        "providers",
        Q.columns_match(PROVIDERS.bronze_columns),
        *[
            Q.not_null(c)
            for c in ("provider_id", "provider_name", "specialty", "npi", "record_hash")
        ],
        Q.matches("npi", NPI_PATTERN),
        Q.matches("state", STATE_PATTERN),
        Q.contains("record_source", ["providers"]),
    ),
    ("silver", "member_claims"): _suite(
        "silver",
        "member_claims",
        Q.columns_match(columns_of(MEMBER_CLAIMS_SCHEMA)),
        *[
            Q.not_null(c)
            for c in (
                "claim_id",
                "member_id",
                "provider_id",
                "member_name",
                "provider_name",
                "plan_id",
                "claim_month",
            )
        ],
        Q.in_set("claim_status", CLAIM_STATUSES),
        Q.in_set("is_high_cost_claim", [True, False]),
        Q.between("paid_amount", 0),
        Q.between("patient_responsibility", 0),
        Q.matches("member_state", STATE_PATTERN),
        Q.matches("provider_state", STATE_PATTERN),
        Q.matches("npi", NPI_PATTERN),
        Q.contains("record_source", ["claims"]),
    ),
    ("silver", "claim_quality_metrics"): _suite(
        "silver",
        "claim_quality_metrics",
        Q.columns_match(columns_of(CLAIM_METRICS_SCHEMA)),
        *[Q.not_null(c) for c in ("claim_month", "plan_id", "claim_status")],
        Q.in_set("claim_status", CLAIM_STATUSES),
        Q.between("claim_count", 1),
        Q.between("total_billed_amount", 0),
        Q.between("total_paid_amount", 0),
        Q.between("average_patient_responsibility", 0),
    ),
    ("gold", "monthly_cost_by_plan_state"): _suite(
        "gold",
        "monthly_cost_by_plan_state",
        Q.columns_match(columns_of(MONTHLY_COST_SCHEMA)),
        *[Q.not_null(c) for c in ("claim_month", "plan_id", "member_state")],
        Q.between("total_claims", 1),
        Q.between("distinct_members", 1),
        Q.between("distinct_providers", 1),
        Q.between("total_billed_amount", 0),
        Q.between("total_paid_amount", 0),
        Q.between("average_paid_amount", 0),
        Q.between("paid_to_billed_ratio", 0, 1),
        Q.matches("member_state", STATE_PATTERN),
    ),
    ("gold", "provider_specialty_summary"): _suite(
        "gold",
        "provider_specialty_summary",
        Q.columns_match(columns_of(PROVIDER_SPECIALTY_SCHEMA)),
        *[Q.not_null(c) for c in ("claim_month", "provider_specialty", "provider_state")],
        Q.between("total_claims", 1),
        Q.between("distinct_providers", 1),
        Q.between("distinct_members", 1),
        Q.between("total_paid_amount", 0),
        Q.between("average_patient_responsibility", 0),
        Q.between("high_cost_claim_count", 0),
        Q.matches("provider_state", STATE_PATTERN),
    ),
}

LAYER_TABLES = {
    "bronze": ["claims", "members", "providers"],
    "silver": ["member_claims", "claim_quality_metrics"],
    "gold": ["monthly_cost_by_plan_state", "provider_specialty_summary"],
}


def suite_for(layer: str, dataset: str) -> Q.Suite:
    """The built-in suite of a layer table; unknown tables raise ``ValueError``."""
    try:
        return SUITES[(layer, dataset)]
    except KeyError:
        raise ValueError(f"no quality suite for {layer}.{dataset}") from None
