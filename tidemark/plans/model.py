"""Declarations of the claims star schema.

Everything claims-specific lives here as data - feed schemas, business keys,
output column contracts, thresholds - and the general operators in
``tidemark.operators`` take these declarations as arguments.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from tidemark.sources.spec import FeedSpec, schema_of

CLAIMS = FeedSpec(
    name="claims",
    key="claim_id",
    schema=schema_of(
        "claim_id, member_id, provider_id, service_date, diagnosis_code, "
        "procedure_code, billed_amount double, paid_amount double, claim_status"
    ),
    feed_table="claim_feed",
)

MEMBERS = FeedSpec(
    name="members",
    key="member_id",
    schema=schema_of("member_id, full_name, date_of_birth, gender, city, state, plan_id"),
    feed_table="member_feed",
)

PROVIDERS = FeedSpec(
    name="providers",
    key="provider_id",
    schema=schema_of("provider_id, provider_name, specialty, npi, city, state"),
    feed_table="provider_feed",
)

FEEDS = {spec.name: spec for spec in (CLAIMS, MEMBERS, PROVIDERS)}

# Paid amount (dollars) at or above which a claim counts as high cost.
HIGH_COST_THRESHOLD = 200.0

# Stand-in change time for a missing member or provider when taking the
# latest change time of an enriched claim: 1900-01-01 00:00:00 UTC, as
# seconds since the Unix epoch (independent of the session time zone).
MISSING_TOUCH_EPOCH_SECONDS = -2_208_988_800

MEMBER_CLAIMS_SCHEMA = schema_of(
    "claim_id, member_id, member_name, date_of_birth date, gender, member_city, "
    "member_state, plan_id, provider_id, provider_name, provider_specialty, npi, "
    "provider_city, provider_state, service_date date, claim_month date, "
    "diagnosis_code, procedure_code, claim_status, billed_amount double, "
    "paid_amount double, patient_responsibility double, is_high_cost_claim boolean, "
    "source_file, ingested_at timestamp, last_touched_at timestamp, record_source"
)

CLAIM_METRICS_SCHEMA = schema_of(
    "claim_month date, plan_id, claim_status, claim_count long, "
    "total_billed_amount double, total_paid_amount double, "
    "average_patient_responsibility double, source_max_last_touched_at timestamp"
)

MONTHLY_COST_SCHEMA = schema_of(
    "claim_month date, plan_id, member_state, total_claims long, distinct_members long, "
    "distinct_providers long, total_billed_amount double, total_paid_amount double, "
    "average_paid_amount double, source_max_last_touched_at timestamp, "
    "paid_to_billed_ratio double"
)

PROVIDER_SPECIALTY_SCHEMA = schema_of(
    "claim_month date, provider_specialty, provider_state, total_claims long, "
    "distinct_providers long, distinct_members long, total_paid_amount double, "
    "average_patient_responsibility double, high_cost_claim_count long, "
    "source_max_last_touched_at timestamp"
)

PARTITION_COLUMN = "claim_month"


def columns_of(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
