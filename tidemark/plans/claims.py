"""Silver rules of the claims model: standardisation, validity, enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import cents, cents_to_amount, parse_iso_date, title_words, upper_trim
from tidemark.operators.conform import Dimension, RowRule, enrich, keep_valid, rejected
from tidemark.plans.model import HIGH_COST_THRESHOLD, MISSING_TOUCH_EPOCH_SECONDS


def claim_rules() -> list[RowRule]:
    """Rules a claim must meet to enter silver, in reporting order."""
    return [
        RowRule("missing_claim_id", F.col("claim_id").isNotNull()),
        RowRule("missing_member_id", F.col("member_id").isNotNull()),
        RowRule("missing_provider_id", F.col("provider_id").isNotNull()),
        RowRule("missing_paid_amount", F.col("paid_amount").isNotNull()),
        RowRule("negative_paid_amount", F.col("paid_amount") >= 0),
    ]


def standardize_claims(bronze_claims: DataFrame) -> DataFrame:
    """Parse ``service_date``; trim and upper-case ``claim_status``."""
    return bronze_claims.withColumns(
        {
            "service_date": parse_iso_date("service_date"),
            "claim_status": upper_trim("claim_status"),
        }
    )


def clean_claims(bronze_claims: DataFrame) -> DataFrame:
    """Standardised claims that pass every claim rule (statuses are not tested)."""
    return keep_valid(standardize_claims(bronze_claims), claim_rules())


def claim_months(bronze_claims: DataFrame) -> DataFrame:
    """``claim_month`` of every valid claim."""
    return clean_claims(bronze_claims).select(F.trunc("service_date", "month").alias("claim_month"))


def rejected_claims(bronze_claims: DataFrame) -> DataFrame:
    """Bronze claims that silver drops, with the first rule each breaks."""
    return rejected(bronze_claims, claim_rules()).select(
        "claim_id",
        "record_hash",
        "member_id",
        "provider_id",
        "paid_amount",
        "source_file",
        "ingested_at",
        "reject_reason",
    )


def standardize_members(bronze_members: DataFrame) -> DataFrame:
    """Parse birth dates; trim and upper-case state; title-case city. Drops nothing."""
    return bronze_members.withColumns(
        {
            "date_of_birth": parse_iso_date("date_of_birth"),
            "state": upper_trim("state"),
            "city": title_words("city"),
        }
    )


def standardize_providers(bronze_providers: DataFrame) -> DataFrame:
    """Trim and upper-case state; title-case city and specialty. Drops nothing."""
    return bronze_providers.withColumns(
        {
            "state": upper_trim("state"),
            "city": title_words("city"),
            "specialty": title_words("specialty"),
        }
    )


def build_member_claims(
    bronze_claims: DataFrame,
    bronze_members: DataFrame,
    bronze_providers: DataFrame,
    high_cost_threshold: float = HIGH_COST_THRESHOLD,
    hot_members: Sequence[str] = (),
    hot_providers: Sequence[str] = (),
    few_providers: bool = False,
) -> DataFrame:
    """Valid claims enriched with member and provider attributes (27 columns).

    Only the columns the output needs are taken from each input, so scans of
    stored tables read just those.  Members and providers must hold one row
    per non-NULL id (bronze guarantees it).  Claims of ``hot_members`` and
    ``hot_providers`` are spread over several join tasks by claim id; with
    ``few_providers`` they needn't be moved for that join at all.
    """
    claims = clean_claims(bronze_claims).select(
        "claim_id",
        "member_id",
        "provider_id",
        "service_date",
        "diagnosis_code",
        "procedure_code",
        "claim_status",
        "billed_amount",
        "paid_amount",
        "source_file",
        "ingested_at",
        "record_source",
    )
    members = standardize_members(bronze_members).where(F.col("member_id").isNotNull()).select(
        "member_id",
        F.col("full_name").alias("member_name"),
        "date_of_birth",
        "gender",
        F.col("city").alias("member_city"),
        F.col("state").alias("member_state"),
        "plan_id",
        F.col("ingested_at").alias("_member_touched_at"),
    )
    providers = standardize_providers(bronze_providers).where(
        F.col("provider_id").isNotNull()
    ).select(
        "provider_id",
        "provider_name",
        F.col("specialty").alias("provider_specialty"),
        "npi",
        F.col("city").alias("provider_city"),
        F.col("state").alias("provider_state"),
        F.col("ingested_at").alias("_provider_touched_at"),
    )
    joined = enrich(
        claims,
        [
            Dimension(members, "member_id", tuple(hot_members)),
            Dimension(providers, "provider_id", tuple(hot_providers), small=few_providers),
        ],
        spread_by="claim_id",
    )
    missing = F.timestamp_seconds(F.lit(MISSING_TOUCH_EPOCH_SECONDS))
    return joined.select(
        "claim_id",
        "member_id",
        "member_name",
        "date_of_birth",
        "gender",
        "member_city",
        "member_state",
        "plan_id",
        "provider_id",
        "provider_name",
        "provider_specialty",
        "npi",
        "provider_city",
        "provider_state",
        "service_date",
        F.trunc("service_date", "month").alias("claim_month"),
        "diagnosis_code",
        "procedure_code",
        "claim_status",
        "billed_amount",
        "paid_amount",
        cents_to_amount(cents("billed_amount") - cents("paid_amount")).alias(
            "patient_responsibility"
        ),
        (F.col("paid_amount") >= F.lit(high_cost_threshold)).alias("is_high_cost_claim"),
        "source_file",
        "ingested_at",
        F.greatest(
            F.coalesce(F.col("ingested_at"), missing),
            F.coalesce(F.col("_member_touched_at"), missing),
            F.coalesce(F.col("_provider_touched_at"), missing),
        ).alias("last_touched_at"),
        "record_source",
    )

