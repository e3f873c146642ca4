"""Reports over a feed folder, each a function of ``(spark, feed_dir)``.

``feed_dir`` holds ``claim_feed``, ``member_feed`` and ``provider_feed``.
Each function returns a lazy DataFrame; the layer tables it starts from are
derived from the feeds in one pass (``tidemark.plans.bronze``), so a report
always reflects every delivered batch.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import keyed_state as ks
from tidemark.operators.checks import evaluate, run_gate
from tidemark.operators.conform import fits_broadcast
from tidemark.plans import analytics as A
from tidemark.plans import claims as C
from tidemark.plans import summaries as G
from tidemark.plans.bronze import bronze_table, classified_feed, stamped_feed
from tidemark.plans.model import CLAIMS, MEMBERS, PROVIDERS
from tidemark.plans.quality import LAYER_TABLES, suite_for
from tidemark.session import checkpoint_root, work_dir
from tidemark.sources import tables as T
from tidemark.sources.feeds import read_feed


# --- bronze -----------------------------------------------------------------

def bronze_claims(spark: SparkSession, feed_dir: str, received_until=None) -> DataFrame:
    """Bronze claims: one row per claim id ever accepted (plus NULL-id contents)."""
    return bronze_table(spark, feed_dir, CLAIMS, received_until)


def bronze_members(spark: SparkSession, feed_dir: str, received_until=None) -> DataFrame:
    """Bronze members: one row per member id ever accepted (plus NULL-id contents)."""
    return bronze_table(spark, feed_dir, MEMBERS, received_until)


def bronze_providers(spark: SparkSession, feed_dir: str, received_until=None) -> DataFrame:
    """Bronze providers: one row per provider id ever accepted (plus NULL-id contents)."""
    return bronze_table(spark, feed_dir, PROVIDERS, received_until)


def stamp_claim_lineage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every delivered claim line with file, fingerprint, batch time and dataset."""
    return stamped_feed(spark, feed_dir, CLAIMS)


# --- silver -----------------------------------------------------------------

def member_claims(spark: SparkSession, feed_dir: str, received_until=None) -> DataFrame:
    """Silver member_claims rebuilt from the bronze tables at ``received_until``."""
    return C.build_member_claims(
        bronze_claims(spark, feed_dir, received_until),
        bronze_members(spark, feed_dir, received_until),
        bronze_providers(spark, feed_dir, received_until),
        few_providers=fits_broadcast(read_feed(spark, feed_dir, PROVIDERS)),
    )


def clean_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Standardised bronze claims that pass every claim rule."""
    return C.clean_claims(bronze_claims(spark, feed_dir)).select(
        "claim_id",
        "member_id",
        "provider_id",
        "service_date",
        "diagnosis_code",
        "procedure_code",
        "billed_amount",
        "paid_amount",
        "claim_status",
        "source_file",
        "ingested_at",
    )


def rejected_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bronze claims silver drops, each with the first rule it breaks."""
    return C.rejected_claims(bronze_claims(spark, feed_dir))


def standardized_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bronze members with parsed birth dates and normalised state and city."""
    return C.standardize_members(bronze_members(spark, feed_dir)).select(
        "member_id",
        "record_hash",
        "full_name",
        "date_of_birth",
        "gender",
        "city",
        "state",
        "plan_id",
        "ingested_at",
    )


def standardized_providers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bronze providers with normalised state, city and specialty."""
    return C.standardize_providers(bronze_providers(spark, feed_dir)).select(
        "provider_id",
        "record_hash",
        "provider_name",
        "specialty",
        "npi",
        "city",
        "state",
        "ingested_at",
    )


def claim_quality_metrics(spark: SparkSession, feed_dir: str, received_until=None) -> DataFrame:
    """Silver monthly claim metrics by plan and status, rebuilt in full."""
    return G.claim_quality_metrics(member_claims(spark, feed_dir, received_until))


# --- gold -------------------------------------------------------------------

def monthly_cost(spark: SparkSession, feed_dir: str, received_until=None) -> DataFrame:
    """Gold cost per month, plan and member state, rebuilt in full."""
    return G.monthly_cost_by_plan_state(member_claims(spark, feed_dir, received_until))


def provider_specialty(spark: SparkSession, feed_dir: str, received_until=None) -> DataFrame:
    """Gold paid cost per month, provider specialty and provider state."""
    return G.provider_specialty_summary(member_claims(spark, feed_dir, received_until))


def monthly_cost_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly cost with subtotals per month and plan, per month and overall."""
    return G.monthly_cost_rollup(member_claims(spark, feed_dir))


# --- profiles ---------------------------------------------------------------

def profile_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw bronze claims by stored status: rows, missing keys, negative paid."""
    return G.profile_claims(bronze_claims(spark, feed_dir))


def profile_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw bronze members by stored plan: rows and missing fields."""
    return G.profile_members(bronze_members(spark, feed_dir))


def profile_providers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw bronze providers by stored specialty: rows and missing fields."""
    return G.profile_providers(bronze_providers(spark, feed_dir))


# --- change tracking over the feeds -----------------------------------------

def claim_change_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each insert and update of bronze claims, in arrival order."""
    return ks.change_feed(classified_feed(spark, feed_dir, CLAIMS), CLAIMS.key)


def member_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type-2 version history of every member."""
    return ks.version_history(classified_feed(spark, feed_dir, MEMBERS), MEMBERS.key, MEMBERS.columns)


def provider_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type-2 version history of every provider."""
    return ks.version_history(
        classified_feed(spark, feed_dir, PROVIDERS), PROVIDERS.key, PROVIDERS.columns
    )


def conflicting_duplicates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keys delivered with different contents within one batch, per feed."""
    parts = [
        ks.conflicting_keys(classified_feed(spark, feed_dir, spec), spec.key).select(
            F.lit(spec.name).alias("feed"), "*"
        )
        for spec in (CLAIMS, MEMBERS, PROVIDERS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_watermarks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed: distinct files, rows (repeats included) and latest arrival."""
    parts = [
        read_feed(spark, feed_dir, spec).agg(
            F.count_distinct("source_file").alias("file_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.max("received_at").alias("watermark"),
        ).select(F.lit(spec.name).alias("feed"), "*")
        for spec in (CLAIMS, MEMBERS, PROVIDERS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- quality ----------------------------------------------------------------

def _layer_table(spark: SparkSession, feed_dir: str, layer: str, dataset: str) -> DataFrame:
    builders = {
        ("bronze", "claims"): bronze_claims,
        ("bronze", "members"): bronze_members,
        ("bronze", "providers"): bronze_providers,
        ("silver", "member_claims"): member_claims,
        ("silver", "claim_quality_metrics"): claim_quality_metrics,
        ("gold", "monthly_cost_by_plan_state"): monthly_cost,
        ("gold", "provider_specialty_summary"): provider_specialty,
    }
    return builders[(layer, dataset)](spark, feed_dir)


def quality_report(spark: SparkSession, feed_dir: str, layer: str, dataset: str) -> DataFrame:
    """Each check of a table's suite with its failure count, over the whole table."""
    return evaluate(_layer_table(spark, feed_dir, layer, dataset), suite_for(layer, dataset))


def quality_bronze_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The bronze claims suite over the whole bronze claims table."""
    return quality_report(spark, feed_dir, "bronze", "claims")


def quality_bronze_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The bronze members suite over the whole bronze members table."""
    return quality_report(spark, feed_dir, "bronze", "members")


def quality_bronze_providers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The bronze providers suite over the whole bronze providers table."""
    return quality_report(spark, feed_dir, "bronze", "providers")


def quality_silver_member_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The silver member_claims suite (the only test for orphan claims)."""
    return quality_report(spark, feed_dir, "silver", "member_claims")


def quality_silver_claim_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The silver claim metrics suite."""
    return quality_report(spark, feed_dir, "silver", "claim_quality_metrics")


def quality_gold_monthly_cost(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The gold monthly cost suite."""
    return quality_report(spark, feed_dir, "gold", "monthly_cost_by_plan_state")


def quality_gold_provider_specialty(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The gold provider specialty suite."""
    return quality_report(spark, feed_dir, "gold", "provider_specialty_summary")


def quality_gate(
    spark: SparkSession,
    feed_dir: str,
    layer: str = "silver",
    fail_on_error: bool = False,
    enabled: bool = True,
    results_dir: str | None = None,
) -> DataFrame:
    """Validate every table of ``layer``, store each report, then decide.

    With ``fail_on_error`` the call raises one error naming every failed
    ``layer.dataset`` and its failed check types, after all reports are
    stored; otherwise failures are logged and returned as verdict rows.
    """
    if results_dir is None:
        results_dir = work_dir(spark, "quality")
    if enabled and layer != "bronze":  # all tables of these layers sum up the same claims
        claims = T.materialize(member_claims(spark, feed_dir))
        built = {
            "member_claims": claims,
            "claim_quality_metrics": G.claim_quality_metrics(claims),
            "monthly_cost_by_plan_state": G.monthly_cost_by_plan_state(claims),
            "provider_specialty_summary": G.provider_specialty_summary(claims),
        }
    else:
        built = {ds: _layer_table(spark, feed_dir, layer, ds) for ds in LAYER_TABLES[layer]}
    tables = [(suite_for(layer, ds), built[ds]) for ds in LAYER_TABLES[layer]]
    return run_gate(spark, tables, results_dir, fail_on_error=fail_on_error, enabled=enabled)


# --- analytics over silver --------------------------------------------------

def orphan_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Enriched claims whose member or provider is unknown to bronze."""
    return A.orphan_claims(
        member_claims(spark, feed_dir), bronze_members(spark, feed_dir), bronze_providers(spark, feed_dir)
    )


def out_of_state_claims(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of claims per month and plan treated out of the member's state."""
    return A.out_of_state_claims(member_claims(spark, feed_dir))


def member_year_to_date_paid(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Running year-to-date paid amount of each member, claim by claim."""
    return A.member_year_to_date_paid(member_claims(spark, feed_dir))


def top_members_by_paid(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top ten members by paid amount per service year and plan."""
    return A.top_members_by_paid(member_claims(spark, feed_dir))


def top_diagnoses_by_paid(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Top ten diagnosis codes by paid amount per service year."""
    return A.top_diagnoses_by_paid(member_claims(spark, feed_dir))


def provider_denial_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Denial rate and denied billed amount of each provider."""
    return A.provider_denial_rates(member_claims(spark, feed_dir))


def suspected_duplicate_billing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Claims with different ids billing the same member, provider, day, procedure, amount."""
    return A.suspected_duplicate_billing(member_claims(spark, feed_dir))


def paid_outliers_by_procedure(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Paid claims far above the usual amount for their procedure."""
    return A.paid_outliers_by_procedure(member_claims(spark, feed_dir))


def plan_state_cost_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Month-over-month change of paid cost per plan and member state."""
    return A.plan_state_cost_trend(monthly_cost(spark, feed_dir))


def claim_lag_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Claims per service month by days from service to first receipt."""
    return A.claim_lag_profile(
        member_claims(spark, feed_dir), read_feed(spark, feed_dir, CLAIMS)
    )


# The secret that makes member keys stable between runs.  Without it every run
# draws a new one, and its keys fit no other run's.
MASK_SALT_SETTING = "spark.tidemark.mask.salt"


def mask_member_claims(spark: SparkSession, feed_dir: str, salt: str | None = None) -> DataFrame:
    """Enriched claims shareable without member-identifying fields."""
    if salt is None:
        salt = spark.conf.get(MASK_SALT_SETTING, None) or secrets.token_hex(32)
    return A.mask_member_claims(member_claims(spark, feed_dir), salt)


def approx_distinct_members_by_plan_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly cost groups with estimated distinct member and provider counts."""
    return A.approx_distinct_members_by_plan_state(member_claims(spark, feed_dir))


def paid_quantiles_by_specialty(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate paid quantiles per provider specialty."""
    return A.paid_quantiles_by_specialty(member_claims(spark, feed_dir))


def audit_sample_by_provider(spark: SparkSession, feed_dir: str, seed: int = 20240101) -> DataFrame:
    """A reproducible one-percent audit sample of each provider's claims."""
    claims = T.materialize(member_claims(spark, feed_dir).select("provider_id", "claim_id"))  # sampling reads them several times
    return A.audit_sample_by_provider(claims, seed)


def member_provider_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Networks of members and providers linked by shared claims."""
    checkpoint_root(spark)
    return A.member_provider_components(member_claims(spark, feed_dir))
