"""Reports on how members are treated and what it costs, and claims for use outside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import cents, cents_to_amount
from tidemark.operators.anonymity import coarsening_levels
from tidemark.operators.sessions import session_starts
from tidemark.plans.reports import member_claims
from tidemark.session import work_dir
from tidemark.sources import tables as T
from tidemark.sources.spec import schema_of

RELEASE_LEVELS = [
    ["birth_year", "member_state", "plan_id"],
    ["birth_decade", "member_state", "plan_id"],
    ["birth_decade", "plan_id"],
    ["plan_id"],
]
RELEASE_SCHEMA = schema_of(
    "level int, birth_year_from int, birth_year_to int, member_state string, plan_id string, claim_month date, "
    "provider_specialty string, diagnosis_code string, procedure_code string, claim_status string, paid_amount double"
)


def care_episodes(claims: DataFrame, gap: int = 30) -> DataFrame:
    """One row per episode: a member's claims with at most ``gap`` days from one service to the next.

    Claims without a service date belong to no episode.  Claims are summed up by
    member, provider and day before anything is put in order.
    """
    visits = (
        claims.where("service_date IS NOT NULL")
        .groupBy("member_id", "provider_id", "service_date")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum(cents("paid_amount")).alias("paid_cents"))
    )
    starts = session_starts(visits, "member_id", "service_date", gap)
    by_provider = (
        visits.join(starts, ["member_id", "service_date"])
        .groupBy("member_id", "session_start", "provider_id")
        .agg(F.max("service_date").alias("last"), F.sum("claims").alias("claims"), F.sum("paid_cents").alias("paid_cents"))
    )
    return by_provider.groupBy("member_id", F.col("session_start").alias("episode_start")).agg(
        F.max("last").alias("episode_end"),
        F.sum("claims").alias("claim_count"),
        F.count("provider_id").alias("provider_count"),
        cents_to_amount(F.sum("paid_cents")).alias("total_paid_amount"),
    )


def episodes_of_care(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Episodes of care of every member, with their length and cost."""
    return care_episodes(member_claims(spark, feed_dir))


def provider_cost_index(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What each provider was paid, against what the same procedures cost on average over all providers."""
    paid = member_claims(spark, feed_dir).where("claim_status = 'PAID' AND procedure_code IS NOT NULL")
    # one row per provider and procedure, from which both sides of the comparison come
    billed = paid.groupBy("provider_id", "provider_specialty", "procedure_code").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(cents("paid_amount")).alias("paid_cents")
    )
    usual = billed.groupBy("procedure_code").agg((F.sum("paid_cents") / F.sum("claims")).alias("usual_cents"))
    actual, expected = F.col("actual_paid_amount"), F.col("expected_paid_amount")
    return (
        billed.join(usual, "procedure_code")
        .groupBy("provider_id", "provider_specialty")
        .agg(
            F.sum("claims").alias("claim_count"),
            cents_to_amount(F.sum("paid_cents")).alias("actual_paid_amount"),
            (F.sum(F.col("claims") * F.col("usual_cents")) / 100).alias("expected_paid_amount"),
        )
        .withColumn("cost_index", F.when(expected != 0, actual / expected))
    )


def release_claims(claims: DataFrame, folder: str, k: int = 5) -> None:
    """Write ``claims`` without ids, names, cities and days, so that at least ``k`` members share each combination.

    A combination is birth year, state and plan.  Where too few members share
    it, the year becomes a decade, then the state goes, then the birth years.
    Members who stand out even so are withheld with all their claims.
    ``claims`` in ``folder`` is the release; ``report`` there counts members and
    claims by level, the withheld ones under NULL.
    """
    year = F.year("date_of_birth")
    claims = claims.withColumns({"birth_year": year, "birth_decade": F.floor(year / 10).cast("int") * 10})
    combination = ["birth_year", "birth_decade", "member_state", "plan_id"]
    copied = [name for name in RELEASE_SCHEMA.names if name in claims.columns and name not in combination]
    claims = T.materialize(claims.select("member_id", *combination, *copied))  # read twice below
    groups = (
        claims.groupBy("member_id", *combination)
        .agg(F.count(F.lit(1)).alias("claims"))
        .groupBy(combination)
        .agg(F.count(F.lit(1)).alias("members"), F.sum("claims").alias("claims"))
    )
    groups = T.materialize(coarsening_levels(groups, "members", k, RELEASE_LEVELS))
    T.write_table(groups.groupBy("level").agg(F.sum("members").alias("members"), F.sum("claims").alias("claims")), f"{folder}/report")

    level = F.col("level")
    first = F.when(level == 0, F.col("birth_year")).when(level < 3, F.col("birth_decade"))
    placed = groups.where("level IS NOT NULL").select(
        "level",
        first.alias("birth_year_from"),
        F.when(level == 0, first).otherwise(first + 9).alias("birth_year_to"),
        F.when(level < 2, F.col("member_state")).alias("released_state"),
        *[F.col(name).alias(f"of_{name}") for name in combination],
    )
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in combination]
    released = claims.join(placed, same).drop("member_state").withColumnRenamed("released_state", "member_state")
    T.write_table(released.select(RELEASE_SCHEMA.names), f"{folder}/claims")


def anonymous_claims_release(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Claims in which no member stands out by birth year, state and plan, as written for use outside."""
    folder = work_dir(spark, "claims-release")
    release_claims(member_claims(spark, feed_dir), folder)
    return T.read_table(spark, f"{folder}/claims", RELEASE_SCHEMA)
