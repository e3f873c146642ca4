"""Point-in-time views and change sets computed straight from the feeds.

Because every layer table is a pure function of the batches received up to an
instant, the table "as it stood" at a past moment is the same computation over
the feeds cut at that moment; no snapshot history needs to be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import parse_iso_date
from tidemark.operators import changes as CH
from tidemark.operators import keyed_state as ks
from tidemark.operators.conform import all_rules
from tidemark.plans import reports
from tidemark.plans.bronze import bronze_table, classified_feed, stamped_feed
from tidemark.plans.claims import claim_rules
from tidemark.plans.jobs import catch_up_months
from tidemark.plans.model import CLAIMS, MEMBERS, PARTITION_COLUMN, PROVIDERS
from tidemark.plans.summaries import MONTHLY_COST_KEYS
from tidemark.sources.feeds import read_feed


def batch_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct arrival instants across the three feeds."""
    parts = [read_feed(spark, feed_dir, s).select("received_at") for s in (CLAIMS, MEMBERS, PROVIDERS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def arrival_quantile(spark: SparkSession, feed_dir: str, q: float):
    """The batch time at rank ``ceil(q * n)`` of the ``n`` distinct batch times.

    An exact discrete percentile; the batch times are one value per delivered
    batch, so the aggregate stays small whatever the row count.
    """
    micros = batch_times(spark, feed_dir).select(F.unix_micros("received_at").alias("t"))
    pick = micros.agg(
        F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY t)").alias("t")
    ).select(F.timestamp_micros(F.col("t").cast("long")))
    return pick.first()[0]


def member_claims_as_of(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Silver member_claims as it stood at ``as_of`` (default: mid-history)."""
    if as_of is None:
        as_of = arrival_quantile(spark, feed_dir, 0.5)
    return reports.member_claims(spark, feed_dir, received_until=as_of)


def restated_monthly_cost(spark: SparkSession, feed_dir: str, before=None, after=None) -> DataFrame:
    """Monthly cost groups whose claims or paid total changed between two cuts."""
    if before is None:
        before = arrival_quantile(spark, feed_dir, 0.5)
    if after is None:
        after = arrival_quantile(spark, feed_dir, 0.75)
    old = reports.monthly_cost(spark, feed_dir, received_until=before).select(
        *MONTHLY_COST_KEYS,
        F.col("total_claims").alias("total_claims_before"),
        F.col("total_paid_amount").alias("total_paid_before"),
        F.lit(True).alias("_in_before"),
    )
    new = reports.monthly_cost(spark, feed_dir, received_until=after).select(
        *MONTHLY_COST_KEYS,
        F.col("total_claims").alias("total_claims_after"),
        F.col("total_paid_amount").alias("total_paid_after"),
        F.lit(True).alias("_in_after"),
    )
    cond = None
    for k in MONTHLY_COST_KEYS:
        c = old[k].eqNullSafe(new[k])
        cond = c if cond is None else cond & c
    joined = old.join(new, cond, "full_outer")
    changed = (
        joined["_in_before"].isNull()
        | joined["_in_after"].isNull()
        | ~joined["total_claims_before"].eqNullSafe(joined["total_claims_after"])
        | ~joined["total_paid_before"].eqNullSafe(joined["total_paid_after"])
    )
    return joined.where(changed).select(
        *[F.coalesce(old[k], new[k]).alias(k) for k in MONTHLY_COST_KEYS],
        "total_claims_before",
        "total_claims_after",
        "total_paid_before",
        "total_paid_after",
    )


def impacted_claim_keys(
    spark: SparkSession, feed_dir: str, watermark=None, received_until=None, use_default=True
) -> DataFrame:
    """Claims a silver refresh must re-enrich after ``watermark``.

    By default the watermark is the median batch time, so the report shows
    what a refresh at that point would pick up from later batches.
    """
    if watermark is None and use_default:
        watermark = arrival_quantile(spark, feed_dir, 0.5)
    claims = bronze_table(spark, feed_dir, CLAIMS, received_until)
    members = bronze_table(spark, feed_dir, MEMBERS, received_until)
    providers = bronze_table(spark, feed_dir, PROVIDERS, received_until)
    return CH.impacted_keys(
        claims, "claim_id", watermark, [(members, "member_id"), (providers, "provider_id")]
    )


def impacted_claim_months(
    spark: SparkSession, feed_dir: str, t0=None, t1=None, keep_null: bool = False
) -> DataFrame:
    """Months a refresh between ``t0`` and ``t1`` touches: old and new months."""
    if t0 is None:
        t0 = arrival_quantile(spark, feed_dir, 0.5)
    keys = impacted_claim_keys(spark, feed_dir, watermark=t0, received_until=t1, use_default=False)
    before = reports.member_claims(spark, feed_dir, received_until=t0)
    after = reports.member_claims(spark, feed_dir, received_until=t1)
    return CH.impacted_partitions(before, after, keys, "claim_id", PARTITION_COLUMN, keep_null)


def _versions_with_months(spark: SparkSession, feed_dir: str, until) -> DataFrame:
    """Claim versions with the silver month each one occupies (NULL = no row)."""
    hist = ks.version_history(
        classified_feed(spark, feed_dir, CLAIMS, received_until=until), CLAIMS.key, CLAIMS.columns
    )
    valid = all_rules(claim_rules())
    return hist.select(
        "claim_id",
        "member_id",
        "provider_id",
        "valid_from",
        "valid_to",
        valid.alias("in_silver"),
        F.trunc(parse_iso_date("service_date"), "month").alias(PARTITION_COLUMN),
    )


def pending_months(spark: SparkSession, feed_dir: str, gold_at=None, until=None) -> DataFrame:
    """Months the silver runs after ``gold_at`` (up to ``until``) marked for gold.

    Silver runs after every batch and marks, for each claim a batch impacts,
    the month of its silver row before and after the batch (NULL month
    included).  From the claims' version history:

    * a batch that changes a claim marks the new version's month and the
      previous version's month (each only if that version is in silver);
    * a batch that changes a claim's member or provider marks the month of
      the claim version current at that instant.

    Dimension change times are gathered per key into a short list (a key
    changes a few times, however many claims it has) and attached to each
    claim version by an equi-join, so a hot provider never multiplies rows.
    """
    if gold_at is None:
        gold_at = arrival_quantile(spark, feed_dir, 0.75)
    versions = _versions_with_months(spark, feed_dir, until)
    in_window = (F.col("valid_from") > F.lit(gold_at))
    if until is not None:
        in_window = in_window & (F.col("valid_from") <= F.lit(until))
    order = Window.partitionBy("claim_id").orderBy("valid_from")
    with_prev = versions.withColumn("_prev_in", F.lag("in_silver").over(order)).withColumn(
        "_prev_month", F.lag(PARTITION_COLUMN).over(order)
    )
    changed = with_prev.where(in_window)
    marks = changed.where(F.col("in_silver")).select(PARTITION_COLUMN).unionByName(
        changed.where(F.coalesce(F.col("_prev_in"), F.lit(False))).select(
            F.col("_prev_month").alias(PARTITION_COLUMN)
        )
    )
    for spec, fk in ((MEMBERS, "member_id"), (PROVIDERS, "provider_id")):
        dim_hist = ks.version_history(
            classified_feed(spark, feed_dir, spec, received_until=until), spec.key, spec.columns
        ).where(in_window)
        times = dim_hist.groupBy(F.col(spec.key).alias(fk)).agg(
            F.collect_list("valid_from").alias("_changes")
        )
        hit = versions.where(F.col("in_silver")).join(times, fk).where(
            F.exists(
                "_changes",
                lambda t: (t >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (t < F.col("valid_to"))),
            )
        )
        marks = marks.unionByName(hit.select(PARTITION_COLUMN))
    return marks.distinct()


def gold_catch_up_months(spark: SparkSession, feed_dir: str, gold_at=None) -> DataFrame:
    """Months gold must refresh when its pending set was lost after ``gold_at``."""
    if gold_at is None:
        gold_at = arrival_quantile(spark, feed_dir, 0.75)
    monthly = reports.monthly_cost(spark, feed_dir, received_until=gold_at)
    silver = reports.member_claims(spark, feed_dir)
    return catch_up_months(silver, monthly)


def file_load_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per delivered claims file: lines, repeats, NULL keys and what the keyed
    load did with each of its distinct claim ids."""
    stamped = stamped_feed(spark, feed_dir, CLAIMS)
    classified = ks.classify_batches(stamped, CLAIMS.key, CLAIMS.columns)
    lines = stamped.groupBy("source_file").agg(
        F.min("ingested_at").alias("received_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("claim_id").isNull()).alias("null_key_count"),
    )
    distinct_lines = (
        stamped.groupBy("source_file", "ingested_at", *CLAIMS.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    )
    keys = stamped.where(F.col("claim_id").isNotNull()).select(
        "source_file", "claim_id", F.col("ingested_at").alias("received_at")
    ).distinct()
    outcome = classified.where(F.col("claim_id").isNotNull()).select(
        "claim_id", "received_at", "outcome"
    )
    per_file = (
        keys.join(outcome, ["claim_id", "received_at"], "left")
        .groupBy("source_file")
        .agg(
            *[
                F.count_if(F.col("outcome") == F.lit(o)).alias(f"{name}_count")
                for o, name in (
                    (ks.INSERT, "inserted"),
                    (ks.UPDATE, "updated"),
                    (ks.UNCHANGED, "unchanged"),
                    (ks.QUARANTINED, "quarantined"),
                )
            ]
        )
    )
    return (
        lines.join(distinct_lines, "source_file")
        .join(per_file, "source_file", "left")
        .select(
            "source_file",
            "received_at",
            "line_count",
            (F.col("line_count") - F.col("distinct_lines")).alias("repeated_line_count"),
            "null_key_count",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in ("inserted_count", "updated_count", "unchanged_count", "quarantined_count")
            ],
        )
    )
