"""Alerts on claims that wait too long, each written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import upper_trim
from tidemark.operators import keyed_state as ks
from tidemark.plans.model import CLAIMS, MEMBERS
from tidemark.session import work_dir
from tidemark.sources import tables as T
from tidemark.sources.spec import schema_of
from tidemark.streaming.feeds import stream_feed

WAITS_SCHEMA = schema_of("claim_id string, pending_since timestamp, alerted boolean")
ALERTS_SCHEMA = schema_of("claim_id string, pending_since timestamp, alert_due_at timestamp")
ARRIVALS_SCHEMA = schema_of("member_id string, arrived_at timestamp, trigger long")
PAIRS_SCHEMA = schema_of("claim_id string, member_id string, first_received_at timestamp")
MEMBER_ALERTS_SCHEMA = schema_of(
    "claim_id string, member_id string, first_received_at timestamp, alert_due_at timestamp, trigger long"
)


def pending_waits(open_waits: DataFrame, lines: DataFrame) -> DataFrame:
    """Waits for a decision after further deliveries: ``open_waits`` and those that ``lines`` begin.

    ``decided_at`` is the arrival of the batch that ends the wait, NULL while it
    lasts.  Claims delivered with conflicting contents in one batch keep their status.
    """
    stamped = ks.stamp_lineage(lines.where("claim_id IS NOT NULL"), CLAIMS.columns, CLAIMS.name)
    accepted = ks.classify_batches(stamped, CLAIMS.key, CLAIMS.columns).where(F.col("outcome") != ks.QUARANTINED)
    pending = F.coalesce(upper_trim("claim_status") == "PENDING", F.lit(False))
    states = accepted.select("claim_id", "received_at", pending.alias("pending"), F.lit(False).alias("alerted"))
    carried = open_waits.select("claim_id", F.col("pending_since").alias("received_at"), F.lit(True).alias("pending"), "alerted")
    in_order = Window.partitionBy("claim_id").orderBy("received_at")
    return (
        carried.unionByName(states)
        .withColumn("before", F.lag("pending", 1, False).over(in_order))
        .where("pending != before")
        .withColumn("decided_at", F.lead("received_at").over(in_order))
        .where("pending")
        .select("claim_id", F.col("received_at").alias("pending_since"), "decided_at", "alerted")
    )


def alert_on_undecided_claims(
    spark: SparkSession, landing_dir: str, root: str, limit_days: int = 30, file_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume every new claims file and return all alerts so far.

    A claim is due when it has been pending for ``limit_days``, counted in arrival
    times.  Files must come in order of arrival.  Each trigger writes its alerts
    and the waits still open under its own number, starting from the waits of the
    trigger before; one that is repeated after a stop replaces what it wrote.
    """

    def apply(batch: DataFrame, trigger: int) -> None:
        latest = batch.agg(F.max("received_at")).first()[0]
        known = T.read_table_or_empty(spark, f"{root}/waits/trigger={trigger - 1}", WAITS_SCHEMA)
        due = F.col("pending_since") + F.make_dt_interval(F.lit(limit_days))
        late = (due < F.lit(latest).cast("timestamp")) & (F.col("decided_at").isNull() | (F.col("decided_at") > due))
        waits = pending_waits(known, batch).withColumns({"alert_due_at": due, "late": F.coalesce(late, F.lit(False))})
        waits = T.materialize(waits)
        T.write_table(waits.where("late AND NOT alerted").select(ALERTS_SCHEMA.names), f"{root}/alerts/trigger={trigger}")
        still_open = waits.where("decided_at IS NULL").withColumn("alerted", F.col("alerted") | F.col("late"))
        T.write_table(still_open.select(WAITS_SCHEMA.names), f"{root}/waits/trigger={trigger}")

    stream = stream_feed(spark, landing_dir, CLAIMS, file_glob, files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoints")
    writer.trigger(availableNow=True).start().awaitTermination()
    return T.read_table_or_empty(spark, f"{root}/alerts", ALERTS_SCHEMA)


def undecided_claims_alert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One alert for each claim that stayed pending for more than 30 days."""
    return alert_on_undecided_claims(spark, feed_dir, work_dir(spark, "undecided-claims"))


def alert_on_claims_without_member(spark: SparkSession, landing_dir: str, root: str, limit_days: int = 30) -> DataFrame:
    """Consume every new file of claims and members and return all alerts so far.

    A claim is due when its member is still unknown ``limit_days`` after the claim
    first arrived.  Each trigger takes all files that are there, so that neither
    feed runs ahead.  It keeps the claims that still wait; once a member is known,
    its claims are forgotten, as none of them can wait again.  A trigger that is
    repeated after a stop replaces what it wrote.
    """

    def apply(batch: DataFrame, trigger: int) -> None:
        arrivals = batch.groupBy("claim_id", "member_id", "is_claim").agg(
            F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at")
        )
        arrivals = T.materialize(arrivals)
        latest = arrivals.agg(F.max("last_received_at")).first()[0]
        new = arrivals.where("NOT is_claim AND member_id IS NOT NULL")
        T.write_table(new.select("member_id", F.col("first_received_at").alias("arrived_at")), f"{root}/members/trigger={trigger}")
        members = T.read_table_or_empty(spark, f"{root}/members", ARRIVALS_SCHEMA).where(F.col("trigger") <= trigger)
        alerted = T.read_table_or_empty(spark, f"{root}/alerts", MEMBER_ALERTS_SCHEMA).where(F.col("trigger") < trigger)

        due = F.col("first_received_at") + F.make_dt_interval(F.lit(limit_days))
        claims = arrivals.where("is_claim AND claim_id IS NOT NULL AND member_id IS NOT NULL").select(PAIRS_SCHEMA.names)
        waiting = (
            T.read_table_or_empty(spark, f"{root}/waits/trigger={trigger - 1}", PAIRS_SCHEMA)
            .unionByName(claims)
            .groupBy("claim_id", "member_id")
            .agg(F.min("first_received_at").alias("first_received_at"))
            .withColumn("alert_due_at", due)
            .join(members.groupBy("member_id").agg(F.min("arrived_at").alias("arrived_at")), "member_id", "left")
            .where("arrived_at IS NULL OR arrived_at > alert_due_at")
            .join(alerted, ["claim_id", "member_id"], "left_anti")
        )
        waiting = T.materialize(waiting.withColumn("late", F.col("alert_due_at") < F.lit(latest).cast("timestamp")))
        T.write_table(waiting.where("late").select(MEMBER_ALERTS_SCHEMA.names[:-1]), f"{root}/alerts/trigger={trigger}")
        T.write_table(waiting.where("NOT late").select(PAIRS_SCHEMA.names), f"{root}/waits/trigger={trigger}")

    claims = stream_feed(spark, landing_dir, CLAIMS).select("claim_id", "member_id", "received_at", F.lit(True).alias("is_claim"))
    members = stream_feed(spark, landing_dir, MEMBERS).select(
        F.lit(None).cast("string").alias("claim_id"), "member_id", "received_at", F.lit(False).alias("is_claim")
    )
    writer = claims.unionByName(members).writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoints")
    writer.trigger(availableNow=True).start().awaitTermination()
    return T.read_table_or_empty(spark, f"{root}/alerts", MEMBER_ALERTS_SCHEMA).drop("trigger")


def claims_awaiting_member_alert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One alert for each claim whose member was still unknown after 30 days."""
    return alert_on_claims_without_member(spark, feed_dir, work_dir(spark, "claims-awaiting-member"))
