"""Silver cleaning and enrichment on hand-made rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from tidemark.operators.conform import Dimension, enrich, fits_broadcast
from tidemark.plans import claims as C
from tidemark.plans.model import CLAIMS, MEMBERS, PROVIDERS

UTC = dt.timezone.utc


def _bronze(spark, spec, rows, at):
    data = [r + ("f.csv", "h", at, spec.name) for r in rows]
    return spark.createDataFrame(data, spec.bronze_schema)


def _claim(claim_id, **changes):
    """A valid claim, made up for the test, with some fields changed."""
    fields = {
        "claim_id": claim_id,
        "member_id": "M7",
        "provider_id": "P7",
        "service_date": "2024-06-30",
        "diagnosis_code": "J10.1",
        "procedure_code": "80053",
        "billed_amount": 500.0,
        "paid_amount": 50.0,
        "claim_status": "denied",
    }
    return tuple({**fields, **changes}.values())


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({}, None),
        ({"paid_amount": 0.0}, None),
        ({"service_date": "2024-02-30"}, None),
        ({"provider_id": None}, "missing_provider_id"),
        ({"paid_amount": -0.01}, "negative_paid_amount"),
    ],
)
def test_claims_are_kept_or_rejected_with_a_reason(spark, changes, reason):
    claims = _bronze(spark, CLAIMS, [_claim("A", **changes)], dt.datetime(2024, 7, 1, tzinfo=UTC))
    kept, rejected = C.clean_claims(claims).collect(), C.rejected_claims(claims).collect()
    assert [r.reject_reason for r in rejected] == ([reason] if reason else [])
    assert len(kept) == (reason is None)
    if kept and "service_date" in changes:
        assert kept[0].service_date is None  # no such day


def test_high_cost_starts_at_the_threshold_and_the_latest_change_counts(spark):
    june, july = dt.datetime(2024, 6, 30, tzinfo=UTC), dt.datetime(2024, 7, 31, 12, tzinfo=UTC)
    claims = _bronze(spark, CLAIMS, [_claim("below", paid_amount=199.99), _claim("at", paid_amount=200.0)], june)
    members = _bronze(spark, MEMBERS, [], june)
    providers = _bronze(spark, PROVIDERS, [("P7", "Lakeside", "  urology", "1112223334", " Reno", "nv ")], july)
    rows = {r.claim_id: r for r in C.build_member_claims(claims, members, providers).collect()}
    assert {k: r.is_high_cost_claim for k, r in rows.items()} == {"below": False, "at": True}
    assert {k: r.patient_responsibility for k, r in rows.items()} == {"below": 300.01, "at": 300.0}
    for row in rows.values():
        assert row.last_touched_at == july.replace(tzinfo=None)  # the provider is newer than its claims
        assert (row.member_name, row.provider_specialty, row.provider_state) == (None, "Urology", "NV")


def test_salted_enrichment_equals_plain_join(spark):
    from tests.conftest import data_dir
    from tidemark.operators.conform import hot_keys
    from tidemark.plans import reports

    folder = data_dir("odd")
    claims = reports.bronze_claims(spark, folder).checkpoint()
    members = reports.bronze_members(spark, folder)
    providers = reports.bronze_providers(spark, folder)
    hot = hot_keys(claims, "provider_id", 0.05)
    assert hot, "the feed has a provider above 5% of claims"
    plain = C.build_member_claims(claims, members, providers)
    salted = C.build_member_claims(claims, members, providers, hot_providers=hot, hot_members=["M-none"])
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_facts_stay_in_place_for_a_small_dimension(spark):
    facts = spark.range(100).selectExpr("id", "nullif(id % 3, 2) AS k")
    names = spark.createDataFrame([(0, "zero"), (5, "five")], "k long, name string").repartition(3)
    assert fits_broadcast(names)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = enrich(facts, [Dimension(names, "k", (0,), small=True)], spread_by="id")
        assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
        assert out.count() == 100 and out.where("name = 'zero'").count() == 34 and out.where("name IS NULL").count() == 66
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
