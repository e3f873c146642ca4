"""Approximate and sampled reports stay within their stated allowances."""

from __future__ import annotations

import math
from collections import defaultdict

from tests.conftest import data_dir
from tidemark.plans import reports


def _key(r, cols):
    return tuple(r[c] for c in cols)


def test_sketch_distinct_counts_within_bounds(spark):
    folder = data_dir("odd")
    keys = ["claim_month", "plan_id", "member_state"]
    exact = {_key(r, keys): r for r in reports.monthly_cost(spark, folder).collect()}
    approx = {_key(r, keys): r for r in reports.approx_distinct_members_by_plan_state(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for est_col, true_col in (
        ("approx_distinct_members", "distinct_members"),
        ("approx_distinct_providers", "distinct_providers"),
    ):
        within = 0
        for k, e in exact.items():
            a = approx[k]
            assert a["total_claims"] == e["total_claims"]
            truth, est = e[true_col], a[est_col]
            if truth < 10:
                assert est == truth
            err = abs(est - truth) / truth if truth else 0
            assert err <= 0.15
            within += err <= 0.05
        assert within >= 0.95 * len(exact)


def test_quantiles_within_rank_allowance(spark):
    folder = data_dir("odd")
    values = defaultdict(list)
    for r in reports.member_claims(spark, folder).where(
        "claim_status = 'PAID' AND paid_amount IS NOT NULL"
    ).select("provider_specialty", "paid_amount").collect():
        values[r[0]].append(r[1])
    for r in reports.paid_quantiles_by_specialty(spark, folder).collect():
        vals = sorted(values[r["provider_specialty"]])
        n = len(vals)
        assert r["claim_count"] == n
        for q, col in ((0.5, "p50_paid"), (0.9, "p90_paid"), (0.99, "p99_paid")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks, "the quantile is a value of the group"
            if n < 100:
                assert target in ranks
            else:
                assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_audit_sample_sizes_and_reproducibility(spark):
    folder = data_dir("odd")
    claims = reports.member_claims(spark, folder).select("provider_id", "claim_id").collect()
    per_provider = defaultdict(set)
    for p, c in claims:
        per_provider[p].add(c)
    first = reports.audit_sample_by_provider(spark, folder).collect()
    again = reports.audit_sample_by_provider(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    drawn = defaultdict(set)
    for r in first:
        assert r["claim_id"] in per_provider[r["provider_id"]]
        assert r["provider_claim_count"] == len(per_provider[r["provider_id"]])
        drawn[r["provider_id"]].add(r["claim_id"])
    for p, ids in per_provider.items():
        assert len(drawn[p]) == max(1, math.ceil(0.01 * len(ids)))
    other = reports.audit_sample_by_provider(spark, folder, seed=7).collect()
    assert {r["claim_id"] for r in other} != {r["claim_id"] for r in first}
