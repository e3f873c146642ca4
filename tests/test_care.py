"""Reports on care, the claims release and alerts on pending claims, against reference SQL and made-up rows."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime, timedelta

import pytest

from tests.conftest import data_dir
from tests.frames import duckdb_frame, normalized_rows, spark_rows
from tidemark.operators.anonymity import coarsening_levels
from tidemark.plans import care, care_sql
from tidemark.plans.model import CLAIMS, MEMBERS
from tidemark.streaming import alerts

CASES = {
    "episodes": (care.episodes_of_care, care_sql.EPISODES_OF_CARE),
    "cost index": (care.provider_cost_index, care_sql.PROVIDER_COST_INDEX),
    "release": (care.anonymous_claims_release, care_sql.ANONYMOUS_CLAIMS_RELEASE),
    "no member": (alerts.claims_awaiting_member_alert, care_sql.CLAIMS_AWAITING_MEMBER_ALERT),
    "undecided": (alerts.undecided_claims_alert, care_sql.UNDECIDED_CLAIMS_ALERT),
}


def assert_nearly_same(result, sql):
    columns, found = spark_rows(result)
    expected = duckdb_frame(data_dir("odd"), sql)
    assert list(expected.columns) == columns
    expected = normalized_rows(expected, columns)
    assert len(found) == len(expected) > 0
    for row, other in zip(found, expected, strict=True):
        for value, wanted in zip(row, other, strict=True):
            assert value == (pytest.approx(wanted, rel=1e-9) if isinstance(wanted, float) else wanted), (row, other)


@pytest.mark.parametrize("report, sql", CASES.values(), ids=CASES.keys())
def test_reports_equal_reference_sql(spark, report, sql):
    assert_nearly_same(report(spark, data_dir("odd")), sql)


def test_a_gap_of_exactly_the_limit_joins_an_episode(spark):
    start = date(2023, 12, 1)
    days = [0, 0, 30, 60, 91, None, 500]
    rows = [("m", f"p{k % 2}", None if day is None else start + timedelta(day), 1.25) for k, day in enumerate(days)]
    claims = spark.createDataFrame(rows, "member_id string, provider_id string, service_date date, paid_amount double")
    found = care.care_episodes(claims).orderBy("episode_start").collect()
    assert [tuple(row)[1:] for row in found] == [
        (start, start + timedelta(60), 4, 2, 5.0),
        (start + timedelta(91), start + timedelta(91), 1, 1, 1.25),
        (start + timedelta(500), start + timedelta(500), 1, 1, 1.25),
    ]
    assert care.care_episodes(claims.limit(0)).count() == 0


def test_groups_placed_early_do_not_hide_others(spark):
    groups = [("a", 1, 5), ("a", 2, 3), ("a", 3, 1), ("b", 1, 2), ("b", None, 3), (None, 1, 4)]
    groups = spark.createDataFrame(groups, "plan string, year int, members long")
    levels = {(r.plan, r.year): r.level for r in coarsening_levels(groups, "members", 5, [["plan", "year"], ["plan"]]).collect()}
    assert levels == {("a", 1): 0, ("a", 2): None, ("a", 3): None, ("b", 1): 1, ("b", None): 1, (None, 1): None}


def test_a_claim_without_member_alerts_once_across_restarts(spark, scratch_dir):
    """Made-up arrivals in two runs: A's member comes in time, B's too late, C's never, D's before the claim."""
    landing, start = os.path.join(scratch_dir, "landing"), datetime(2024, 1, 1)

    def deliver(spec, rows):
        rows = [{**values, "received_at": start + timedelta(day), "source_file": f"{day}.csv"} for day, values in rows]
        spark.createDataFrame(rows, spec.feed_schema).write.mode("append").parquet(f"{landing}/{spec.feed_table}.parquet")

    def run():
        found = alerts.alert_on_claims_without_member(spark, landing, os.path.join(scratch_dir, "alerts")).collect()
        return sorted((row.claim_id, (row.first_received_at - start).days) for row in found)

    deliver(MEMBERS, [(0, {"member_id": "D"}), (0, {"member_id": None})])
    deliver(CLAIMS, [(day, {"claim_id": f"c{member}", "member_id": member}) for day, member in enumerate("ABCD", 1)])
    assert run() == []
    deliver(MEMBERS, [(31, {"member_id": "A"}), (33, {"member_id": "B"})])
    assert run() == [("cB", 2)]
    deliver(CLAIMS, [(90, {"claim_id": f"c{member}", "member_id": member}) for member in "ABCD"])
    assert run() == [("cB", 2), ("cC", 3)]
    deliver(CLAIMS, [(200, {"claim_id": "cC", "member_id": "C"})])
    assert run() == [("cB", 2), ("cC", 3)]
