"""Single layers, forced rebuilds, restarted streams and the register of member plans."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from tidemark.plans.model import MEMBERS
from tidemark.plans.registers import SCHEMA, confirm_member_plans
from tidemark.sources import tables as T


def _same(got, want):
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_member_plans_keep_the_latest_confirmation(spark, scratch_dir):
    def delivered(day: int, member: str | None, plan: str | None, city: str) -> tuple:
        values = {"member_id": member, "plan_id": plan, "city": city, "received_at": datetime(2024, 1, day)}
        return tuple(values.get(name) for name in MEMBERS.feed_schema.names)

    # made-up deliveries
    first = [delivered(1, "m1", "a", "Bonn"), delivered(1, "m1", "b", "Bonn"), delivered(1, "m2", "a", "Ulm"), delivered(1, None, "a", "?")]
    second = [
        *[delivered(2, "m1", "a", "Bonn")] * 2,  # repeated, and unchanged since the first
        delivered(2, "m2", "a", "Köln"),
        delivered(2, "m2", "a", "Trier"),
    ]
    for rows in (first, second, second, first):
        confirm_member_plans(spark, scratch_dir, spark.createDataFrame(rows, MEMBERS.feed_schema))
    register = T.read_table(spark, f"{scratch_dir}/register", SCHEMA).collect()
    assert {(r.member_id, r.plan_id, r.city, r.last_confirmed_at.day) for r in register} == {
        ("m1", "a", "Bonn", 2),
        ("m1", "b", "Bonn", 1),
        ("m2", "a", "Ulm", 1),
    }
    assert len(register) == 3
    refused = T.read_table(spark, f"{scratch_dir}/quarantine", SCHEMA).collect()
    assert sorted(r.city for r in refused) == ["?", "Köln", "Trier"]
