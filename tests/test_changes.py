"""Change sets computed from the feeds equal what the stored jobs mark."""

from __future__ import annotations

import os
from tidemark.operators.changes import impacted_keys, impacted_rows


def _months(df):
    return sorted((r[0] for r in df.collect()), key=lambda d: (d is None, d))


def test_impacted_rows_are_those_of_the_impacted_keys_and_stay_in_place(spark):
    facts = spark.createDataFrame(
        [("a", "m1", 1), ("b", "m2", 1), ("c", None, 3), ("d", "m3", None), ("e", "m4", 1), (None, "m1", 3)],
        "id string, member string, ingested_at int",
    )
    members = spark.createDataFrame([("m1", 5), ("m2", 1), ("m3", 5), (None, 5)], "member string, ingested_at int")
    for watermark in (None, 2):
        keys = impacted_keys(facts, "id", watermark, [(members, "member", 4)])
        rows = impacted_rows(facts, "id", watermark, [(members, "member", 4)])
        want = facts.join(keys, "id", "left_semi").collect()
        assert want and sorted(rows.collect(), key=str) == sorted(want, key=str)
    assert sorted(r.id for r in rows.collect()) == ["a", "c", "d"]
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and "SortMergeJoin" not in plan
