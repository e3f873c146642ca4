"""Bronze keyed state against a direct batch-by-batch simulation."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tidemark.operators import keyed_state as ks
from tidemark.plans.bronze import bronze_table, stamped_feed
from tidemark.plans.model import CLAIMS, MEMBERS, PROVIDERS


def _text(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        return repr(v) if "e" not in repr(v) else str(v)
    return str(v)


def simulate(rows, spec):
    """Apply batches one at a time, exactly as the ingestion rules state."""
    cols = spec.columns
    batches = defaultdict(list)
    for r in rows:
        batches[r["received_at"]].append(r)
    table = {}
    null_rows = {}
    for at in sorted(batches):
        by_key = defaultdict(dict)
        for r in batches[at]:
            h = hashlib.sha256("||".join(_text(r[c]) for c in cols).encode()).hexdigest()
            if r[spec.key] is None:
                if h not in null_rows:
                    null_rows[h] = (r, h, at, r["source_file"])
                elif null_rows[h][2] == at and r["source_file"] < null_rows[h][3]:
                    null_rows[h] = (r, h, at, r["source_file"])
                continue
            files = by_key[r[spec.key]].setdefault(h, (r, set()))
            files[1].add(r["source_file"])
        for key, contents in by_key.items():
            if len(contents) != 1:
                continue
            (h, (r, files)), = contents.items()
            if key not in table or table[key][1] != h:
                table[key] = (r, h, at, min(files))
    out = set()
    for r, h, at, f in list(table.values()) + list(null_rows.values()):
        out.add(tuple(r[c] for c in cols) + (f, h, at))
    return out


@pytest.mark.parametrize("spec", [CLAIMS, MEMBERS, PROVIDERS], ids=lambda s: s.name)
def test_bronze_equals_batch_by_batch_simulation(spark, spec):
    folder = data_dir("odd")
    rows = pq.read_table(f"{folder}/{spec.feed_table}.parquet").to_pylist()
    for r in rows:
        r["received_at"] = r["received_at"].replace(tzinfo=None)
    want = simulate(rows, spec)
    got = {
        tuple(r[c] for c in spec.columns) + (r["source_file"], r["record_hash"], r["ingested_at"])
        for r in bronze_table(spark, folder, spec).collect()
    }
    assert got == want


def test_applying_in_chunks_equals_one_pass(spark):
    folder = data_dir("odd")
    stamped = stamped_feed(spark, folder, MEMBERS)
    cut = stamped.selectExpr("percentile_approx(ingested_at, 0.5)").first()[0]
    first = ks.keyed_upsert_if_changed(
        None, stamped.where(f"ingested_at <= '{cut}'"), "member_id", MEMBERS.columns, "members"
    )
    second = ks.keyed_upsert_if_changed(
        first.checkpoint(), stamped.where(f"ingested_at > '{cut}'"), "member_id", MEMBERS.columns, "members"
    )
    whole = bronze_table(spark, folder, MEMBERS)
    assert second.exceptAll(whole).count() == 0
    assert whole.exceptAll(second).count() == 0


def test_replayed_batch_changes_nothing(spark):
    folder = data_dir("odd")
    stamped = stamped_feed(spark, folder, PROVIDERS)
    table = bronze_table(spark, folder, PROVIDERS).checkpoint()
    last = stamped.agg({"ingested_at": "max"}).first()[0]
    # the newest batch delivered again, one second later
    replay = stamped.where(stamped.ingested_at == last).selectExpr(
        "*", "ingested_at + INTERVAL 1 SECOND AS _t"
    ).drop("ingested_at").withColumnRenamed("_t", "ingested_at")
    again = ks.keyed_upsert_if_changed(table, replay, "provider_id", PROVIDERS.columns, "providers")
    assert again.exceptAll(table).count() == 0 and table.exceptAll(again).count() == 0


def test_fingerprint_format(spark):
    df = spark.createDataFrame([("a", 280.0, None), ("b", 0.5, "x")], "k string, v double, s string")
    got = [r[0] for r in df.select(ks.row_fingerprint(["k", "v", "s"])).collect()]
    want = [
        hashlib.sha256(b"a||280.0||<null>").hexdigest(),
        hashlib.sha256(b"b||0.5||x").hexdigest(),
    ]
    assert got == want


def simulate_events(rows, spec):
    """Per (key, batch) outcomes, applied one batch at a time."""
    cols = spec.columns
    batches = defaultdict(list)
    for r in rows:
        batches[r["received_at"]].append(r)
    stored = {}
    events = []
    for at in sorted(batches):
        by_key = defaultdict(lambda: defaultdict(int))
        contents = {}
        for r in batches[at]:
            if r[spec.key] is None:
                continue
            h = hashlib.sha256("||".join(_text(r[c]) for c in cols).encode()).hexdigest()
            by_key[r[spec.key]][h] += 1
            contents[h] = r
        for key, hashes in by_key.items():
            if len(hashes) > 1:
                events.append((key, at, "quarantined", None, len(hashes), sum(hashes.values())))
                continue
            (h, n), = hashes.items()
            prev = stored.get(key)
            if prev is None:
                events.append((key, at, "insert", h, None, n, contents[h]))
            elif prev != h:
                events.append((key, at, "update", h, prev, n, contents[h]))
            else:
                events.append((key, at, "unchanged", h, prev, n))
            stored[key] = h
    return events


def _odd_rows(spec):
    rows = pq.read_table(f"{data_dir('odd')}/{spec.feed_table}.parquet").to_pylist()
    for r in rows:
        r["received_at"] = r["received_at"].replace(tzinfo=None)
    return rows


def test_change_feed_history_and_conflicts_match_simulation(spark):
    from tidemark.plans import reports

    folder = data_dir("odd")
    events = simulate_events(_odd_rows(CLAIMS), CLAIMS)
    want_feed = {(e[0], e[1], e[2], e[3], e[4]) for e in events if e[2] in ("insert", "update")}
    got_feed = {tuple(r) for r in reports.claim_change_feed(spark, folder).collect()}
    assert got_feed == want_feed

    want_conflicts = {("claims", e[0], e[1], e[5], e[4]) for e in events if e[2] == "quarantined"}
    got_conflicts = {
        tuple(r) for r in reports.conflicting_duplicates(spark, folder).where("feed = 'claims'").collect()
    }
    assert got_conflicts == want_conflicts

    m_events = [e for e in simulate_events(_odd_rows(MEMBERS), MEMBERS) if e[2] in ("insert", "update")]
    by_key = defaultdict(list)
    for e in m_events:
        by_key[e[0]].append(e)
    want_hist = set()
    for key, evs in by_key.items():
        evs.sort(key=lambda e: e[1])
        for i, e in enumerate(evs):
            valid_to = evs[i + 1][1] if i + 1 < len(evs) else None
            content = tuple(e[6][c] for c in MEMBERS.columns)
            want_hist.add(content + (e[3], e[1], valid_to, valid_to is None))
    got_hist = {tuple(r) for r in reports.member_history(spark, folder).collect()}
    assert got_hist == want_hist


def test_file_audit_outcomes_add_up(spark):
    from tidemark.plans.history import file_load_audit

    folder = data_dir("odd")
    events = simulate_events(_odd_rows(CLAIMS), CLAIMS)
    per_batch = defaultdict(lambda: defaultdict(int))
    for e in events:
        per_batch[e[1]][e[2]] += 1
    for r in file_load_audit(spark, folder).collect():
        counts = per_batch[r["received_at"]]
        assert r["inserted_count"] == counts["insert"]
        assert r["updated_count"] == counts["update"]
        assert r["unchanged_count"] == counts["unchanged"]
        assert r["quarantined_count"] == counts["quarantined"]


def test_lines_are_moved_once_and_without_their_fingerprints(spark):
    columns = ["id", "amount"]
    rows = spark.createDataFrame(
        [("a", -0.0, "f1", 1), ("a", 0.0, "f2", 1), ("a", 2.0, "f3", 2), ("b", 1.0, "f1", 1), ("b", 3.0, "f1", 1), (None, 1.0, "f1", 1)],
        "id string, amount double, source_file string, day int",
    ).selectExpr("id", "amount", "source_file", "timestamp_seconds(day) AS received_at")
    table = ks.keyed_upsert_if_changed(None, ks.stamp_lineage(rows, columns, "t"), "id", columns, "t")
    assert {(r["id"], r["amount"], r["source_file"]) for r in table.collect()} == {("a", 2.0, "f3"), (None, 1.0, "f1")}
    plan = table._jdf.queryExecution().executedPlan().toString().split("Final Plan")[-1].split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    moved = plan[plan.index("Exchange hashpartitioning"):]
    assert " AS record_hash" not in moved


def test_stored_fingerprints_are_moved_only_where_they_differ(spark):
    columns = ["id", "amount"]

    def stamped(*rows):
        feed = spark.createDataFrame(rows, "id string, amount double, source_file string, day int")
        return ks.stamp_lineage(feed.selectExpr("id", "amount", "source_file", "timestamp_seconds(day) AS received_at"), columns, "t")

    stored = ks.keyed_upsert_if_changed(None, stamped(("a", -0.0, "f1", 1), ("b", 1.0, "f1", 1)), "id", columns, "t").localCheckpoint()
    repeated = stamped(("a", -0.0, "f2", 2), ("b", 1.0, "f2", 2))
    table = ks.keyed_upsert_if_changed(stored, repeated, "id", columns, "t")
    assert sorted(table.collect()) == sorted(stored.collect())
    plan = table._jdf.queryExecution().executedPlan().toString().split("Final Plan")[-1].split("Initial Plan")[0]
    moved = plan[plan.index("Exchange hashpartitioning"):]
    assert "record_hash" in moved and "sha2(" in moved  # compared before they are moved
