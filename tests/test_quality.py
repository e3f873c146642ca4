"""Quality suites, reports and the gate."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tidemark.operators import checks as Q
from tidemark.plans.model import PROVIDERS
from tidemark.plans.quality import SUITES, suite_for

UTC = dt.timezone.utc


def test_suite_sizes():
    sizes = {f"{k[0]}.{k[1]}": len(s.checks) for k, s in SUITES.items()}
    assert sizes == {
        "bronze.claims": 12,
        "bronze.members": 8,
        "bronze.providers": 9,
        "silver.member_claims": 16,
        "silver.claim_quality_metrics": 9,
        "gold.monthly_cost_by_plan_state": 12,
        "gold.provider_specialty_summary": 11,
    }
    assert suite_for("bronze", "claims").name == "bronze.claims.quality"
    with pytest.raises(ValueError):
        suite_for("bronze", "unknown")


def _providers(spark, rows):
    at = dt.datetime(2026, 1, 2, tzinfo=UTC)
    return spark.createDataFrame(
        [r + ("f.csv", "h", at, "providers") for r in rows], PROVIDERS.bronze_schema
    )


def test_report_counts_failures(spark):
    df = _providers(
        spark,
        [
            ("P1", "Clinic", "Cardiology", "1234567890", "Austin", "TX"),
            ("P2", "Clinic", "Cardiology", "BAD_NPI", "Austin", "tx"),
            ("P3", None, None, "123456789", "Austin", "TX\n"),
            ("P4", "Clinic", "Cardiology", None, "Austin", None),
        ],
    )
    report = {
        (r["check_type"], r["column_name"]): r["unexpected_count"]
        for r in Q.evaluate(df, suite_for("bronze", "providers")).collect()
    }
    assert report[("columns_match", None)] == 0
    assert report[("not_null", "provider_name")] == 1
    assert report[("not_null", "npi")] == 1
    assert report[("regex", "npi")] == 2
    assert report[("regex", "state")] == 2
    assert report[("contains_set", "record_source")] == 0


def test_failing_gate_stores_reports_then_raises(spark, scratch_dir):
    good = _providers(spark, [("P1", "Clinic", "Cardiology", "1234567890", "Austin", "TX")])
    bad = _providers(spark, [("P2", "Clinic", "Cardiology", "BAD_NPI", "Austin", "TX")])
    suite = suite_for("bronze", "providers")
    ok = Q.run_gate(spark, [(suite, good)], scratch_dir)
    assert ok.first()["success"] is True
    with pytest.raises(Q.QualityGateError, match="bronze.providers: regex"):
        Q.run_gate(spark, [(suite, bad)], scratch_dir)
    folder = os.path.join(scratch_dir, "bronze", "providers")
    text = "".join(
        open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("part-")
    )
    doc = json.loads(text)
    assert doc["success"] is False and doc["layer"] == "bronze" and doc["dataset_name"] == "providers"
    assert Q.run_gate(spark, [(suite, bad)], scratch_dir, enabled=False).count() == 0
    assert Q.run_gate(spark, [(suite, bad)], scratch_dir, fail_on_error=False).first()["failed_checks"] == ["regex"]


def test_contains_set_on_empty_table(spark):
    empty = spark.createDataFrame([], PROVIDERS.bronze_schema)
    report = {r["check_type"]: r["unexpected_count"] for r in Q.evaluate(empty, suite_for("bronze", "providers")).collect()}
    assert report["contains_set"] == 1
