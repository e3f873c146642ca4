"""Reading delivered CSV files with the declared schema."""

from __future__ import annotations

import datetime as dt
import os

from tidemark.operators.summaries import ordered_report
from tidemark.plans.model import PROVIDERS
from tidemark.sources.feeds import read_csv_delivery


def test_csv_delivery_binds_by_position_and_nulls_bad_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "providers_20260102.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # made-up provider rows for the test; the header names are ignored
        fh.write("a,b,c,d,e,f\n")
        fh.write("P1,Clinic One,Cardiology,1234567890,Austin,TX\n")
        fh.write('P2,"Clinic, Two",,123,Dallas\n')
        fh.write("P3,Clinic Three,Radiology,1111111111,Waco,TX,extra\n")
    at = dt.datetime(2026, 1, 2, 6, 0)
    df = read_csv_delivery(spark, path, PROVIDERS, at)
    assert df.columns == PROVIDERS.columns + ["source_file", "received_at"]
    rows = {r["provider_id"]: r for r in df.collect()}
    assert rows["P2"]["provider_name"] == "Clinic, Two"
    assert rows["P2"]["specialty"] is None and rows["P2"]["state"] is None
    assert rows["P3"]["state"] == "TX"
    assert all(r["source_file"].endswith("providers_20260102.csv") for r in rows.values())
    assert {r["received_at"] for r in rows.values()} == {at}


def test_ordered_report_puts_null_groups_first(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3)], "k string, v int")
    assert [r["k"] for r in ordered_report(df, ["k"]).collect()] == [None, "a", "b"]
