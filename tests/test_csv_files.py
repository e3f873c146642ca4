"""Delivered CSV files end up in bronze exactly as the feed rows they hold."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from tidemark.plans.model import FEEDS, MEMBERS
from tidemark.sources.feeds import read_csv_files, write_csv_files

# made-up names that are hard to write as CSV
NAMES = [
    "  two  spaces ", 'a "quoted" name', '"', '""', "comma, semicolon; tab\t", "back\\slash", "ends with \\", '\\"', "line\nbreak",
    "carriage\r\nreturn", "\r", "\n", "Zoë Müller", "# no comment", "null", "NULL", "' '", None, "x" * 5000, "1.0", '","',
]


def deliveries(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    members = [
        (f"M{k}", name, "1990-01-01", "F", name, "TX", "HMO", f"in box/members {k % 4}.csv", start + timedelta(days=k % 4, microseconds=k % 4))
        for k, name in enumerate(NAMES)
    ]
    members += [("M1", "changed", *members[1][2:7], "later.csv", start + timedelta(days=9)), *[(None, *members[0][1:])] * 2]
    claims = [
        (f"C{k}", "M1", "P1", " 2024-01-01", 'A"1', "99213", amount, amount, "paid", "claims.csv", start)
        for k, amount in enumerate([280.0, 0.1, -5.0, None, 9999999.99, 0.0])
    ]
    rows = {"members": members, "claims": claims, "providers": [("P1", *["x"] * 5, "providers.csv", start)]}
    return {name: spark.createDataFrame(rows[name], spec.feed_schema) for name, spec in FEEDS.items()}


def test_files_hold_every_value(spark, scratch_dir):
    rows = deliveries(spark)["members"]
    write_csv_files(rows, scratch_dir, MEMBERS)
    found = read_csv_files(spark, scratch_dir, MEMBERS)
    assert all(name.endswith(".csv.gz") for name in found.inputFiles())
    assert found.select("source_file").distinct().count() == rows.select("source_file").distinct().count()
    columns = [*MEMBERS.columns, "received_at"]
    assert sorted(found.select(columns).collect(), key=str) == sorted(rows.select(columns).collect(), key=str)
