"""Exact-size samples and connected components against brute force."""

from __future__ import annotations

import math
import random

from tidemark.operators.graph import bipartite_components
from tidemark.operators.sampling import sample_per_group


def test_sample_size_is_exact_and_reproducible(spark):
    rng = random.Random(7)
    rows = [(f"g{g}", f"id{g}-{i}") for g in range(6) for i in range(rng.choice([1, 3, 150, 2000]))]
    # one hot group holding most rows
    rows += [("hot", f"h{i}") for i in range(20000)]
    df = spark.createDataFrame(rows, "grp string, rid string")
    a = sample_per_group(df, "grp", "rid", 0.01, seed=11).collect()
    b = sample_per_group(df, "grp", "rid", 0.01, seed=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sizes = {}
    for g, _ in rows:
        sizes[g] = sizes.get(g, 0) + 1
    got = {}
    for r in a:
        got[r["grp"]] = got.get(r["grp"], 0) + 1
        assert r["group_count"] == sizes[r["grp"]]
    assert got == {g: max(1, math.ceil(0.01 * n)) for g, n in sizes.items()}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = {(f"M{rng.randrange(60):03d}", f"P{rng.randrange(25):02d}") for _ in range(70)}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, p in edges:
        a, b = find(("m", m)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        label = min(n[1] for n in members)
        for n in members:
            want[n] = label
    df = spark.createDataFrame(sorted(edges), "member_id string, provider_id string")
    lab_m, lab_p = bipartite_components(df, "member_id", "provider_id")
    got = {("m", r[0]): r[1] for r in lab_m.collect()}
    got.update({("p", r[0]): r[1] for r in lab_p.collect()})
    assert got == want


def test_one_id_on_both_sides_is_two_nodes(spark):
    edges = spark.createDataFrame([("A", "P1"), ("B", "A"), ("B", "Z")], "member_id string, provider_id string")
    members, providers = bipartite_components(edges, "member_id", "provider_id")
    joined = {("m", *row[:2]): row.component for row in members.collect()} | {("p", *row[:2]): row.component for row in providers.collect()}
    assert set(joined) == {("m", "A", "A"), ("m", "B", "A"), ("p", "P1", "A"), ("p", "A", "A"), ("p", "Z", "A")}
    assert joined["m", "A", "A"] == joined["p", "P1", "A"] != joined["p", "A", "A"] == joined["m", "B", "A"] == joined["p", "Z", "A"]
