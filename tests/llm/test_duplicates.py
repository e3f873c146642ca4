from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.frames import ODD_TEXTS, documents, invented_text
from tidemark.llm.exact_duplicates import exact_duplicates, remember_digests
from tidemark.llm.near_duplicates import estimated_similarity, near_duplicates, sketch
from tidemark.llm.storage import working_folder


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected_groups(texts):
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(lowered(text), []).append(k)
    return {k: (max(g), len(g)) for g in groups.values() for k in g}


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = [*ODD_TEXTS, "Same Text", "same text", "SAME TEXT", "İ", "i̇", *["hot"] * 60]
    rows = exact_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == expected_groups(texts)
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    assert all(r.digest == hashlib.sha256(lowered(texts[r.doc_id]).encode()).hexdigest() for r in rows)


def test_equal_digests_of_different_texts_are_told_apart(spark):
    texts = [f"text {k % 7}" for k in range(30)]
    rows = exact_duplicates(documents(spark, texts), digest=lambda text: F.substring(F.sha2(text, 256), 1, 0)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == expected_groups(texts)


def test_digests_are_remembered_between_runs(spark):
    folder = working_folder(spark, "test-digests")
    rows = spark.createDataFrame([(1, "a", "f1"), (2, "b", "f1")], "id long, digest string, place string")
    rows.write.parquet(f"{folder}/arrivals")
    assert remember_digests(spark, f"{folder}/arrivals", folder).count() == 2
    more = spark.createDataFrame([(3, "a", "f2")], "id long, digest string, place string")
    more.write.mode("append").parquet(f"{folder}/arrivals")
    seen = {tuple(r) for r in remember_digests(spark, f"{folder}/arrivals", folder).collect()}
    assert seen == {("a", 3, "f2", 2), ("b", 2, "f1", 1)}


def test_no_documents(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
    assert near_duplicates(documents(spark, [])).count() == 0


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    return component, [len(s) for s in sets]


def test_near_duplicates_equal_brute_force(spark):
    random_ = random.Random(5)
    base = invented_text(60, 1)
    texts = [*ODD_TEXTS, "Ab Cd", "ab cd", "aB  cD"]
    for _ in range(60):  # copies that drift apart, many of them near the threshold
        base = list(base)
        for _ in range(random_.choice((1, 2, 3))):
            base[random_.randrange(len(base))] = random_.choice(("new", "other", "word"))
        texts += [" ".join(base)] * random_.choice((1, 1, 3))
    texts += [" ".join(invented_text(40, seed)) for seed in range(10, 30)]
    component, sizes = brute_components(texts, 2, 80)
    rows = near_duplicates(documents(spark, texts), words=2).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {
        k: (c, sizes[k], c == k) for k, c in enumerate(component)
    }


def test_sketches_merge_and_estimate_similarity():
    codes = np.random.default_rng(1).integers(0, 2**64, 1500, dtype=np.uint64)
    a, b = codes[:1000], codes[500:]
    assert (np.maximum(sketch(a), sketch(b)) == sketch(codes)).all()
    size = np.array([1000])
    estimate = estimated_similarity(size, size, sketch(a)[None], sketch(b)[None])[0]
    assert abs(estimate - 1 / 3) < 0.15
