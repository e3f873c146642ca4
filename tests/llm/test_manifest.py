from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.frames import ODD_TEXTS
from tidemark.llm.manifest import folded, leaf_digest, merkle_witnesses
from tidemark.llm.queries import document_manifest
from tidemark.llm.storage import working_folder


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def grown(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree and, for each leaf, the siblings left and right of its ancestors."""
    witnesses, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
        for leaf, place in enumerate(places):
            run, at = runs[place // 16], place % 16
            witnesses[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
        nodes, places = [digest(*run) for run in runs], [place // 16 for place in places]
    return nodes[0], witnesses


def test_witnesses_equal_brute_force(spark):
    """Trees of all critical sizes, one of them with more than a block, and more trees than a run holds."""
    sizes = {"large": 4096 * 2 + 17, "block": 4096, "more": 4097, "run": 16, "lone": 1, None: 17, "é": 2, "": 3}
    sizes |= {f"t{k}": 1 for k in range(12)}
    rows = [(tree, k, digest(str(tree), str(k))) for tree, size in sizes.items() for k in range(size)]
    leaves = spark.createDataFrame(rows, "tree string, id long, leaf string").withColumn("run", F.lit("kept"))
    found = merkle_witnesses(leaves.repartition(5)).withColumn("root_again", folded(F.col("leaf"), F.col("witness")))

    trees = sorted(sizes, key=lambda tree: (tree is not None, (tree or "").encode()))
    inner = {tree: grown([digest(str(tree), str(k)) for k in range(sizes[tree])]) for tree in trees}
    root, outer = grown([inner[tree][0] for tree in trees])
    collected = found.collect()
    assert len(collected) == len(rows)
    for row in collected:
        subroot, witnesses = inner[row.tree]
        assert (row.subroot, row.root, row.root_again) == (subroot, root, root)
        assert [tuple(step) for step in row.witness] == witnesses[row.id] + outer[trees.index(row.tree)]


def test_repeated_rows_and_no_rows(spark):
    same = spark.createDataFrame([("a", None, digest("x"))] * 20, "tree string, id long, leaf string")
    rows = merkle_witnesses(same).collect()
    assert len(rows) == 20 and {row.root for row in rows} == {grown([digest("x")] * 20)[0]}
    assert merkle_witnesses(same.limit(0)).count() == 0


def test_changed_documents_do_not_verify(spark):
    texts = [*ODD_TEXTS, *(f"Text {k}" for k in range(40))]
    rows = [(k, text, "en", None if k % 7 == 0 else f"s{k % 3}", k) for k, text in enumerate(texts)]
    folder = working_folder(spark, "test-manifest")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{folder}/documents.parquet"
    )
    found = {row.doc_id: row for row in document_manifest(spark, folder).collect()}
    assert len(found) == len(texts)
    for doc_id, text, lang, source, n_chars in rows:
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        assert found[doc_id].leaf == digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        changed = zlib.crc32(str(doc_id).encode()) % 5 == 0 and text and any("A" <= c <= "Z" for c in text)
        assert found[doc_id].verified is not bool(changed)


def test_leaf_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([(None, "a"), ("-", "a"), ("", "a")], "a string, b string")
    assert rows.select(leaf_digest(F.col("a"), F.col("b"))).distinct().count() == 3


@pytest.mark.parametrize("leaves", [1, 16, 17])
def test_a_single_tree_is_the_dataset(spark, leaves):
    rows = [("a", k, digest(str(k))) for k in range(leaves)]
    found = merkle_witnesses(spark.createDataFrame(rows, "tree string, id long, leaf string")).first()
    assert found.subroot == found.root == grown([leaf for *_, leaf in rows])[0]
