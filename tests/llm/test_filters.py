from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

from tests.llm.frames import ODD_TEXTS, documents, invented_text
from tidemark.llm.queries import documents_without_repeated_lines, filter_interactions
from tidemark.llm.repeated_lines import LineIndex, drop_repeated_lines
from tidemark.llm.storage import working_folder

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_every_order_of_filters_equals_brute_force(spark):
    long, repeated = " ".join(invented_text(250, 1)), "same words " * 150
    texts = [*ODD_TEXTS, long, long, long.upper(), f"{long} #", repeated, f"{repeated}$ A", f"{long[:300]}\x0b{long}\x85", *[f"{long} {k}" for k in range(5)]]
    rows = [(k, text, None if k % 5 == 0 else f"s{k % 2}") for k, text in enumerate(texts)]
    labels = {k: (k % 2, int(k % 3 == 0)) for k in range(0, len(texts), 2)}
    folder = working_folder(spark, "test-filters")
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    def failing(doc_id, text):
        words = WORD.findall(text)
        yield "A", len(words) < 200
        yield "B", 100 * len(set(words)) < 50 * len(words)
        yield "C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)
        yield "D", bool(re.search(r"[#$%&*|]", text))
        yield "E", any((other or "") == text for other in texts[:doc_id])

    expected, shapley = {}, Counter()
    for doc_id, text, source in rows:
        fails = {letter for letter, failed in failing(doc_id, text or "") if failed}
        good, toxic = labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order):
                before, fail = bool(fails & set(order[:step])), letter in fails
                removed = fail and not before
                shapley[source or "", letter] += removed
                values = (not fail and not before, removed, fail and before, fails == {letter}, removed and good, removed and toxic)
                key = (source or "", order, step + 1)
                expected[key] = [a + int(b) for a, b in zip(expected.get(key, [0] * 6), values, strict=True)]
    found = {tuple(row[:3]): list(row[3:]) for row in filter_interactions(spark, folder).collect()}
    assert len(found) == 3 * 600
    assert found == {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in expected.items()}


def without_repeated_lines(texts: list[str | None]) -> list[tuple[int, str]]:
    """Lines before, and the text without lines that at least five documents hold."""
    keys = [[line.strip("\t\n\x0b\x0c\r ").translate({c: c + 32 for c in range(65, 91)}) for line in (t or "").split("\n")] for t in texts]
    holders = {}
    for k, found in enumerate(keys):
        for key in set(found):
            holders.setdefault(key, []).append(k)
    return [
        (len(found), "\n".join(
            line for line, key in zip((texts[k] or "").split("\n"), found, strict=True)
            if len(key) < 40 or len(holders[key]) < 5 or holders[key][-1] == k
        ))
        for k, found in enumerate(keys)
    ]


def test_repeated_lines_equal_brute_force(spark):
    lines = [" ".join(invented_text(4 + k % 9, k)) for k in range(40)] + ["é" * 39, "é" * 40, "中" * 40, ""]
    texts = [*ODD_TEXTS]
    for k in range(120):
        chosen = [lines[(k * step) % len(lines)] for step in range(1, 2 + k % 7)]
        texts.append("\n".join(f" {line.title()}\t" if (k + n) % 3 == 0 else line for n, line in enumerate(chosen)))
    texts += ["é" * 39 + "\n" + "é" * 40 + "\r\n" + "中" * 40] * 6 + [f"{lines[8]}\n\n{lines[8]}", "\n"]
    rows = {row.doc_id: row for row in drop_repeated_lines(documents(spark, texts)).collect()}
    expected = without_repeated_lines(texts)
    assert {k: (row.n_lines, row.text) for k, row in rows.items()} == dict(enumerate(expected))
    assert sum(row.n_dropped for row in rows.values()) > 50
    assert drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_index_keeps_few_runs_and_all_frequent_lines(spark):
    index = LineIndex(spark, working_folder(spark, "test-lines"), documents=5)
    for batch in range(5):  # the largest ids come in the middle
        first = (0, 100, 400, 300, 200)[batch]
        rows = [(first + k, bytes([line])) for k in range(6) for line in (1, 2 + batch, 10 + k)]
        index.add(spark.createDataFrame(rows, "id long, line binary"))
    found = {row.line[0]: (row.n, row.last) for row in index.entries().collect()}
    assert sum(map(len, index.levels)) == 3
    assert found[1][0] >= 5 and found[1][1] == 405
    assert [found[2 + batch] for batch in range(3)] == [(6, 5), (6, 105), (6, 405)]
    assert [found[10 + k] for k in range(6)] == [(5, 400 + k) for k in range(6)]


def test_digest_of_kept_lines(spark):
    line = "a line that is long enough to count as a passage"
    folder = working_folder(spark, "test-lines")
    documents(spark, [f"{line}\n{k}" for k in range(5)]).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in documents_without_repeated_lines(spark, folder).collect()}
    kept = ["0", "1", "2", "3", f"{line}\n4"]
    assert found == {k: (2, int(k < 4), sha256(text.encode()).hexdigest()) for k, text in enumerate(kept)}
