from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.frames import ODD_TEXTS, documents, invented_text
from tidemark.llm.benchmark_leaks import benchmark_leaks
from tidemark.llm.licenses import LICENSE_FILE, license_texts, scan_licenses
from tidemark.llm.queries import URL_RULES
from tidemark.llm.sharding import assign_shards, lookup_table
from tidemark.llm.url_rules import Rule, judge_urls

URLS = [
    "https://a.Example.ORG/es/x?q#f",
    "http://example.org/en/12",
    "http://example.org/en/2",
    "http://notexample.org/es/",
    "http://x.com/fr/1",
    "http://x.com/de/",
    "http://x.com/de",
    "http://org",
    "http://x.net/a://b/c",
    "no scheme.org/es/",
    "",
    None,
    "http://x.org.:80/\n",
    "http://x.com/de/",
]


def judged(url, rules, default):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else default


@pytest.mark.parametrize("rules", [URL_RULES, [], [Rule("block", "net", "/a:")]])
def test_longest_rule_decides(spark, rules):
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(URLS)], "page_id long, url string, rule string")
    rows = judge_urls(pages, rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        k: judged(url, rules, "allow") for k, url in enumerate(URLS)
    }
    assert len(rows) == len(URLS)


def test_shards_are_even_and_stay_when_one_leaves():
    names = [f"s{k}" for k in range(10)]
    before, after = lookup_table(names, 10007), lookup_table(names[:-1], 10007)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != "s9")
    assert moved < 0.05 * len(before)
    weighted = Counter(lookup_table({"a": 3, "b": 1}, 10007))
    assert abs(weighted["a"] - 3 * weighted["b"]) <= 4
    for bad in ([], ["a"] * 0, {"a": 200}):
        with pytest.raises(ValueError):
            lookup_table(bad, 101)


def test_equal_keys_share_a_shard(spark):
    rows = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (2, "x", "old"), (None, None, "old")], "id int, k string, shard string")
    placed = assign_shards(rows, ["id", "k"], ["a", "b", "c"], 101).collect()
    assert len(placed) == 4 and placed[0].shard in "abc"
    assert len({r.shard for r in placed if r.id == 1}) == 1


def test_leaks_with_other_parameters_need_consistent_slots(spark):
    question = "yesterday at the market Tom bought 12 apples for 3 dollars and gave Tom the change of 7 to Eve later"
    benchmark = spark.createDataFrame([(1, question), (1, question), (2, None), (3, "too short"), (4, " ".join(invented_text(30, 1)))], "item_id long, text string")
    filler = " ".join(invented_text(40, 2))
    other = question.replace("Tom", "Ann").replace("12", "45").replace("Eve", "Bob")
    texts = [
        f"{filler}. {question}. {filler}",
        f"{filler}. {other}. {filler}",
        f"{filler}. {question.replace('Tom', 'Ann', 1)}. {filler}",
        f"{filler}. {' '.join(question.split()[:9])}. {filler}",
        *ODD_TEXTS,
    ]
    rows = benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in rows} == {(0, 1, False), (1, 1, True)}
    assert benchmark_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_may_have_numbers_that_coincide(spark):
    question = "at the market Eve bought 3 apples and 5 pears and walked 2 miles home in 2 hours"
    other = question.replace("3", "4").replace("5", "4").replace("in 2", "in 7")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    rows = benchmark_leaks(documents(spark, [other]), benchmark).collect()
    assert [(r.doc_id, r.matched, r.windows, r.reworded) for r in rows] == [(0, 14, 14, True)]


def test_long_quotes_and_short_items_with_a_changed_word_leak(spark):
    short, long = invented_text(15, 5), invented_text(38, 6)
    benchmark = spark.createDataFrame([(1, " ".join(short)), (2, " ".join(long))], "item_id long, text string")
    changed = [" ".join([*short[:k], "changed", *short[k + 1 :]]) for k in range(15)]
    texts = [*changed, " ".join(long[5:32]), " ".join(long[5:17]), " ".join(short[:8])]
    rows = benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {*((k, 1) for k in range(15)), (15, 2)}


def test_leaks_may_rename_who_begins_a_sentence(spark):
    question = "Tom has 12 red apples. Tom buys 3 more at the shop. Tom gives 5 to his sister. How many has he now?"
    benchmark = spark.createDataFrame([(1, question), (2, "He has more, and how.")], "item_id long, text string")
    filler = " ".join(invented_text(40, 2))
    renamed = question.replace("Tom", "Ann").replace("12", "40")
    texts = [question, f"{filler}. {renamed} {filler}", renamed.replace("Ann", "Bob", 1), renamed.split(".")[0]]
    rows = benchmark_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in rows} == {(0, 1, False), (1, 1, True)}


def test_short_items_leak_as_a_whole_and_partial_quotes_do_not(spark):
    item = invented_text(15, 5)
    items = [(1, " ".join(item)), (2, "Quo vadis?"), (3, "42 zeppelins"), (4, ""), (5, "..."), (6, "solitaire"), (7, None)]
    filler = invented_text(40, 2)
    texts = [
        " ".join([*filler, *item[:10], *filler]),
        " ".join([*filler, *item[5:], *filler]),
        " ".join([*filler, *item[:10], "changed", *item[11:], *filler]),
        " ".join([*filler, *item[:10], "changed", *item[11:14], "too", *filler]),
        "so quo vadis, they asked",
        "vadis quo",
        "43 zeppelins",
        "play Solitaire",
        *ODD_TEXTS,
    ]
    rows = benchmark_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(2, 1), (4, 2), (7, 6)}


def test_licences_come_from_the_text_or_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License"),
        ("a/b/COPYING", "This program is licensed under the GNU General Public License, version 3."),
        ("a/b/c/x.py", "code"),
        ("a/x.py", "code"),
        ("a/b/own.py", "# Licensed under the Apache License, Version 2.0\ncode"),
        ("a/b/odd.py", None),
        ("a/b/talk.txt", "we talked about a license to sing and dance on the roof all night"),
        (None, "code"),
        ("a/x.py", "code"),
    ]
    rows = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert sorted(map(str, [(r.path, r.license, r.origin, r.licensed_by) for r in rows])) == sorted(
        map(
            str,
            [
                ("LICENSE", "MIT", "own", None),
                ("a/b/COPYING", "GPL-3.0", "own", None),
                ("a/b/c/x.py", "GPL-3.0", "inherited", "a/b"),
                ("a/x.py", "MIT", "inherited", ""),
                ("a/b/own.py", "Apache-2.0", "own", None),
                ("a/b/odd.py", "GPL-3.0", "inherited", "a/b"),
                ("a/b/talk.txt", "GPL-3.0", "inherited", "a/b"),
                (None, None, "none", None),
                ("a/x.py", "MIT", "inherited", ""),
            ],
        )
    )


def test_full_licence_texts_and_identifiers_are_told_apart(spark):
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 Somebody Else\n\n{text}", name) for name, text in license_texts().items()]
    gnu = "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n"
    files += [
        ("MIT/untitled/LICENSE", license_texts()["MIT"].split("\n\n", 1)[1], "MIT"),
        ("a.c", "// SPDX-License-Identifier: BSD-3-Clause\ncode", "BSD-3-Clause"),
        ("b.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
        ("c.c", "// SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
        ("d.py", gnu.format(2), "GPL-2.0"),
        ("e.py", gnu.format(3), "GPL-3.0"),
    ]
    rows = scan_licenses(spark.createDataFrame(files, "path string, text string, expected string")).collect()
    assert {r.path: r.license for r in rows} == {path: expected for path, _, expected in files}


def test_only_licence_files_speak_for_their_directory():
    files = ["LICENSE", "a/License.md", "COPYING.LESSER", "x/LICENSE-MIT", "LICENSE-APACHE-2.0.txt", "LICENSE-17", "licence.rst"]
    others = ["src/license_check.py", "license.py", "licenses.json", "LICENSE-MIT.py", "copying.c", "my-LICENSE", "LICENSE/a.txt"]
    assert [bool(re.search(LICENSE_FILE, name)) for name in files + others] == [True] * len(files) + [False] * len(others)
