"""Licences of files, from their own text or the nearest directory above.

Lines that mention a licence are the headers of a file; a licence file, with a
name like ``LICENSE`` or ``COPYING``, is taken whole.  Headers are compared with
short notices, and whole files with full licence texts, by the cosine of sparse
TF-IDF vectors; SPDX identifiers are read as they stand.  A file without a
recognised licence of its own inherits that of the nearest directory above it
which holds a licence file; paths are joined with all their ancestors for this.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import working_table
from tidemark.llm.texts import small_batches

GNU = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License"
# Short notices by which files name their licence, one a line.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "Licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under a Creative Commons Attribution NonCommercial 4.0 License, CC BY-NC 4.0",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2\n" + GNU.format("", 2),
    "GPL-3.0": "This program is licensed under the GNU General Public License, version 3\n" + GNU.format("", 3),
    "LGPL-2.1": "This library is licensed under the GNU Lesser General Public License, version 2.1\n" + GNU.format("Lesser ", 2.1),
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3\n" + GNU.format("Lesser ", 3),
    "MIT": "Released under the MIT License",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
}
# such as LICENSE, COPYING.LESSER or LICENSE-APACHE-2.0.txt, but not license_check.py
LICENSE_FILE = (
    r"(?i)(^|/)(licen[sc]e|copying)([-.](mit|apache|bsd|a?l?gpl|mpl|cc|lesser|\d)[-\w+]*(\.\d+)*)?(\.(txt|md|rst))?$"
)
MENTION = re.compile("licen[sc]e|copying|copyright|spdx")
WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)?")
SPDX = re.compile(r"(?i:spdx-license-identifier):[ \t]*(\(?[\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+\)?)*)")
LATER = re.compile(r"(?<=\d)(?:-only|-or-later|\+)")  # left out, as notices are named without it


def license_texts() -> dict[str, str]:
    """Full texts of common licences by SPDX identifier."""
    texts = package_files("tidemark.llm").joinpath("license_texts").iterdir()
    return {text.name.removesuffix(".txt"): text.read_text("utf-8") for text in texts if text.name.endswith(".txt")}


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    texts: Mapping[str, str] | None = None,
    least: float = 0.6,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """``(path, license, similarity, origin, licensed_by)`` for each row of ``files``.

    ``templates`` are notices, one a line, and ``texts`` full licence texts, by
    default those of ``license_texts``.  ``origin`` is ``own``, ``inherited`` or ``none``, and ``licensed_by`` the
    directory inherited from.  Of several headers the most similar counts, of
    equal ones the first template in alphabetical order.  If a directory has
    several licence files, the most similar speaks for it.  NULL and empty
    texts have no licence of their own; a NULL path inherits nothing.
    """
    rows = files.select(
        F.col(path_column).cast("string").alias("path"),
        F.coalesce(F.col(path_column).rlike(LICENSE_FILE), F.lit(False)).alias("whole"),
        F.col(text_column).cast("string").alias("text"),
    )
    scan = partial(_scanned, templates=dict(sorted(templates.items())), full=dict(sorted((license_texts() if texts is None else texts).items())), least=least)
    own = working_table(rows.mapInArrow(scan, "path string, whole boolean, license string, similarity double"), "licenses-own")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = (
        own.where("whole AND license IS NOT NULL")
        .groupBy(directory.alias("above"))
        .agg(F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license")).alias("given"))
    )
    parts = F.split(directory, "/")
    above = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    )
    inherited = (
        own.where("license IS NULL AND path IS NOT NULL")
        .select("path")
        .distinct()
        .select("path", F.explode(above).alias("above"))
        .join(licensed, "above")
        .groupBy("path")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    )
    own_license = F.col("license").isNotNull()
    return own.join(inherited, "path", "left").select(
        "path",
        F.coalesce("license", "nearest.given.license").alias("license"),
        F.coalesce("similarity", "nearest.given.similarity").alias("similarity"),
        F.when(own_license, "own").when(F.col("nearest").isNotNull(), "inherited").otherwise("none").alias("origin"),
        F.when(~own_license, F.col("nearest.above")).alias("licensed_by"),
    )


class TemplateMatcher:
    """Cosines of texts with the templates, over the templates' words."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        words = [(name, Counter(WORD.findall(text.lower()))) for name, text in templates]
        spread = Counter(word for word, _ in {(word, name) for name, counts in words for word in counts})
        templates = {name for name, _ in words}
        self.idf = {word: math.log(len(templates) / n) + 1 for word, n in spread.items()}
        self.unseen = math.log(len(templates)) + 1 if templates else 0
        self.vectors = [(name, self._vector(counts)) for name, counts in words]

    def _vector(self, counts: Counter) -> dict[str, float]:
        weights = {word: (1 + math.log(n)) * self.idf.get(word, self.unseen / 4) for word, n in counts.items()}
        length = math.sqrt(sum(w * w for w in weights.values())) or 1
        return {word: w / length for word, w in weights.items()}

    def best(self, text: str) -> tuple[float, str]:
        vector = self._vector(Counter(WORD.findall(text.lower())))
        cosines = [(sum(w * known.get(word, 0) for word, w in vector.items()), name) for name, known in self.vectors]
        return max(cosines, key=lambda c: c[0], default=(0.0, ""))


def _scanned(
    batches: Iterator[pa.RecordBatch], templates: dict[str, str], full: dict[str, str], least: float
) -> Iterator[pa.RecordBatch]:
    notices = TemplateMatcher((name, line) for name, text in templates.items() for line in text.splitlines())
    licenses = TemplateMatcher(full.items())

    def recognised(text: str | None, whole: bool) -> tuple[float, str]:
        if not text or not (whole or MENTION.search(text.lower())):
            return 0.0, ""
        if named := SPDX.search(text):
            return 1.0, LATER.sub("", named[1])
        if whole and (found := licenses.best(text))[0] >= least:
            return found
        lines = text.lower().splitlines()
        # headers are often wrapped, so each mention is also read with the line after it
        headers = [" ".join(lines[k : k + n]) for k, line in enumerate(lines) if MENTION.search(line) for n in (1, 2)]
        return max(map(notices.best, [text] * whole + headers), key=lambda b: b[0], default=(0.0, ""))

    for batch in small_batches(batches):
        found = list(map(recognised, batch["text"].to_pylist(), batch["whole"].to_pylist()))
        names = [name if similarity >= least else None for similarity, name in found]
        similarities = [similarity if similarity >= least else None for similarity, _ in found]
        columns = [batch["path"], batch["whole"], pa.array(names, pa.string()), pa.array(similarities, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["path", "whole", "license", "similarity"])
