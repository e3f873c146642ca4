"""URL filtering with rules that are indexed by their rarest literal token.

A rule names a host and the start of a path; it fits that host, its
subdomains and all longer paths, and the longest rule that fits decides.
Every rule holds literal tokens: the labels of its host and the complete
segments of its path.  The token that the fewest URLs contain becomes its
entry in the index.  The tokens of a URL fetch their rules from the index, and
only these rules' regular expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str
    path: str = "/"

    @property
    def tokens(self) -> set[str]:
        complete = self.path.split("/")[1:-1]  # what follows the last slash may be the start of a longer segment
        return {f"h:{label}" for label in self.host.split(".")} | {f"p:{part}" for part in complete}

    @property
    def pattern(self) -> str:
        return rf"(?s)\A(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages``.

    ``rule`` is the host and path of the rule that decided, or NULL where none
    fits and the ``default`` verdict holds.  URLs that are NULL or lack
    ``://`` have an empty host and path.  Of rules of equal length the first
    in alphabetical order decides.  Repeated rows are judged each on its own.
    """
    spark = pages.sparkSession
    urls = pages.select(
        F.col(id_column).alias("page_id"),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
    )
    tokens = F.array_distinct(
        F.concat(
            F.transform(F.split("host", r"\."), lambda label: F.concat(F.lit("h:"), label)),
            F.transform(F.split("path", "/"), lambda part: F.concat(F.lit("p:"), part)),
        )
    )
    index = _index(urls.select(F.explode(tokens).alias("token")), rules)
    if not index:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    schema = "token string, rule string, verdict string, pattern string"
    candidates = spark.createDataFrame(index, schema)
    entries = F.array_intersect(tokens, F.array(*[F.lit(token) for token in sorted({row[0] for row in index})]))
    found = (
        urls.withColumn("row", F.monotonically_increasing_id())
        .select("*", F.explode_outer(entries).alias("token"))
        .join(candidates, "token", "left")
        .withColumn("fits", F.expr("concat(host, path) RLIKE pattern"))
    )
    best = F.min(F.when(F.col("fits"), F.struct((-F.length("rule")).alias("longest"), "rule", "verdict")))
    return (
        found.groupBy("row", "page_id", "host", "path")
        .agg(best.alias("best"))
        .select(
            "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
        )
    )


def _index(url_tokens: DataFrame, rules: Sequence[Rule]) -> list[tuple[str, str, str, str]]:
    """One row per rule, under the token of the rule that the fewest URLs have."""
    wanted = sorted({token for rule in rules for token in rule.tokens})
    counts = dict(url_tokens.where(F.col("token").isin(wanted)).groupBy("token").count().collect())
    rarest = [min(sorted(rule.tokens), key=lambda token: counts.get(token, 0)) for rule in rules]
    return [(token, rule.host + rule.path, rule.verdict, rule.pattern) for token, rule in zip(rarest, rules, strict=True)]
