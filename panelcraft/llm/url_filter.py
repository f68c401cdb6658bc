"""Allow and block lists for URLs, matched by a trie over host labels and path segments.

The trie is built once from the rule list and shipped with the tasks: reversed host labels
lead from the top-level domain down to subdomains, path segments follow. A URL walks down
its own labels; the longest rule on the way decides, whether it allows or blocks. Lists too
long for a task's memory stay a table, which the URLs join by their own hosts and path beginnings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rules a trie may hold: about 1 GB in a Python task at most. Longer lists are joined.
TRIE_RULES = 2_000_000


class Rule(NamedTuple):
    """``host`` fits itself and its subdomains, ``path`` every path that starts with it."""

    verdict: str
    host: str
    path: str


class UrlTrie:
    """Longest-match lookup: more host labels win, then the longer path; the earlier rule on a tie."""

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, rest = rule.path.split("/")
            node = node.setdefault("/", {})  # no host label holds a slash
            for segment in segments:
                node = node.setdefault(segment, {})
            node.setdefault("/ends", {}).setdefault(rest, rule)
            node["/longest"] = max(node.get("/longest", 0), len(rest))

    def find(self, host: str, path: str) -> Rule | None:
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                best = self._path(node["/"], path) or best
        return best

    @staticmethod
    def _path(node: dict, path: str) -> Rule | None:
        best = None
        for segment in path.split("/"):
            if "/ends" in node:
                ends, most = node["/ends"], min(len(segment), node["/longest"])
                best = next((ends[segment[:n]] for n in range(most, -1, -1) if segment[:n] in ends), best)
            node = node.get(segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: list[Rule] | DataFrame, url: str = "url", otherwise: str = "allow",
               trie_rules: int = TRIE_RULES) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` is a list, or a table with the columns verdict, host and path. Up to
    ``trie_rules`` of them are matched by a trie, more by joins, with the same results; of
    rules with equal host and path, a list's first counts, and a table's alphabetically first.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; the path follows up to ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``. ``rule`` is the deciding rule's host and path, null when none fits; the
    verdict is then ``otherwise``. Repeated rows are judged alike; columns of the same names
    are replaced.
    """
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    kept = pages.drop("host", "path", "rule", "verdict")
    parts = kept.withColumn("_rest", rest).withColumn(
        "host", F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), upper, lower)).withColumn(
        "path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1))
    if isinstance(rules, DataFrame):
        table = rules.groupBy(F.lower("host").alias("host"), "path").agg(F.min("verdict").alias("verdict"))
        if table.count() > trie_rules:
            judged = parts.join(_joined_rules(parts, table), ["host", "path"], "left")
            return judged.select(*kept.columns, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
        rules = [Rule(r.verdict, r.host, r.path) for r in table.toLocalIterator()]
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for hosts, paths in parts:
            found = [find(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({
                "rule": [r and r.host + r.path for r in found],
                "verdict": [r.verdict if r else otherwise for r in found],
            })

    return parts.withColumn("_v", verdicts("host", "path")).select(
        *kept.columns, "host", "path", "_v.rule", "_v.verdict")


def _joined_rules(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of every distinct host and path that a rule fits.

    A URL looks up its host and each parent domain, and there only path beginnings as long
    as some rule of that domain.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.struct(
        n.alias("labels"), F.array_join(F.slice(labels, -n, n), ".").alias("domain")))
    lengths = rules.groupBy(F.col("host").alias("domain")).agg(F.collect_set(F.length("path")).alias("lengths"))
    tried = parts.select("host", "path").distinct().select("host", "path", F.inline(domains)).join(lengths, "domain").select(
        "host", "path", "labels", "domain",
        F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("length"))
    ruled = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict")
    return (
        tried.withColumn("start", F.expr("left(path, length)")).join(ruled, ["domain", "start"])
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("domain", "start").alias("rule"), "verdict"), F.struct("labels", "length")).alias("_best"))
        .select("host", "path", "_best.rule", "_best.verdict")
    )
