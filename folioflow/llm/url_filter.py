"""URL rules in a trie over reversed host labels, then path segments.

``net/`` covers every host that ends in ``.net``; ``example.net/en/`` covers the paths below ``/en/``
of example.net and its subdomains. The longest rule that fits decides: the one naming most host
labels, and among those the one with the longest path. Of an allow and a block entry for the same
place, the block entry holds.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRIE_RULES = 500_000  # about 200 MB in each worker


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class _Node:
    __slots__ = ("children", "ends", "paths")

    def __init__(self):
        self.children: dict[str, _Node] = {}
        self.ends: dict[str, Rule] = {}  # rules that end within the next path segment, by its start
        self.paths: _Node | None = None  # the path segments below this host


class RuleTrie:
    def __init__(self, rules: Sequence[Rule]):
        self.root = _Node()
        for rule in sorted(rules):  # block entries come last and so replace allow entries
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.children.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node = node.paths
            *whole, rest = rule.path.split("/")
            for segment in whole:
                node = node.children.setdefault(segment, _Node())
            node.ends[rest] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits a host and path."""
        hosts, node = [], self.root
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if node.paths:
                hosts.append(node.paths)
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                fitting = [end for end in node.ends if segment.startswith(end)]
                best = node.ends[max(fitting, key=len)] if fitting else best
                node = node.children.get(segment)
                if node is None:
                    break
            if best:
                return best
        return None


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case;
    empty for null and for texts without ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for null."""
    return F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", max_trie_rules: int = MAX_TRIE_RULES) -> DataFrame:
    """Judge every row's ``url``: page_id, host, path, rule (null if none fits) and verdict.

    The trie is broadcast. A list of more than ``max_trie_rules`` rules is joined instead, with the
    same result, so that no worker has to hold a trie of any size.
    """
    spark = pages.sparkSession
    out = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    if len(rules) > max_trie_rules:
        return _judge_by_join(out, rules, otherwise)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.find(h, p) for h, p in zip(host, path)]
        return pd.DataFrame({
            "rule": pd.Series([r and r.name for r in found], dtype=object),
            "verdict": pd.Series([r.verdict if r else otherwise for r in found], dtype=object),
        })

    return out.withColumn("found", judge("host", "path")).select("page_id", "host", "path", "found.rule", "found.verdict")


def _judge_by_join(urls: DataFrame, rules: Sequence[Rule], otherwise: str) -> DataFrame:
    """The same result without a trie: each distinct host and path meets the rules of its parent hosts."""
    table = urls.sparkSession.createDataFrame([tuple(r) for r in rules], "verdict string, rule_host string, rule_path string")
    places = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    length = F.struct(F.size(F.split("rule_host", r"\.")), F.length("rule_path"), F.col("verdict"))
    best = (
        places.withColumn("rule_host", F.explode(parents)).join(table, "rule_host")
        .filter(F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), length).alias("found"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")
    )
