"""Allow and block lists for URLs, matched with a trie.

A rule is a host and the beginning of a path.  It covers the host and all its
subdomains.  Rules are kept in a trie over the host's labels, last label first,
then over the path's segments, so that a URL meets only the rules on its own
way down, however long the lists are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class RuleTrie:
    """Finds the longest rule that covers a host and path.

    Of rules with equally long names the one with the longer host wins, then
    a block rule.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._root = {}
        for rule in rules:
            *whole, rest = rule.path.split("/")
            node = self._root
            for step in [("host", x) for x in reversed(rule.host.split(".")) if x]:
                node = node.setdefault(step, {})
            for step in [("path", x) for x in whole]:
                node = node.setdefault(step, {})
            node.setdefault("rules", []).append((rest, rule))

    def _along_path(self, node: dict, segments: list[str]) -> Iterator[Rule]:
        for i, segment in enumerate(segments):
            for rest, rule in node.get("rules", ()):
                if segment.startswith(rest):
                    yield rule
            node = node.get(("path", segment))
            if node is None or i == len(segments) - 1:
                return

    def find(self, host: str, path: str) -> Rule | None:
        segments, found, node = path.split("/"), [], self._root
        found.extend(self._along_path(node, segments))
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            found.extend(self._along_path(node, segments))
        return max(found, default=None,
                   key=lambda r: (len(r.name), len(r.host), r.verdict == "block"))


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url",
               default: str = "allow", max_rules: int = 5_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rule`` is the name of the longest rule that covers the URL, or null;
    ``verdict`` is that rule's, or else ``default``.  A null URL and one
    without ``://`` have an empty host and path, so that only a rule for all
    hosts could cover them.  Columns of ``pages`` with these names are
    replaced.  The trie is sent to every executor once, which is why more than
    ``max_rules`` rules are refused.
    """
    rules = [Rule(*r) for r in rules]
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are more than can be sent to every executor")
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [shared.value.find(h, p) for h, p in zip(host, path)]
        return pd.DataFrame({"rule": [r and r.name for r in found],
                             "verdict": [r.verdict if r else default for r in found]})

    parts = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    return (parts.withColumn("_found", look_up("host", "path"))
            .withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")})
            .drop("_found"))
