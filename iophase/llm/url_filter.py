"""Allow and block lists for URLs, matched in a trie of host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULE_CHARS = 64_000_000
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = {c: c + 32 for c in range(65, 91)}
_RESULT = "host string, path string, rule string, verdict string"


class Rule(NamedTuple):
    """``host`` with all its subdomains, limited to paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


class _Node:
    __slots__ = ("next", "paths", "rules")

    def __init__(self):
        self.next: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.rules: list[tuple[str, Rule]] = []


def _segments(path: str) -> list[str]:
    """Path pieces that each end in a slash, then what follows the last slash."""
    return re.findall(r"[^/]*/|[^/]+$", path)


class UrlTrie:
    """Longest-match lookup over reversed host labels, then path segments."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.translate(_UPPER).split(".")):
                node = node.next.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *whole, last = _segments(rule.path) or [""]
            if last.endswith("/"):
                whole, last = [*whole, last], ""
            for segment in whole:
                node = node.next.setdefault(segment, _Node())
            node.rules.append((last, rule))

    def match(self, host: str, path: str) -> Rule | None:
        found: list[Rule] = []
        node, segments = self.root, _segments(path)
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            at, depth = node.paths, 0
            while at is not None:
                rest = segments[depth] if depth < len(segments) else ""
                found += [rule for stem, rule in at.rules if rest.startswith(stem)]
                at, depth = at.next.get(rest), depth + 1
        return max(found, default=None, key=lambda r: (
            len(r.text), len(r.host), r.verdict == "block"))


def split_url(url: str | None) -> tuple[str, str]:
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str | Column = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest rule that fits decides; of equally long ones that with the longer
    host, and of the same entry given twice, the blocking one. A URL that no rule
    fits gets a null ``rule`` and the ``default`` verdict. A null URL, or one without
    ``://``, has an empty host and path. Input columns of the same names are replaced;
    repeated rows are judged alike. The trie is broadcast, so a list of more than
    ``MAX_RULE_CHARS`` characters is refused.
    """
    rules = list(rules)
    if sum(len(r.text) for r in rules) > MAX_RULE_CHARS:
        raise ValueError(f"the rules hold more than {MAX_RULE_CHARS} characters")
    shared = pages.sparkSession.sparkContext.broadcast(rules)

    @F.pandas_udf(_RESULT)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = UrlTrie(shared.value)
        for urls in batches:
            rows = []
            for value in urls:
                host, path = split_url(value)
                rule = trie.match(host, path)
                rows.append((host, path, rule and rule.text,
                             rule.verdict if rule else default))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    names = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in names]
    column = F.col(url) if isinstance(url, str) else url
    out = pages.select(*kept, judged(column).alias("_judged"))
    return out.select(*kept, *[F.col(f"_judged.{c}").alias(c) for c in names])
