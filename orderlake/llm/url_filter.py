"""Allow and block lists for URLs, matched through a trie.

The trie runs over reversed host labels (``com``, ``example``, ``www``) and
then over path segments, so one walk along a URL meets every rule that fits it.
Among those the longest wins: more host labels first, then the longer path.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The trie is sent to every executor, so its rules are limited.
MOST_RULES = 1_000_000
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
AFTER_SCHEME = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path) of a URL; both are empty without ``://``."""
    found = AFTER_SCHEME.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


class UrlRules:
    """Rules ``(verdict, "host/path")``, the last one given winning among equals."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for count, (verdict, rule) in enumerate(rules, 1):
            if count > MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} rules")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(LOWER).split(".")):
                node = node.setdefault(("host", label), {})
            *folders, rest = (slash + path).split("/")
            for segment in folders:
                node = node.setdefault(("path", segment), {})
            node.setdefault("rules", {})[rest] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting (rule, verdict)."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = self._in_path(node, path) or best
        return best

    @staticmethod
    def _in_path(node: dict, path: str) -> tuple[str, str] | None:
        best = None
        segments = path.split("/")
        for i, segment in enumerate(segments):
            if rules := node.get("rules"):
                fits = [rest for rest in rules if segment.startswith(rest)]
                best = rules[max(fits, key=len)] if fits else best
            node = node.get(("path", segment)) if i < len(segments) - 1 else None
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path.  ``rule`` is null and the verdict ``default`` where none fits,
    as for null URLs and those without ``://``, whose host and path are empty.
    Every input row gives one row, null ids included; other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlRules(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            found = [trie.value.match(*part) or (None, default) for part in parts]
            text = [pa.array(column, pa.string()) for column in (
                [p[0] for p in parts], [p[1] for p in parts], [f[0] for f in found], [f[1] for f in found])]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *text], ["page_id", "host", "path", "rule", "verdict"])

    urls = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"))
    return urls.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
