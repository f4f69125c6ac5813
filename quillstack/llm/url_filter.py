"""URL filter: allow and block rules in a trie over reversed host labels and path segments.

A rule holds for its host and all subdomains, where the URL's path starts with the
rule's path. Of several fitting rules that with the longest host decides, and
among those the one with the longest path; if one entry is both allowed and blocked, it is
blocked. URLs that no rule fits get a default verdict. The trie is broadcast: it is
built from a list in the caller's hands, so it doesn't grow with the pages.

The host is what stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
with A-Z in lower case; the path goes on to the next ``?`` or ``#``. Both are empty
for a null URL or one without ``://``. Each row is judged on its own, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.llm.common import read_table

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """``path`` starts with a slash, or is empty to hold for URLs without a path too."""

    host: str
    path: str
    verdict: str


#: Rules of the crawl: sections of known sites to leave out, and domains to take.
CRAWL_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)


class Node:
    """A place in the trie. ``ends`` holds the rules whose path stops within the next
    segment, by the part of it that they name; ``paths`` is the root of a host's paths."""

    __slots__ = ("children", "ends", "lengths", "paths")

    def __init__(self) -> None:
        self.children: dict[str, Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}
        self.lengths: set[int] = set()
        self.paths: Node | None = None

    def down(self, steps: Iterable[str]) -> Node:
        node = self
        for step in steps:
            node = node.children.setdefault(step, Node())
        return node


def build_trie(rules: Iterable[Rule]) -> Node:
    root = Node()
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule allows or blocks, not {rule.verdict!r}")
        host = root.down(reversed(rule.host.split(".")) if rule.host else ())
        host.paths = host.paths or Node()
        *segments, rest = rule.path.split("/")
        place = host.paths.down(segments)
        place.lengths.add(len(rest))
        if place.ends.get(rest, ("", ALLOW))[1] == ALLOW:
            place.ends[rest] = (rule.host + rule.path, rule.verdict)
    return root


def _longest_path(node: Node | None, segments: list[str]) -> tuple[str, str] | None:
    found = None
    for segment in segments:
        if node is None:
            break
        fitting = [segment[:n] for n in node.lengths if segment[:n] in node.ends]
        if fitting:
            found = node.ends[max(fitting, key=len)]
        node = node.children.get(segment)
    return found


def longest_match(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the rule that decides, or None."""
    on_the_way, node = [trie.paths], trie
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        on_the_way.append(node.paths)
    segments = path.split("/")
    for paths in reversed(on_the_way):
        found = _longest_path(paths, segments)
        if found:
            return found
    return None


def url_part(url: Column, part: int) -> Column:
    """The host (1) or path (2) of a URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def judged(pages: DataFrame, rules: Iterable[Rule], otherwise: str = ALLOW) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (page_id, url)."""
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, h, p) or (None, otherwise) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    host = F.translate(url_part(F.col("url"), 1), ascii_uppercase, ascii_lowercase)
    return (
        pages.select("page_id", host.alias("host"), url_part(F.col("url"), 2).alias("path"))
        .withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.*")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the crawl's rules on every page."""
    return judged(read_table(spark, data_dir, "pages"), CRAWL_RULES)
