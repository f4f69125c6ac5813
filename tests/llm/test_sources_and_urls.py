"""URL rules and source divergence against plain Python versions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_root
from quillstack.llm import source_audit, url_filter

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
Rule = url_filter.Rule
RULES = [
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"), Rule("example.org", "/en/12", "allow"),
    Rule("a.example.org", "/", "allow"), Rule("net", "", "block"), Rule("twice.com", "/", "block"), Rule("twice.com", "/", "allow"),
]
URLS = [
    None, "", "no scheme.org/", "http://", "http://org", "http://org/", "HTTP://A.Example.ORG/es/x", "http://example.org/es", "http://example.org/es/",
    "http://example.org/en/1", "https://www.example.org/en/19?x=/en/12#y", "http://x.example.org/en/123/4", "http://xexample.org/es/", "http://s.net?q=://b.org/",
    "http://b.net#f", "http://twice.com/\nx", "http://twice.com/a#://b.org/", "http://ÄB.org/Ä", "x" * 100_000 + "://q.org/" + "/en" * 10_000, "http://.org//",
]


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return host.translate(LOWER), path


def verdict(rules, url):
    host, path = parts(url)
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if not fitting:
        return host, path, None, "allow"
    best = max(fitting, key=lambda r: (r.host.count("."), len(r.path), r.verdict == "block"))
    return host, path, best.host + best.path, best.verdict


def test_the_longest_rule_decides(spark):
    rows = [(i, u, "clash") for i, u in enumerate(URLS + URLS)] + [(None, "http://x.net/", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = url_filter.judged(pages, RULES).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, *verdict(RULES, u))) for i, u, _ in rows)
    assert url_filter.judged(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in url_filter.judged(pages, [], otherwise="block").collect()} == {"block"}
    with pytest.raises(ValueError):
        url_filter.build_trie([Rule("org", "/", "maybe")])


def test_every_page_is_judged(spark):
    folder = os.path.join(data_root(), "odd")
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    want = [(p["page_id"], *verdict(url_filter.CRAWL_RULES, p["url"])) for p in pages]
    found = url_filter.page_verdicts(spark, folder)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def divergence(docs, enough, top=10):
    holders, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in docs:
        terms = [t.translate(LOWER) for t in re.findall(source_audit.TERM, text or "")]
        holders[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang, documents in holders.items():
        kept = [t for t, n in documents.items() if n >= enough]
        groups = {s: c for (name, s), c in counts.items() if name == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept)) for o, q in own.items() if o != s]
            terms = [(t, (p[t] - whole[t]) ** 2 // (p[t] + whole[t])) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, rows, ranks in ("pair", pairs, None), ("term", terms, top):
                rows.sort(key=lambda r: (-r[1], r[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(rows[:ranks])]
    return sorted(out)


@pytest.mark.parametrize(("held", "cells"), [(1_000_000, 2_000_000), (5, 4)])
def test_source_divergence(spark, monkeypatch, held, cells):
    monkeypatch.setattr(source_audit, "COUNTS_HELD", held)
    monkeypatch.setattr(source_audit, "CELLS", cells)
    texts = [
        None, "", " \t\n", "one two Two, TWO.", "two; three-three 4four", "\xa0five\xa0 six　seven", "Éclair éclair ÉCLAIR",
        "(one) one! [one]", "123 456", "seven\x85eight", "ONE\x0btwo\x1cthree", "long " * 50_000, "東京 one", "one",
    ]
    rows = [(t, lang, source, 7) for i, t in enumerate(texts * 2) for lang, source in [("en" if i % 3 else None, "ab"[i % 2]), ("de", None if i % 5 else "c")]]
    rows += [("alone", "fr", "x", 7), (None, "fr", "y", 7), ("lonely", "xx", "x", 7)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term long")
    for enough in (1, 4, 6):
        assert sorted(map(tuple, source_audit.divergence(docs, enough, top=3).collect())) == divergence([r[:3] for r in rows], enough, 3)
    assert source_audit.divergence(docs.limit(0)).count() == 0


def test_a_part_of_the_texts_gives_one_row_per_term(spark):
    texts = [("en", "a", "One, two (one) three!"), ("en", "b", "ONE. two; one?"), ("en", "a", "'one' two-two"), ("de", "a", "one")]
    docs = spark.createDataFrame(texts, "lang string, source string, text string").coalesce(1)
    found = source_audit.term_counts(docs).collect()
    rows = sorted((r["lang"], r["term"].decode(), r["documents"], dict(zip(r["sources"], r["counts"], strict=True))) for r in found)
    assert rows == [("de", "one", 1, {"a": 1}), ("en", "one", 3, {"a": 3, "b": 2}), ("en", "three", 1, {"a": 1}), ("en", "two", 3, {"a": 3, "b": 1})]


def test_divergence_of_all_documents(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()
    found = source_audit.source_divergence(spark, folder)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == divergence(docs, 10)
