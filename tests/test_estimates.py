"""Jobs whose result is an estimate or has no fixed form, checked against
brute-force versions computed in plain Python over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quillstack.plans import dialogue, roster
from quillstack.sources.files import ROSTER_COLUMNS


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def fold(v):
    return None if v is None else v.strip(" ").lower()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approximate_speakers_within_five_percent(spark, folder_name):
    from conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    exact = defaultdict(set)
    for r in table(folder, "script_lines"):
        if r["Character"] is not None:
            exact[r["script"]].add(fold(r["Character"]))
    got = {r["script"]: r["speakers"] for r in dialogue.distinct_speakers_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for script, names in exact.items():
        assert abs(got[script] - len(names)) <= 0.05 * len(names)


def test_approximate_roster_distincts_within_five_percent(spark, odd):
    rows = table(odd, "roster")
    got = {r["column_name"]: r["approx_distinct"] for r in roster.roster_distinct_values_approx(spark, odd).collect()}
    assert set(got) == set(ROSTER_COLUMNS)
    for c in ROSTER_COLUMNS:
        exact = len({r[c] for r in rows if r[c] is not None})
        assert abs(got[c] - exact) <= 0.05 * exact


def test_speaker_resolution_matches_brute_force(spark, sf001):
    names = {r["Name"].strip(" ") for r in table(sf001, "roster") if r["Name"] is not None} - {""}
    by_full = defaultdict(set)
    by_first = defaultdict(set)
    for n in names:
        by_full[n.lower()].add(n)
        by_first[n.split(" ")[0].lower()].add(n)
    lines = Counter((r["script"], fold(r["Character"])) for r in table(sf001, "script_lines") if r["Character"] is not None)
    context = defaultdict(set)
    for (script, key) in lines:
        if len(by_full.get(key, ())) == 1:
            full = next(iter(by_full[key]))
            context[(script, full.split(" ")[0].lower())].add(full)
    want = {}
    for (script, key), n in lines.items():
        full, ctx, first = by_full.get(key, set()), context.get((script, key), set()), by_first.get(key, set())
        if len(full) == 1:
            res = ("full_name", 1, next(iter(full)))
        elif len(full) > 1:
            res = ("ambiguous", len(full), None)
        elif len(ctx) == 1:
            res = ("script_context", 1, next(iter(ctx)))
        elif len(first) == 1:
            res = ("first_name", 1, next(iter(first)))
        elif len(first) > 1:
            res = ("ambiguous", len(first), None)
        else:
            res = ("unmatched", 0, None)
        want[(script, key)] = (n, *res)
    got = {(r["script"], r["Character"]): (r["lines"], r["resolution"], r["candidates"], r["Name"])
           for r in dialogue.speaker_name_resolution(spark, sf001).collect()}
    assert got == want


def test_house_mentions_by_speaker_house_matches_brute_force(spark, sf001):
    resolved = {(r["script"], r["Character"]): r["Name"]
                for r in dialogue.speaker_name_resolution(spark, sf001).collect() if r["Name"] is not None}
    houses = defaultdict(set)
    for r in roster.clean_entities(spark, sf001).collect():
        if r["Name"] is not None:
            houses[r["Name"]].add(r["House"])
    words = ["ashcombe", "brackenridge", "corvelle", "dunmarrow"]
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in table(sf001, "script_lines"):
        name = resolved.get((r["script"], fold(r["Character"])))
        if name is None or len(houses.get(name, ())) != 1:
            continue
        acc = want[next(iter(houses[name]))]
        acc[0] += 1
        low = (r["Sentence"] or "").lower() if r["Sentence"] is not None else None
        for i, w in enumerate(words):
            acc[i + 1] += int(low is not None and w in low)
    got = {r["speaker_house"]: [r["lines"], r["cnt_A"], r["cnt_B"], r["cnt_C"], r["cnt_D"]]
           for r in dialogue.house_mentions_by_speaker_house(spark, sf001).collect()}
    assert got == dict(want)
