"""Version periods, late arrivals, turn exchanges and importance, also with groups split over tasks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import assert_same, data_root

from quillstack.operators import importance, ordered
from quillstack.plans import history, speakers, updates

BLOCKS = [(history, "BLOCK_ARRIVALS"), (history, "BLOCK_MICROS"), (speakers, "BLOCK_LINES")]


@pytest.fixture(params=["whole", "split"])
def groups(request, monkeypatch):
    """Groups stay whole, or all with over two rows are split into small blocks."""
    if request.param == "split":
        monkeypatch.setattr(ordered, "HOT_ROWS", 2)
        for (module, name), size in zip(BLOCKS, (7, 10**12, 5), strict=True):
            monkeypatch.setattr(module, name, size)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_and_lateness(spark, groups, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(history.roster_history(spark, data_dir), data_dir, history.ROSTER_HISTORY_SQL)
    assert_same(history.roster_update_lateness(spark, data_dir), data_dir, history.UPDATE_LATENESS_SQL)


def test_current_versions_are_the_merged_roster(spark, sf001):
    columns = history.ROSTER_COLUMNS
    current = history.roster_history(spark, sf001).where("is_current").select(*columns)
    merged = updates.roster_updates_upsert(spark, sf001).select(*columns)
    assert current.count() == merged.count() and current.exceptAll(merged).count() == 0


def test_a_hot_character_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "HOT_ROWS", 1000)
    monkeypatch.setattr(history, "BLOCK_ARRIVALS", 500)
    rows = [(n, "hot" if n % 3 == 0 else f"c{n}", (n * 7919) % 9000) for n in range(9000)]
    df = spark.createDataFrame(rows, "arrival_no long, Id string, at int").selectExpr("arrival_no", "Id", "timestamp_seconds(at) AS exported_at")
    windows = ordered._in_blocks(df, ["Id"], history.F.floor(history.F.col("arrival_no") / 500))
    assert windows.groupBy("Id", "_block").count().agg({"count": "max"}).first()[0] <= 500
    late, newest = 0, -1
    for _, who, at in rows:
        if who == "hot":
            late += newest > at
            newest = max(newest, at)
    assert history.late_arrivals(df).agg({"late_arrivals": "sum"}).first()[0] == late


def solved(turns):
    """Partners, exchanges and importance by a direct solution."""
    names = sorted({n for pair in turns for n in pair})
    w = np.zeros((len(names), len(names)))
    for a, b in turns:
        w[names.index(a), names.index(b)] += 1
        w[names.index(b), names.index(a)] += 1
    r = np.linalg.solve(np.eye(len(names)) - 0.85 * w / w.sum(axis=0), np.full(len(names), 0.15 / len(names)))
    return {n: ((w[i] > 0).sum(), w[i].sum(), r[i]) for i, n in enumerate(names)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_speaker_importance(spark, groups, monkeypatch, folder):
    monkeypatch.setattr(importance, "PARTNERS", 20)
    data_dir = os.path.join(data_root(), folder)
    lines = {
        (r["script"], r["line_no"]): r["Character"].strip(" ").lower()
        for r in spark.read.parquet(f"{data_dir}/script_lines.parquet").collect() if r["Character"] is not None
    }
    order = sorted(lines)
    turns = [(lines[a], lines[b]) for a, b in zip(order, order[1:], strict=False) if a[0] == b[0] and lines[a] != lines[b]]
    want = solved(turns)
    found = {r["Character"]: r for r in speakers.speaker_importance(spark, data_dir).collect()}
    assert set(found) == set(want)
    for name, (partners, exchanges, share) in want.items():
        assert (found[name]["partners"], found[name]["exchanges"]) == (partners, exchanges)
        assert found[name]["importance"] == pytest.approx(share, rel=1e-4)
    assert sum(r["importance"] for r in found.values()) == pytest.approx(1)


def test_nobody_talks(spark):
    lines = spark.createDataFrame([("s", 1, "A", "x"), ("s", 2, " a", "x"), ("s", 3, None, "x"), ("t", 1, "B", "x")], "script string, line_no long, Character string, Sentence string")
    assert importance.importance(speakers.exchanges(lines)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_signature_words(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(speakers.speaker_signature_words(spark, data_dir), data_dir, speakers.SIGNATURE_WORDS_SQL)


def test_signature_words_are_limited_before_they_gather(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = speakers.speaker_signature_words(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("WindowGroupLimit") == 2
