"""Records as of a call, characters due for scoring, and merged re-entries."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same, data_root, rows_of

from quillstack.operators import ordered
from quillstack.plans import features, history, presets, roster, versions


@pytest.mark.parametrize("hot", [200_000, 3])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requests_as_of_roster(spark, monkeypatch, folder, hot):
    monkeypatch.setattr(ordered, "HOT_ROWS", hot)
    data_dir = os.path.join(data_root(), folder)
    found = versions.requests_as_of_roster(spark, data_dir)
    assert_same(found, data_dir, versions.REQUESTS_AS_OF_SQL)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reentries_are_merged(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    merged = versions.roster_reentry_merge(spark, data_dir)
    assert_same(merged, data_dir, versions.MERGED_REENTRIES_SQL)
    kept = [r["Name"] for r in features.astro_training_table(spark, data_dir, "t_merge").collect()]
    names = kept + [r["Name"] for r in merged.collect()]
    every = {r["Name"] for r in roster.clean_entities(spark, data_dir).collect()} - {None}
    assert len(names) == len(set(names)) and set(names) == every


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_only_due_characters_are_scored(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    newest, last = {}, {}
    for r in versions.holdout_versions(spark, data_dir).collect():
        if r["Id"] not in newest or (r["exported_at"] and (not newest[r["Id"]]["exported_at"] or r["exported_at"] > newest[r["Id"]]["exported_at"])):
            newest[r["Id"]] = r
    for r in spark.read.parquet(f"{data_dir}/score_requests.parquet").where("status_code = 200").collect():
        last[r["Name"]] = max(r["sent_at"], last.get(r["Name"], r["sent_at"]))
    want = {}
    for who, r in newest.items():
        name = r["Name"] and r["Name"].strip(" ")
        scored = last.get(name)
        if scored is None or (r["exported_at"] and scored < r["exported_at"]):
            values = [None if r[c] is None else r[c].strip(" ") for c in versions.RECORD if c != "House"]
            marked = [c in presets.SCORING_MARKER_COLUMNS or c == "Blood_status" for c in versions.RECORD if c != "House"]
            filled = sum(v is not None and not (m and v in presets.MARKERS) for v, m in zip(values, marked, strict=True))
            want[who] = (who, name, r["exported_at"], scored, presets.HOUSES[filled % 4])
    found = versions.rescore_corrected(spark, data_dir)
    assert found.columns == ["Id", "Name", "exported_at", "last_scored_at", "prediction"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want.values(), key=repr) and want


def test_the_history_has_one_row_per_version_of_a_hot_character(spark, monkeypatch):
    monkeypatch.setattr(ordered, "HOT_ROWS", 10)
    rows = [("1", f"job {n // 2}", n * 5000) for n in range(60)]  # made up: each version arrives twice
    df = spark.createDataFrame(rows, "Id string, Job string, at int")
    full = df.selectExpr(*("NULL AS " + c if c not in df.columns else c for c in history.ROSTER_COLUMNS), "timestamp_seconds(at) AS exported_at")
    assert rows_of(history.version_periods(full).selectExpr("count(*)", "count(valid_to)", "count_if(is_current)")) == [(30, 29, 1)]
