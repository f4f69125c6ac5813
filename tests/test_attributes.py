"""Association and drift against direct calculations."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from conftest import data_root

from quillstack.plans import attributes, features, presets


def cramers_v(values, labels):
    """Bias-corrected, from the full table of expected counts."""
    rows, columns = sorted(set(values), key=repr), sorted(set(labels))
    n, r, k = len(values), len(rows), len(columns)
    if r in (1, n) or k in (1, n):
        return r, 0.0
    observed = np.zeros((r, k))
    place = {v: i for i, v in enumerate(rows)}
    for v, label in zip(values, labels, strict=True):
        observed[place[v], columns.index(label)] += 1
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
    excess = max(0, ((observed - expected) ** 2 / expected).sum() / n - (r - 1) * (k - 1) / (n - 1))
    return r, (excess / min(r - (r - 1) ** 2 / (n - 1) - 1, k - (k - 1) ** 2 / (n - 1) - 1)) ** 0.5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_house_feature_association(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = features.astro_training_table(spark, data_dir, "t_association").collect()
    found = {(r["feature_a"], r["feature_b"]): r[2:] for r in attributes.house_feature_association(spark, data_dir).collect()}
    sets = [(a,) for a in attributes.FEATURES] + list(combinations(attributes.FEATURES, 2))
    assert len(found) == 36
    for names in sets:
        count, v = cramers_v([tuple(r[c] for c in names) for r in rows], [r["House"] for r in rows])
        assert found[names if len(names) == 2 else (*names, None)] == (count, pytest.approx(v, abs=1e-9))


def test_association_of_full_none_and_single_values(spark):
    rows = spark.createDataFrame([(h, h, "x", str(i), None if i % 2 else "y") for i, h in enumerate("aabbccaabbcc")], "label string, same string, one string, own string, other string")
    found = {r[0]: r["association"] for r in attributes.association(rows, ["same", "one", "own", "other"], "label").where("feature_b IS NULL").collect()}
    assert found == {"same": pytest.approx(1), "one": 0, "own": 0, "other": 0}
    assert attributes.association(rows.limit(0), ["same"], "label").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_serving_input_drift(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    trained = [r.asDict() for r in features.astro_training_table(spark, data_dir, "t_drift").collect()]
    served = {}
    for r in spark.read.parquet(f"{data_dir}/score_requests.parquet").selectExpr("*", "date_format(sent_at, 'yyyy-MM') AS month").where("status_code = 200").collect():
        (record,) = json.loads(r["payload"])
        values = {c: None if record[c] is None else record[c].strip(" ") for c in presets.PAYLOAD_FIELDS}
        for c in presets.SCORING_MARKER_COLUMNS:
            values[c] = None if values[c] in presets.MARKERS else values[c]
        served.setdefault((dt.date.fromisoformat(r["month"] + "-01"), r["model_version"]), []).append(values)
    births = spark.createDataFrame([(v["Birth"],) for rows in served.values() for v in rows], "Birth string").distinct()
    signs = {r["Birth"]: r["Astro"] for r in attributes.dates.with_sign(births, "Birth", "Astro").collect()}
    found = {r[:3]: r[3:] for r in attributes.serving_input_drift(spark, data_dir).collect()}
    assert len(found) == 8 * len(served)
    for group, rows in served.items():
        for feature in attributes.FEATURES:
            now = Counter(signs[v["Birth"]] if feature == "Astro" else v[feature] for v in rows)
            then = Counter(t[feature] for t in trained)
            moved = sum(abs(now[v] / len(rows) - then[v] / len(trained)) for v in now | then) / 2
            unseen = sum(n for v, n in now.items() if v is not None and v not in then) / len(rows)
            assert found[*group, feature] == (len(rows), pytest.approx(moved), pytest.approx(unseen))


def test_drift_of_equal_and_disjoint_mixes(spark):
    trained = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "x")] * 7, "same string, moved string")
    served = spark.createDataFrame([("a", "y"), ("b", "z"), (None, None)], "same string, moved string").withColumn("g", attributes.F.lit(1))
    rows = {r["feature"]: r for r in attributes.drift(served, trained, ["g"], ["same", "moved"]).collect()}
    assert rows["same"]["drift"] == 0 and rows["same"]["unseen_share"] == 0
    assert rows["moved"]["drift"] == pytest.approx(1) and rows["moved"]["unseen_share"] == pytest.approx(2 / 3)
