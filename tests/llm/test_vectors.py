"""Vector search and vector duplicates against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from quillstack.llm import nearest, vector_duplicates

SCHEMA = "id long, vector array<float>, label int, cell int"
ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]


def usable_rows(vectors):
    return [i for i, v in enumerate(vectors) if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]


@pytest.mark.parametrize("block", [16_384, 50])
def test_nearest_neighbours(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK", block)
    rng = np.random.default_rng(2)
    vectors = ODD + rng.normal(size=(400, 8)).astype(np.float32).tolist()
    vectors += [vectors[100]] * 60
    df = spark.createDataFrame([(i, v, 0, 1) for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for r in nearest.nearest(df, df.where("id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    good = usable_rows(vectors)
    assert set(found) == {i for i in good if i % 10 == 0}
    hits = 0
    for q, got in found.items():
        want = sorted((float(np.sqrt(((np.array(vectors[i], float) - np.array(vectors[q], float)) ** 2).sum())), i) for i in good if i != q)[:5]
        hits += len({i for _, i in got} & {i for _, i in want})
        assert got == sorted(got) and len(got) == 5
    assert hits >= 0.9 * 5 * len(found)
    assert [i for _, i in found[100]] == [407, 408, 409, 410, 411]


def test_nearest_neighbours_of_nothing(spark):
    df = spark.createDataFrame([(i, v, 0, 1) for i, v in enumerate(ODD[:6])], SCHEMA)
    assert nearest.nearest(df, df).count() == 0


@pytest.mark.parametrize("block", [1024, 16])
def test_vector_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = ODD + [v for c in centres for v in (c + rng.normal(size=(12, 8)) * rng.choice([0.05, 0.3])).astype(np.float32).tolist()]
    vectors += [vectors[50]] * 30
    labels = [None if i % 17 == 0 else i % 2 for i in range(len(vectors))]
    df = spark.createDataFrame([(i, v, lab, 1) for i, (v, lab) in enumerate(zip(vectors, labels, strict=True))], SCHEMA)
    good = [i for i in usable_rows(vectors) if labels[i] is not None]
    unit = {i: np.array(vectors[i], float) / np.linalg.norm(vectors[i]) for i in good}
    links = {i: [j for j in good if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93] for i in range(len(vectors)) if i in unit}
    root = list(range(len(vectors)))
    for _ in vectors:
        for i, near in links.items():
            root[i] = min([root[i], *(root[j] for j in near)])
    rows = vector_duplicates.vector_duplicates(df).orderBy("id").collect()
    assert [r["n_links"] for r in rows] == [len(links.get(i, [])) for i in range(len(vectors))]
    assert [r["component_id"] for r in rows] == root
    assert vector_duplicates.vector_duplicates(df.limit(0)).count() == 0
