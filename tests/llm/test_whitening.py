"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import data_root
from quillstack.llm import whitening


@pytest.mark.parametrize(("size", "spread"), [(1, 1), (3, 1), (40, 1), (90, 1), (90, 0.9)])
def test_largest_eigenpairs(size, spread, monkeypatch):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(500, size)) * spread ** np.arange(size)
    matrix = rows.T @ rows / 500
    values, vectors = whitening.largest_eigenpairs(lambda v: matrix @ v, size, 4)
    want, directions = np.linalg.eigh(matrix)
    assert np.allclose(values, want[::-1][:4], rtol=1e-13)
    assert np.allclose(np.abs((vectors * directions[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)


def test_repeated_eigenvalues():
    values, vectors = whitening.largest_eigenpairs(lambda v: np.array([3.0] * 5 + [1.0] * 60)[:, None] * v, 65, 4)
    assert np.allclose(values, 3) and np.allclose(vectors.T @ vectors, np.eye(4)) and np.allclose(vectors[5:], 0)


def table(spark, tmp_path, vectors):
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def check(found, vectors, ids):
    """``found`` holds the whitened ``vectors`` of ``ids``, fitted on distinct ones."""
    points = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    distinct = np.unique(points, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    covariance = (distinct - mean).T @ (distinct - mean) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    want = (points - mean) @ directions / np.sqrt(values)
    rows = sorted(found.collect())
    assert [(r["vec_id"], r["component"]) for r in rows] == [(i, c + 1) for i in sorted(ids) for c in range(len(values))]
    got = np.array([r["whitened"] for r in rows]).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(set(ids)) == len(ids):
        assert np.allclose(got * np.sign((got * want[order]).sum(axis=0)), want[order], atol=1e-8)
    deviations = ((n * points - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert sorted((r["vec_id"], r["deviation"]) for r in rows if r["component"] == 1) == sorted(zip(ids, deviations, strict=True))
    assert {r["n"] for r in rows} == {n} and max(r["identity_error"] for r in rows) < 1e-12
    assert np.allclose([r["explained"] for r in rows[:len(values)]], values / np.trace(covariance), rtol=1e-10)


def test_whitening_of_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    odd = [None, [], [float("nan")] * 6, [None] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0]]
    vectors = rng.normal(size=(80, 6)).astype(np.float32).tolist() + [[0.0] * 6, [-0.0] * 6]
    vectors += [vectors[3]] * 40
    found = whitening.embedding_whitening(spark, table(spark, tmp_path, odd + vectors))
    check(found, vectors, list(range(len(odd), len(odd) + len(vectors))))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_rows(spark, tmp_path, vectors):
    assert whitening.embedding_whitening(spark, table(spark, tmp_path, vectors)).count() == 0


def test_whitening_of_all_embeddings(spark):
    folder = os.path.join(data_root(), "odd")
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    found = whitening.embedding_whitening(spark, folder)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    check(found, [r["embedding"] for r in rows], [r["vec_id"] for r in rows])
