"""Nearest neighbours by Euclidean distance through an inverted multi-index.

Each half of a vector has a codebook of its own. A pair of centroids is a cell
of the index, so few centroids make many cells. For a query, a heap visits cells
by the sum of both halves' distances until they hold a set share of all
entries; the entries of these cells are ranked by exact distance.

Codebooks are fitted on at most ``SAMPLE_NUMBERS`` numbers of vectors chosen by
hash; every vector is indexed. ``visited`` trades work for recall. Vectors
without any structure, such as independent random ones, need about half of the
entries for a recall over 0.9; clustered ones need far fewer.

Vectors that are null, zero or hold null or non-finite components take no part,
nor do those of another length than most.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstack.llm.common import read_table, staged
from quillstack.llm.vectors import common_length, matrix, usable

SAMPLE_NUMBERS = 2_000_000
MOST_CENTROIDS = 256
#: Entries, and queries, that meet in one task.
BLOCK = 16_384


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids."""
    return np.maximum(0, (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1))


def codebook(rows: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """k-means centroids."""
    centroids = rows[np.random.default_rng(1).choice(len(rows), size, replace=False)].copy()
    for _ in range(rounds):
        nearest = distances(rows, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        number = np.bincount(nearest, minlength=size)
        centroids[number > 0] = sums[number > 0] / number[number > 0, None]
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return distances(rows[:, :cut], self.first), distances(rows[:, cut:], self.second)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.halves(rows)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def traverse(self, a: np.ndarray, b: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
        """Cells by summed distance to one query, until they hold ``wanted`` entries.

        The heap holds the frontier: a pair follows once its neighbours with a
        nearer first and a nearer second half have both been visited."""
        rows, columns = a.argsort(), b.argsort()
        a, b, width = a[rows].tolist(), b[columns].tolist(), len(b)
        reached = [0] * (len(a) + 1)  # visited pairs in each row
        heap, found, held = [(a[0] + b[0], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(rows[i]) * width + int(columns[j])
            if counts[cell]:
                found.append(cell)
                held += counts[cell]
            reached[i] = j + 1
            if j + 1 < width and (i == 0 or reached[i - 1] > j + 1):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if i + 1 < len(a) and reached[i + 1] == j:
                heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
        return found


def fit_index(entries: DataFrame, number: int, length: int) -> MultiIndex:
    share = min(1.0, SAMPLE_NUMBERS / max(1, number * length))
    picked = entries.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    rows = matrix(picked.select("vector").limit(SAMPLE_NUMBERS // length + 1).toPandas()["vector"])
    size = max(1, min(MOST_CENTROIDS, int(number**0.5 / 2), len(rows)))
    cut = (length + 1) // 2
    return MultiIndex(codebook(rows[:, :cut], size), codebook(rows[:, cut:], size))


def best(query: np.ndarray, own: int, entries: np.ndarray, ids: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest entries other than ``own``, ties by id. ``rough`` has squared
    distances with rounding errors; those near the k-th are computed anew."""
    rough = np.where(ids == own, np.inf, rough)
    bound = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
    near = np.flatnonzero((rough <= bound + 1e-9 * (1 + abs(bound) + query @ query)) & (ids != own))
    exact = np.sqrt(((entries[near] - query) ** 2).sum(1))
    order = np.lexsort((ids[near], exact))[:k]
    return ids[near][order], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, visited: float = 0.75) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, both (id, vector).

    Returns query_id, rank (from 1), vec_id and score, the distance. A query's own
    id is no candidate. Entries are dealt out to tasks by cell, and a query goes
    only to the tasks that hold cells it visits."""
    spark = vectors.sparkSession
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    entries = vectors.where(usable(F.col("vector")) & F.col("id").isNotNull())
    length = common_length(entries)
    if not length:
        return none
    entries = entries.where(F.size("vector") == length)
    number = entries.count()
    index = fit_index(entries, number, length)

    @F.pandas_udf("int")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(index.cells(matrix(batch)))

    indexed = staged(entries.select("id", "vector", cell_of("vector").alias("cell")), "index")
    counts = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in indexed.groupBy("cell").count().collect():  # at most MOST_CENTROIDS squared
        counts[row["cell"]] = row["count"]
    # Cells fill blocks in order; a cell larger than a block has several.
    first_block = (np.cumsum(counts) - counts) // BLOCK
    last_block = np.maximum(first_block, (np.cumsum(counts) - 1) // BLOCK)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows = batch.iloc[at:at + 64]
                out = []
                for row, a, b in zip(rows.itertuples(), *index.halves(matrix(rows["vector"])), strict=True):
                    cells = np.sort(index.traverse(a, b, counts, int(np.ceil(visited * number)) + k))
                    for block in np.unique(np.concatenate((first_block[cells], last_block[cells]))):
                        inside = cells[(first_block[cells] <= block) & (last_block[cells] >= block)]
                        out.append((row.id, row.vector, row.part, block, inside))
                    for cell in cells[last_block[cells] > first_block[cells] + 1]:
                        out += [(row.id, row.vector, row.part, block, [cell]) for block in range(first_block[cell] + 1, last_block[cell])]
                yield pd.DataFrame(out, columns=["id", "vector", "part", "block", "cells"])

    @F.pandas_udf("int")
    def block_of(cell: pd.Series, spread: pd.Series) -> pd.Series:
        low, high = first_block[cell], last_block[cell]
        return pd.Series(low + spread.to_numpy() % (high - low + 1))

    asked = queries.where(usable(F.col("vector")) & (F.size("vector") == length) & F.col("id").isNotNull())
    groups = max(1, -(-asked.count() // BLOCK))
    probes = asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")).mapInPandas(
        visits, "id long, vector array<double>, part long, block int, cells array<int>"
    )
    stored = indexed.select(
        "id", "vector", "cell", block_of("cell", F.pmod(F.xxhash64("id"), F.lit(2**31 - 1))).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"),
    )

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(held):
            rows, ids, cell = matrix(held["vector"]), held["id"].to_numpy(), held["cell"].to_numpy()
            norms = (rows**2).sum(1)
            for row in asking.itertuples():
                wanted = np.zeros(len(counts), bool)
                wanted[row.cells] = True
                near, query = np.flatnonzero(wanted[cell]), np.asarray(row.vector, np.float64)
                part = rows[near]
                found, score = best(query, row.id, part, ids[near], norms[near] - 2 * part @ query + query @ query, k)
                out.append(pd.DataFrame({"query_id": row.id, "vec_id": found, "score": score}))
        return pd.concat(out)

    found = probes.groupBy("part", "block").cogroup(stored.groupBy("part", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 100 == 0))
