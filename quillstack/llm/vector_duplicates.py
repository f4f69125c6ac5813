"""Near-duplicate vectors through cross-polytope hashing.

Vectors with one label link when their cosine is high enough. Fast Hadamard
rotations with random signs turn a vector, and the axis it then lies closest to
is its hash; two such hashes make a bucket. Besides its own bucket, a vector
probes those of the next closest axes. Pairs in a bucket are verified by their
cosine, and linked vectors form families. All pairs of a family are then compared,
so links between its members are counted even if no bucket held them both.

Equal vectors of one label are compared once. Vectors that are null, zero or
hold null or non-finite components link with nothing, nor do those without a
label or an id. Vectors of different lengths never link. Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.llm.blocks import KEY, comparison_tasks
from quillstack.llm.common import cut_lineage, read_table, staged
from quillstack.llm.near_duplicates import local_roots
from quillstack.llm.vectors import matrix, usable
from quillstack.operators import graph

TABLES = 10
PROBES = 3
BLOCK = 1024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return rows


def axes(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The two axes each row lies closest to after a random rotation, and how much
    farther the second one is. An axis is numbered twice, once for each direction."""
    width = 1 << max(0, int(rows.shape[1] - 1).bit_length())
    turned = np.zeros((len(rows), width))
    turned[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (3, width))
    for s in signs:
        turned = hadamard(turned * s) / width**0.5
    top = np.argsort(-np.abs(turned), axis=1)[:, :2] if width > 1 else np.zeros((len(rows), 2), int)
    value = np.take_along_axis(turned, top, axis=1)
    return 2 * top + (value < 0), np.abs(value[:, 0]) - np.abs(value[:, 1])


def buckets(rows: np.ndarray) -> np.ndarray:
    """``TABLES`` * ``PROBES`` bucket numbers per row, the likeliest other ones among them."""
    out = []
    for table in range(TABLES):
        (a, lost_a), (b, lost_b) = axes(rows, 2 * table), axes(rows, 2 * table + 1)
        span = 4 * max(1, rows.shape[1])
        own, other_a, other_b = a[:, 0] * span + b[:, 0], a[:, 1] * span + b[:, 0], a[:, 0] * span + b[:, 1]
        nearer = np.where(lost_a <= lost_b, other_a, other_b), np.where(lost_a <= lost_b, other_b, other_a)
        out += [(x * TABLES + table) for x in (own, *nearer)[:PROBES]]
    return np.stack(out, axis=1)


def _links(rows: pd.DataFrame, at: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the given rows that link and are new in this task."""
    vectors, own = matrix(rows["vector"].iloc[at]), rows["own"].to_numpy()[at]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    new = own[:, None] != own if rows["low"].iloc[0] < rows["high"].iloc[0] else True
    return np.nonzero(np.triu((vectors @ vectors.T >= least_cosine) & new, 1))


def _tie(least_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Rows (src, dst) that tie together the linked vectors of each bucket."""

    def tie(rows: pd.DataFrame) -> pd.DataFrame:
        ids, out = rows["id"].to_numpy(), []
        for at in rows.groupby("family").indices.values():
            root = local_roots(len(at), *_links(rows, at, least_cosine))
            inner = np.flatnonzero(root != np.arange(len(at)))
            out.append(np.stack([ids[at[inner]], ids[at[root[inner]]]], axis=1))
        return pd.DataFrame(np.concatenate(out), columns=["src", "dst"])

    return tie


def _count(least_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Rows (id, links): vectors linked with each member of a family, copies included."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies, links = rows["id"].to_numpy(), rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
        for at in rows.groupby("family").indices.values():
            a, b = _links(rows, at, least_cosine)
            np.add.at(links, at[a], copies[at[b]])
            np.add.at(links, at[b], copies[at[a]])
        return pd.DataFrame({"id": ids, "links": links})

    return count


def vector_duplicates(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Per row of ``vectors`` (id, vector, label): id, ``n_links`` (other vectors linked
    with it), ``component_id`` (smallest id that links reach) and ``kept``."""
    compared = vectors.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    groups = compared.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    @F.pandas_udf("array<long>")
    def bucket_numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = np.empty(len(batch), dtype=object)
            for at in batch.groupby(batch.map(len)).indices.values():
                for i, found in zip(at, buckets(matrix(batch.iloc[at])), strict=True):
                    out[i] = found
            yield pd.Series(out)

    distinct = staged(groups.withColumn("buckets", bucket_numbers("vector")), "vectors")
    dealt = distinct.select(
        "id", F.explode(F.array_distinct("buckets")).alias("bucket"), "label", F.size("vector").alias("size")
    ).select("id", F.xxhash64("label", "size", "bucket").alias("family"))
    shared = dealt.groupBy("family").count().where(F.col("count") > 1).select("family")
    members = cut_lineage(dealt.join(shared, "family", "left_semi"))
    plain = distinct.select("id", "vector", "copies")
    ties = cut_lineage(
        comparison_tasks(members, BLOCK).join(plain, "id").groupBy(*KEY).applyInPandas(_tie(least_cosine), "src long, dst long").distinct()
    )
    families = cut_lineage(graph.connected_components(ties.select(F.explode(F.array("src", "dst")).alias("node")), ties))
    inner = families.select(F.col("node").alias("id"), F.xxhash64("component").alias("family"))
    counted = (
        comparison_tasks(inner, BLOCK).join(plain, "id").groupBy(*KEY).applyInPandas(_count(least_cosine), "id long, links long")
        .groupBy("id").agg(F.sum("links").alias("links"))
    )
    found = (
        distinct.join(families.withColumnRenamed("node", "id"), "id", "left").join(counted, "id", "left")
        .select("label", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    usable_row = usable(F.col("vector")) & F.col("id").isNotNull()
    return (
        vectors.select("id", "label", F.when(usable_row, F.col("vector")).alias("vector"))
        .join(found, ["label", "vector"], "left")
        .select("id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-copies and the group it belongs to."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return vector_duplicates(vectors).withColumnRenamed("id", "vec_id")
