"""Near-duplicate texts through an LSH forest of MinHash signatures.

Texts link when their sets of five-word shingles overlap enough (Jaccard
similarity). The search has three steps:

1. Texts with equal sets collapse to one; each set gets a MinHash signature.
2. Signatures are sorted in several orders, each starting at another place of
   the signature. Neighbours in an order share the longest common prefix, so
   the depth at which texts are compared adapts to how crowded a region is.
   Neighbours whose signatures agree well enough join a family.
3. Within a family, all pairs are confirmed on their full sets. Large families
   are split into blocks that meet pairwise in separate tasks.

Families are formed at a looser similarity than links, because two texts that
both link to a third are still alike. So a link is found even when its two
texts are never neighbours, as long as one chain of neighbours connects them.

Null, empty and white-space texts have an empty set and link with nothing.
Rows with one id count as one document. Rows without an id link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.llm.blocks import KEY, comparison_tasks
from quillstack.llm.common import cut_lineage, read_table, staged
from quillstack.llm.shingles import mixed, shingle_sets
from quillstack.operators import graph

HASHES = 64
ORDERS = 8
#: Following places in an order that each text is compared with.
NEIGHBOURS = 8
#: Texts of a family that are compared in one task.
BLOCK = 512

_SEEDS = np.random.default_rng(64).integers(1, 2**32, (2, HASHES), dtype=np.uint32) | np.uint32(1)
_CHUNK = 32_768


def signature(hashes: np.ndarray) -> bytes:
    """MinHash values of a non-empty set, two bytes each."""
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(hashes), _CHUNK):
        part = (hashes[at:at + _CHUNK] >> np.uint64(32)).astype(np.uint32)
        least = np.minimum(least, (part[:, None] * _SEEDS[0] + _SEEDS[1]).min(axis=0))
    return mixed(least.astype(np.uint64)).astype(">u2").tobytes()


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (len(s), f"{int(s.sum(dtype=np.uint64)):x}-{int(np.bitwise_xor.reduce(mixed(s + np.uint64(1)))):x}", signature(s))
            if len(s) else (0, None, None)
            for s in shingle_sets(batch["text"])
        ]
        yield pd.DataFrame(rows, columns=["n_shingles", "same", "signature"]).assign(id=batch["id"].to_numpy())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links a-b, the smallest node that each one reaches."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        np.minimum.at(new, root, new.copy())
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _neighbours(least_alike: float):
    """Rows (id, root) that tie together the neighbours of sorted signatures."""

    def tie(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = rows.tail(NEIGHBOURS)
            ids, order = rows["id"].to_numpy(), rows["turn"].to_numpy()
            values = np.frombuffer(b"".join(rows["label"]), np.uint16).reshape(-1, HASHES)
            found = []
            for step in range(1, min(NEIGHBOURS + 1, len(rows))):
                near = np.flatnonzero((order[step:] == order[:-step]) & (values[step:, 0] == values[:-step, 0]))
                alike = (values[near] == values[near + step]).mean(axis=1) >= least_alike
                found.append(np.stack([near[alike], near[alike] + step]))
            if found:
                a, b = np.concatenate(found, axis=1)
                root = local_roots(len(rows), a, b)
                inner = np.flatnonzero(root != np.arange(len(rows)))
                yield pd.DataFrame({"src": ids[inner], "dst": ids[root[inner]]})

    return tie


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[code] > 1
    owner, code = owner[shared], (np.cumsum(times > 1) - 1)[code[shared]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        first, stop = np.searchsorted(code, (at, at + 4096))
        holds = np.zeros((len(sets), min(4096, int(code[-1]) + 1 - at)), np.float32)
        holds[owner[first:stop], code[first:stop] - at] = 1
        total += holds @ holds.T
    np.fill_diagonal(total, list(map(len, sets)))
    return total


def _confirm(percent: int):
    """Rows (src, dst) that tie together the texts of a family linked on full sets."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        sets = np.empty(len(rows), dtype=object)
        sets[:] = list(shingle_sets(rows["text"]))
        for _, at in rows.groupby("family").indices.items():
            shared = overlaps(list(sets[at]))
            size = shared.diagonal()
            a, b = np.nonzero(np.triu(100 * shared >= percent * (size[:, None] + size - shared), 1))
            root = local_roots(len(at), a, b)
            inner = np.flatnonzero(root != np.arange(len(at)))
            ids = rows["id"].to_numpy()[at]
            out.append(pd.DataFrame({"src": ids[inner], "dst": ids[root[inner]]}))
        return pd.concat(out)

    return links


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` (the smallest id
    that links reach, its own included) and ``kept`` (whether that is its own id).

    Two texts link when 100 * intersection >= ``percent`` * union of their sets.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = staged(texts.mapInPandas(_sketch, f"n_shingles long, same string, signature binary, id {id_type}"), "signatures")

    firsts = (
        sketches.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("n_shingles", "same").agg(F.min(F.struct("id", "signature")).alias("first"))
        .select("n_shingles", "same", "first.*")
    )
    # Two texts that link to a third agree on at least 2p - 1 of their shingles; a
    # signature's estimate of that may be low by about a tenth.
    least_alike = max(0.3, 2 * percent / 100 - 1.1)
    turn = F.col("turn") * (2 * HASHES // ORDERS)
    orders = firsts.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn")).select(
        "id", "turn", F.concat(F.substring("signature", turn + 1, F.lit(2 * HASHES)), F.substring("signature", F.lit(1), turn)).alias("label"),
    )
    near = (
        orders.repartitionByRange("turn", "label").sortWithinPartitions("turn", "label")
        .mapInPandas(_neighbours(least_alike), f"src {id_type}, dst {id_type}")
    )
    near = cut_lineage(near.distinct())
    members = near.select(F.explode(F.array("src", "dst")).alias("node"))
    families = cut_lineage(graph.connected_components(members, near).select(F.col("node").alias("id"), F.xxhash64("component").alias("family")))

    links = cut_lineage(
        texts.join(comparison_tasks(families, BLOCK), "id")
        .groupBy(*KEY).applyInPandas(_confirm(percent), f"src {id_type}, dst {id_type}")
    )
    linked = graph.connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    components = firsts.select("n_shingles", "same", "id").join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "n_shingles", "same", F.coalesce("component", "id").alias("component_id")
    )
    return sketches.select("id", "n_shingles", "same").join(components, ["n_shingles", "same"], "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-copies (similarity 0.85) it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of each group of near-copies."""
    again = near_duplicates(docs, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(again, "doc_id", "left_anti")
