"""Connected components of an undirected graph given as an edge table.

Every round rewires the edges towards the smallest node in reach, alternating
between each node's larger and smaller neighbours, until every component is a
star around its smallest node. Rounds grow with the logarithm of the graph's
size, not with its diameter, so long chains settle quickly. The edge table is
checkpointed each round: the plan stays one round deep, and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nodes whose neighbours are found by a broadcast: no more than this many.
HUBS = 2000


def star_edges(groups: DataFrame, items: str) -> DataFrame:
    """Edges linking every item of a group (an array column) to the group's
    smallest item: connects the same items as all pairs would, with one edge
    per item instead of one per pair."""
    return (
        groups.select(F.array_min(items).alias("src"), F.explode(items).alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _with_least(edges: DataFrame, least: DataFrame, rows: int) -> DataFrame:
    """Each edge with the ``least`` node next to its ``src``. ``least`` also has the
    number of rows by ``src``. Fewer than ``HUBS`` nodes can have more than a share of
    1 / ``HUBS`` of all ``rows``: those are broadcast, so no task gets all edges of one."""
    hub = F.col("degree") > rows / HUBS
    near = edges.join(F.broadcast(least.where(hub).drop("degree")), "src", "left")
    others = near.where(F.col("least").isNull()).drop("least").join(least.where(~hub).drop("degree"), "src")
    return near.where(F.col("least").isNotNull()).unionByName(others)


def _link_larger(edges: DataFrame, rows: int) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("src").alias("dst"), F.col("dst").alias("src")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"), F.count("*").alias("degree"))
    return (
        _with_least(both.where(F.col("dst") > F.col("src")), least, 2 * rows)
        .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
    )


def _link_smaller(edges: DataFrame, rows: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.
    Expects ``src`` greater than ``dst``, and returns the same."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"), F.count("*").alias("degree"))
    moved = _with_least(edges, least, rows).where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its
    connected part. ``nodes`` has a ``node`` column; ``edges`` has ``src`` and
    ``dst`` (direction is ignored). Isolated nodes are their own component."""
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        # Equal edge sets have equal counts and sums of hashes.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = _link_smaller(_link_larger(links, now[0]).checkpoint(), now[0]).checkpoint()
    roots = links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return nodes.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )
