"""Importance of the nodes of an undirected, weighted graph.

A walker follows a link with a chance in proportion to its weight, or (one time in
seven) jumps to any node; a node's importance is the share of time spent there.
Links work both ways, so the walk's matrix has real eigenvalues, and Chebyshev's
iteration reaches the solution in about a third of the rounds that plain repetition needs.

Rounds stop by a proven bound. Importance per link weight is averaged over neighbours in each round,
so what a round still changes, divided by the chance to jump, bounds the error that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstack.sources import catalog

FOLLOW = 0.85

#: Rounds computed between two checkpoints, and partners of a node joined in one task.
ROUNDS = 2
PARTNERS = 100_000


def importance(links: DataFrame, error: float = 1e-4) -> DataFrame:
    """(node, partners, weight, importance) from ``links`` (node, partner, weight), which hold each link
    once in either direction. ``weight`` is the sum over a node's links. No importance is off by more
    than the share ``error``; together they are 1."""
    catalog.checkpoint_root(links.sparkSession)
    nodes = links.groupBy("node").agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("weight"))
    nodes = nodes.withColumn("parts", F.ceil(F.col("partners") / PARTNERS)).checkpoint()
    count, total = nodes.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if not count:
        return nodes.select("node", "partners", "weight", F.lit(0.0).alias("importance"))
    # The links of a node with very many partners are dealt to several tasks, each with a copy of its row.
    # Each node also meets itself, so that one join per round gives it its partners' values and its own.
    ends = links.join(nodes.select(F.col("node").alias("partner"), "parts"), "partner").select("partner", "parts", "node", F.col("weight").alias("link"))
    ends = ends.unionByName(nodes.select(F.col("node").alias("partner"), "parts", "node", F.lit(0).cast("long").alias("link")))
    dealt = ends.select("partner", F.pmod(F.hash("node"), F.col("parts")).alias("part"), "node", "link").repartition("partner", "part").persist()

    # ``now`` and ``before`` are importance per weight after the last two rounds.
    kept = ["partners", "weight", "parts"]
    state = nodes.select("node", *kept, F.lit(1 / total).alias("now"), F.lit(0.0).alias("before"), F.lit(0.0).alias("change"))
    itself = F.col("node") == F.col("partner")
    step, first = 1.0, True
    while True:
        for _ in range(ROUNDS):
            copies = state.drop("change").withColumnRenamed("node", "partner").withColumn(
                "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
            )
            met = dealt.join(copies, ["partner", "part"]).groupBy("node").agg(
                F.sum(F.col("link") * F.col("now")).alias("met"), *(F.max(F.when(itself, F.col(c))).alias(c) for c in [*kept, "now", "before"])
            )
            mean = ((1 - FOLLOW) / count + FOLLOW * F.col("met")) / F.col("weight")
            state = met.select(
                "node", *kept, (step * (mean - F.col("before")) + F.col("before")).alias("now"),
                F.col("now").alias("before"), F.abs(mean - F.col("now")).alias("change"),
            )
            step, first = (1 / (1 - FOLLOW**2 / 2) if first else 1 / (1 - FOLLOW**2 * step / 4)), False
        state = state.checkpoint()
        change, least = state.agg(F.max("change"), F.min("before")).first()
        if change / (1 - FOLLOW) <= error * least:
            dealt.unpersist()
            return state.select("node", "partners", "weight", (F.col("before") * F.col("weight")).alias("importance"))
