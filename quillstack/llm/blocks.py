"""Comparing all members of each group in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["large", "part", "low", "high"]


def comparison_tasks(members: DataFrame, block: int) -> DataFrame:
    """The tasks that each row of ``members`` (id, family, ...) takes part in.

    Grouping the result by ``KEY`` gives one task each. Small families share a task.
    A family of more than ``block`` members is split into blocks, and every two
    blocks meet in one task, so a member is copied once for each block. ``own`` is
    its block: in a task with ``low`` < ``high`` only pairs of different blocks
    are new. ``family`` must be a long.
    """
    sizes = members.groupBy("family").agg(F.count("*").alias("size"))
    tasks = max(1, members.count() // block)
    blocks = F.ceil(F.col("size") / block).cast("int")
    return (
        members.join(sizes, "family").withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("large", F.col("blocks") > 1)
        .withColumn("part", F.when(F.col("large"), F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(tasks))))
        .select(*members.columns, "own", "large", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
