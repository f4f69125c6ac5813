"""Looking back and ahead in ordered groups of any size.

A window function sorts each group within one task. Groups with very many rows are
therefore split into blocks along their order: each block gets a window of its own, and what lies
before or after it comes from a second window over one row per block. Other groups stay
whole. Keys must not be NULL, and ``block`` must never fall where the order rises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstack.sources import catalog

#: Rows from which a group is split.
HOT_ROWS = 200_000


def _in_blocks(df: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """``df`` with ``_block``, which is NULL in groups that stay whole. The few split groups are
    written first, so that Spark knows the size of their table when it joins it."""
    path = catalog.new_folder(df.sparkSession, "large-groups")
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > HOT_ROWS)
    large.write.parquet(path)
    large = df.sparkSession.read.schema(large.schema).parquet(path)
    return df.join(large, list(keys), "left").withColumn("_block", F.when(F.col("_rows").isNotNull(), block)).drop("_rows")


def _from_other_blocks(rows: DataFrame, keys: Sequence[str], edges: DataFrame) -> DataFrame:
    """``rows`` with ``_outer`` of their block; blocks are matched only in split groups."""
    return rows.join(edges.where(F.col("_outer").isNotNull()), [*keys, "_block"], "left")


def with_neighbour(df: DataFrame, keys: Sequence[str], order: str, block: Column, value: Column, name: str, after: bool = False) -> DataFrame:
    """Add column ``name``: a struct whose field ``value`` is that of the row just before (or ``after``)
    in the group, NULL where there is none. A NULL ``order`` comes first."""
    def towards(column: str) -> Column:
        return F.col(column).desc_nulls_last() if after else F.col(column).asc_nulls_first()

    rows = _in_blocks(df.withColumn("_value", F.struct(value.alias("value"))), keys, block)
    inner = F.lag("_value").over(Window.partitionBy(*keys, "_block").orderBy(towards(order)))
    last = (F.min if after else F.max)(F.struct(order, "_value"))
    edges = rows.where(F.col("_block").isNotNull()).groupBy(*keys, "_block").agg(last.alias("_last")).select(
        *keys, "_block", F.lag("_last._value").over(Window.partitionBy(*keys).orderBy(towards("_block"))).alias("_outer")
    )
    found = _from_other_blocks(rows.withColumn("_inner", inner), keys, edges)
    return found.select(*df.columns, F.coalesce("_inner", "_outer").alias(name))


def with_earlier_maximum(df: DataFrame, keys: Sequence[str], order: str, block: Column, value: str, name: str) -> DataFrame:
    """Add column ``name``: the greatest ``value`` of all rows before this one in the group, NULL for the first."""
    def before(*by: str) -> Window:
        return Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)

    rows = _in_blocks(df, keys, block)
    edges = rows.where(F.col("_block").isNotNull()).groupBy(*keys, "_block").agg(F.max(value).alias("_greatest")).select(
        *keys, "_block", F.max("_greatest").over(before(*keys, "_block")).alias("_outer")
    )
    found = _from_other_blocks(rows.withColumn("_inner", F.max(value).over(before(*keys, "_block", order))), keys, edges)
    return found.select(*df.columns, F.greatest("_inner", "_outer").alias(name))
