"""Counting operators: group counts, keyword-mention counters, merging of
partial counts, and top-k.

Every aggregation here is algebraic (counts and sums), so Spark combines rows
inside each task before the shuffle: a hot key (one speaker saying a tenth of
all lines) arrives at its reducer as one partial row per task, not as its raw
lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstack.functions import text


def count_by_keys(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keyword_counts(
    df: DataFrame,
    keys: Sequence[str | Column],
    text_column: str,
    keywords: Mapping[str, str],
) -> DataFrame:
    """Per key, the number of rows whose lower-cased text contains each keyword.

    A row adds at most 1 to each counter, may add to several, and a NULL text
    adds nothing. Keys with no mention at all are kept (with zeros).
    """
    flags = text.mention_flags(text_column, keywords)
    return df.groupBy(*keys).agg(*[F.sum(flag).cast("long").alias(alias) for alias, flag in flags.items()])


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables of the same columns, keeping duplicates (UNION ALL)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def merge_counts(df: DataFrame, keys: Sequence[str], counters: Sequence[str]) -> DataFrame:
    """Sum partial counters per key: the final step of a two-level count."""
    return df.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counters])


def filter_any_positive(df: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Keep rows where at least one counter is above zero."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c) > 0 for c in counters]))


def top_n(df: DataFrame, key: str, measure: str, n: int, rank_name: str = "rank") -> DataFrame:
    """The ``n`` rows with the largest ``measure`` (ties by ``key`` ascending),
    numbered from 1.

    The limit is applied before numbering, so Spark keeps only ``n`` rows per
    task (a bounded top-k) and the numbering window sees ``n`` rows.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
