"""Keyed feature operators: splitting rows into usable keys and key conflicts,
attaching features by key, and assembling training sets.

A feature lookup is a left join against a table whose key is unique, so it
keeps the base row count. No side is forced to broadcast: feature tables grow
with the data, and Spark (with adaptive execution) broadcasts a side only
when its measured size is under the configured threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.sources import catalog


class FeatureClashError(ValueError):
    """A looked-up feature has the name of a base column."""


class MissingLabelError(ValueError):
    """The label column is not a column of the training rows."""


def split_key_conflicts(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether ``key`` identifies them.

    Returns ``(usable, conflicts)``: ``usable`` holds one row per non-NULL key
    whose rows are all equal (repeats collapse); ``conflicts`` holds one row
    per key that is NULL or has two or more different rows, with ``rows``, its
    row count.

    One aggregation decides both: the smallest and largest whole row per key
    are equal exactly when every row of the key is the same. Both are
    combined map-side, so a key holding a large share of the rows is reduced
    within each task before the shuffle.
    """
    columns = df.columns
    packed = F.struct(*[F.col(c) for c in columns])
    per_key = df.groupBy(key).agg(
        F.min(packed).alias("_lo"), F.max(packed).alias("_hi"), F.count(F.lit(1)).alias("rows")
    )
    single = F.col(key).isNotNull() & F.col("_lo").eqNullSafe(F.col("_hi"))
    usable = per_key.where(single).select(*[F.col(f"_lo.{c}").alias(c) for c in columns])
    conflicts = per_key.where(~single).select(key, "rows")
    return usable, conflicts


def key_conflict_report(df: DataFrame, key: str) -> DataFrame:
    """Per key that is NULL or has several different rows: ``versions`` (the
    number of different rows) and ``rows`` (all rows, repeats included).

    Two aggregations, each combined map-side: rows collapse to versions, then
    versions to keys.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("long").alias("rows")
    )
    return per_key.where(F.col(key).isNull() | (F.col("versions") > 1))


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (NULL matches NULL)."""
    other = keys.select(F.col(key).alias("_k"))
    return df.join(other, df[key].eqNullSafe(other["_k"]), "left_semi")


@dataclass(frozen=True)
class FeatureLookup:
    """Features ``feature_names`` of table ``table_name``, matched on ``lookup_key``."""

    table_name: str
    feature_names: Sequence[str]
    lookup_key: Sequence[str]


def feature_lookup(base: DataFrame, features: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Attach ``names`` from ``features`` to every base row by exact key match;
    a miss gives NULL and the base row count is kept (feature keys are unique)."""
    clash = [n for n in names if n in base.columns]
    if clash:
        raise FeatureClashError(f"feature names clash with base columns: {clash}")
    return base.join(features.select(*keys, *names), list(keys), "left").select(*base.columns, *names)


@dataclass
class TrainingSet:
    """Training rows with the name of their label and of their looked-up features."""

    df: DataFrame
    label: str
    feature_names: list[str] = field(default_factory=list)

    def load_df(self) -> DataFrame:
        return self.df


def create_training_set(
    spark: SparkSession,
    base: DataFrame,
    lookups: Sequence[FeatureLookup],
    label: str,
) -> TrainingSet:
    """Apply each lookup to ``base`` in turn and name the label column.

    The label must be a base column (it may also be a lookup key); every
    looked-up feature must have a new name. A table that doesn't declare the lookup key
    as its own is checked for repeated keys, which would multiply rows.
    """
    if label not in base.columns:
        raise MissingLabelError(f"label {label!r} is not a base column")
    df = base
    names: list[str] = []
    for lk in lookups:
        features = spark.table(lk.table_name)
        if not catalog.has_declared_key(spark, lk.table_name, lk.lookup_key):
            catalog.check_unique_key(features, lk.lookup_key, allow_null=True)
        df = feature_lookup(df, features, lk.lookup_key, lk.feature_names)
        names.extend(lk.feature_names)
    return TrainingSet(df=df, label=label, feature_names=names)
