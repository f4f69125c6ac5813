"""Feature-table jobs: publishing cleaned tables, keyed sign and character
feature tables, lookups, training sets and the raw-roster-to-training-table
pipeline.

Published tables live under the session's warehouse. Every job replaces what
it publishes as a whole (or, for upserts, the key buckets it touches) and
returns the published table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.operators import features as feat
from quillstack.plans import presets as P
from quillstack.plans.roster import (
    LIGHT_CLEAN_SQL,
    CLEAN_ENTITIES_SQL,
    CLEAN_HOLDOUT_ENTITIES_SQL,
    clean_entities,
    clean_entities_frame,
    light_clean_frame,
    read_roster,
)
from quillstack.plans.signs import main_sign_sql, sign_feature_frame
from quillstack.sources import catalog
from quillstack.sources.files import read_delivered_roster

KEY = "Name"
SIGN_TABLE = "sign_features"
CHARACTER_TABLE = "character_features"


def usable_characters(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per usable Name, per-Name conflict counts) of cleaned rows."""
    return feat.split_key_conflicts(cleaned, KEY)


def astro_training_table(spark: SparkSession, data_dir: str, namespace: str = "astro", buckets: int | None = None) -> DataFrame:
    """The training table of the roster in ``data_dir``."""
    return training_table(spark, clean_entities(spark, data_dir), namespace, buckets)


def training_table_from_delivery(spark: SparkSession, path: str, namespace: str = "astro_delivered") -> DataFrame:
    """The training table of a roster delivered as ``;``-delimited text files at ``path``,
    with the header names of the delivery."""
    return training_table(spark, clean_entities_frame(read_delivered_roster(spark, path, P.ENTITY_COLUMNS)), namespace)


def training_table(spark: SparkSession, cleaned: DataFrame, namespace: str, buckets: int | None = None) -> DataFrame:
    """Cleaned roster rows to a published training table keyed by Name.

    Steps: split Names into usable ones and conflicts (NULL or several
    different rows) in one aggregation, checkpointed so later steps do not
    recompute it; write the rejected rows; create the character and sign
    feature tables (declared key Name, bucketed and sorted by Name so the
    lookup between them needs no shuffle); assemble the training set with
    label Name; publish it, replacing any earlier version. Every table gets a
    write note.
    """
    catalog.checkpoint_root(spark)
    buckets = buckets or catalog.default_buckets(spark)
    per_name = cleaned.groupBy(KEY).agg(
        F.min(F.struct(*[F.col(c) for c in P.CLEAN_COLUMNS])).alias("_lo"),
        F.max(F.struct(*[F.col(c) for c in P.CLEAN_COLUMNS])).alias("_hi"),
    ).checkpoint()
    single = F.col(KEY).isNotNull() & F.col("_lo").eqNullSafe(F.col("_hi"))
    characters = per_name.where(single).select(*[F.col(f"_lo.{c}").alias(c) for c in P.CLEAN_COLUMNS])
    conflicting = per_name.where(~single).select(KEY)

    catalog.ensure_namespace(spark, namespace)
    catalog.publish(
        feat.rows_of_keys(cleaned, conflicting, KEY), namespace, "training_rejects",
        "cleaned roster rows whose Name is NULL or has conflicting rows",
    )
    # Both feature tables hold one row per non-NULL Name of the grouping above.
    char_name = catalog.create_keyed_table(
        characters, namespace, CHARACTER_TABLE, [KEY], "cleaned characters keyed by Name",
        buckets=buckets, keys_proven=True,
    )
    sign_rows = sign_feature_frame(spark.table(char_name))
    sign_name = catalog.create_keyed_table(
        sign_rows, namespace, SIGN_TABLE, [KEY], "birth sign per Name", buckets=buckets, keys_proven=True,
    )
    training = feat.create_training_set(
        spark, spark.table(char_name),
        [feat.FeatureLookup(sign_name, ["Astro"], [KEY])],
        label=KEY,
    )
    published = catalog.publish(
        training.load_df(), namespace, "training_set", "characters with birth sign; label Name",
        properties={"quillstack.label": training.label, "quillstack.features": ",".join(training.feature_names)},
    )
    return spark.table(published)


def table_publish(spark: SparkSession, data_dir: str, namespace: str = "published") -> DataFrame:
    """Publish the cleaned roster as a table and read it back."""
    name = catalog.publish(clean_entities(spark, data_dir), namespace, "clean_roster", "main roster cleaning")
    return spark.table(name)


def roster_clean_publish(spark: SparkSession, data_dir: str, namespace: str = "published") -> DataFrame:
    """Publish the lightly cleaned, nameless roster with tidied dates."""
    name = catalog.publish(
        light_clean_frame(read_roster(spark, data_dir)), namespace, "light_roster",
        "light cleaning without names; patronus markers as 'null'; birth dates tidied",
    )
    return spark.table(name)


def usable_sign_rows(cleaned: DataFrame) -> DataFrame:
    """(Name, Astro) for every usable Name of cleaned rows."""
    usable, _ = usable_characters(cleaned)
    return sign_feature_frame(usable)


def feature_table_create(spark: SparkSession, data_dir: str, namespace: str = "features") -> DataFrame:
    """Create the sign feature table with declared key Name; read it back."""
    rows = usable_sign_rows(clean_entities(spark, data_dir))
    name = catalog.create_keyed_table(rows, namespace, SIGN_TABLE, [KEY], "birth sign per Name")
    return spark.table(name)


def feature_table_overwrite(spark: SparkSession, data_dir: str, namespace: str = "features_replaced") -> DataFrame:
    """Create the sign feature table, then replace all its rows with the
    held-out characters' signs, keeping the declared key; read it back."""
    feature_table_create(spark, data_dir, namespace)
    held_out = clean_entities_frame(read_roster(spark, data_dir, "roster_holdout"))
    name = catalog.overwrite_keyed_table(
        usable_sign_rows(held_out), namespace, SIGN_TABLE, "birth sign per held-out Name"
    )
    return spark.table(name)


def feature_lookup(spark: SparkSession, data_dir: str, namespace: str = "features_lookup") -> DataFrame:
    """Every cleaned roster row with Astro looked up by exact Name."""
    table = feature_table_create(spark, data_dir, namespace)
    return feat.feature_lookup(clean_entities(spark, data_dir), table, [KEY], ["Astro"])


def training_set(spark: SparkSession, data_dir: str, namespace: str = "features_training") -> DataFrame:
    """Distinct cleaned rows, Astro looked up by Name, label House."""
    feature_table_create(spark, data_dir, namespace)
    base = clean_entities(spark, data_dir).distinct()
    ts = feat.create_training_set(
        spark, base, [feat.FeatureLookup(f"{namespace}.{SIGN_TABLE}", ["Astro"], [KEY])], label="House"
    )
    return ts.load_df()


def roster_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned Names that cannot be a unique key, with versions and rows."""
    return feat.key_conflict_report(clean_entities(spark, data_dir), KEY)


# ---------------------------------------------------------------- result SQL

_CLEAN_COLS = ", ".join(P.CLEAN_COLUMNS)

def _usable_characters_sql(clean_sql: str) -> str:
    return f"""
WITH c AS ({clean_sql})
SELECT DISTINCT {_CLEAN_COLS} FROM c WHERE Name IN (
  SELECT Name FROM (SELECT DISTINCT {_CLEAN_COLS} FROM c) GROUP BY Name
  HAVING Name IS NOT NULL AND count(*) = 1)
"""


USABLE_CHARACTERS_SQL = _usable_characters_sql(CLEAN_ENTITIES_SQL)

TRAINING_TABLE_SQL = f"""
WITH u AS ({USABLE_CHARACTERS_SQL})
SELECT {_CLEAN_COLS}, {main_sign_sql('Birth')} AS Astro FROM u
"""

USABLE_SIGNS_SQL = f"""
WITH u AS ({USABLE_CHARACTERS_SQL})
SELECT Name, {main_sign_sql('Birth')} AS Astro FROM u
"""

HOLDOUT_USABLE_SIGNS_SQL = f"""
WITH u AS ({_usable_characters_sql(CLEAN_HOLDOUT_ENTITIES_SQL)})
SELECT Name, {main_sign_sql('Birth')} AS Astro FROM u
"""

PUBLISHED_CLEAN_ROSTER_SQL = CLEAN_ENTITIES_SQL

FEATURE_LOOKUP_SQL = f"""
WITH c AS ({CLEAN_ENTITIES_SQL}), s AS ({USABLE_SIGNS_SQL})
SELECT c.*, s.Astro FROM c LEFT JOIN s ON c.Name = s.Name
"""

TRAINING_SET_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({CLEAN_ENTITIES_SQL})), s AS ({USABLE_SIGNS_SQL})
SELECT c.*, s.Astro FROM c LEFT JOIN s ON c.Name = s.Name
"""

KEY_CONFLICTS_SQL = f"""
WITH c AS ({CLEAN_ENTITIES_SQL}),
     v AS (SELECT {_CLEAN_COLS}, count(*) AS n FROM c GROUP BY ALL)
SELECT Name, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows FROM v
GROUP BY Name HAVING Name IS NULL OR count(*) > 1
"""


LIGHT_ROSTER_SQL = LIGHT_CLEAN_SQL
