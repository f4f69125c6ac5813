"""Roster correction jobs: merging later exports into the roster by Id,
auditing what they change, and upserting the signs they imply into the keyed
sign feature table.

"Newest version per Id" is computed as an aggregation (a maximum over a
struct led by ``exported_at``), so a character corrected thousands of times
is reduced inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.plans.features import SIGN_TABLE, USABLE_SIGNS_SQL, usable_sign_rows
from quillstack.plans.roster import clean_entities, clean_entities_frame, clean_entities_sql, read_roster
from quillstack.plans.signs import main_sign_sql, sign_feature_frame
from quillstack.sources import catalog
from quillstack.sources.files import ROSTER_COLUMNS, read_table

ORDER = "exported_at"


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_updates", required=["Id", ORDER])


def roster_as_versions(roster: DataFrame) -> DataFrame:
    """Roster rows as the oldest versions: ``exported_at`` is NULL."""
    return roster.select(*ROSTER_COLUMNS, F.lit(None).cast("timestamp").alias(ORDER))


def newest_updates(updates: DataFrame) -> DataFrame:
    """The update row with the greatest ``exported_at`` per Id."""
    return catalog.newest_per_key(updates.select(*ROSTER_COLUMNS, ORDER), ["Id"], ORDER)


def roster_updates_upsert(spark: SparkSession, data_dir: str, namespace: str = "roster_merge") -> DataFrame:
    """The roster with every correction merged: newest version per Id.

    The published table starts from the roster as it is now, so a replaced
    roster file takes effect."""
    catalog.create_versioned_table(
        roster_as_versions(read_roster(spark, data_dir)), namespace, "roster_current", ["Id"], "roster before corrections", ORDER
    )
    catalog.upsert_by_key(
        read_updates(spark, data_dir).select(*ROSTER_COLUMNS, ORDER), namespace, "roster_current", ["Id"], "roster corrections merged", ORDER
    )
    return spark.table(f"{namespace}.roster_current")


def roster_update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corrected Id and column: roster value, newest exported value and
    its export time, where the two differ (NULL-safe, exact)."""
    newest = newest_updates(read_updates(spark, data_dir))
    base = read_roster(spark, data_dir).distinct()
    columns = [c for c in ROSTER_COLUMNS if c != "Id"]
    joined = base.alias("o").join(newest.alias("n"), "Id")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"o.{c}").alias("old_value"), F.col(f"n.{c}").alias("new_value"))
        for c in columns
    ])).alias("d")
    diff = joined.select("Id", F.col(f"n.{ORDER}").alias(ORDER), pairs).select("Id", "d.*", ORDER)
    return diff.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "Id", "column_name", "old_value", "new_value", ORDER
    )


def updated_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Name, Astro) implied by the newest update of each Id, for Names with
    exactly one distinct sign among them (NULL counts as a value)."""
    newest = newest_updates(read_updates(spark, data_dir))
    signs = sign_feature_frame(clean_entities_frame(newest.select(*ROSTER_COLUMNS)))
    per_name = signs.where(F.col("Name").isNotNull()).groupBy("Name").agg(
        F.min(F.struct("Astro")).alias("lo"), F.max(F.struct("Astro")).alias("hi")
    )
    return per_name.where(F.col("lo").eqNullSafe(F.col("hi"))).select("Name", F.col("lo.Astro").alias("Astro"))


def sign_feature_upsert(spark: SparkSession, data_dir: str, namespace: str = "features_upserted") -> DataFrame:
    """Start from the sign feature table of the cleaned roster, then upsert
    the signs of corrected and new characters by Name; untouched Names keep
    their rows, and no stored file is rewritten."""
    catalog.create_versioned_table(
        usable_sign_rows(clean_entities(spark, data_dir)), namespace, SIGN_TABLE, ["Name"], "birth sign per Name",
    )
    catalog.upsert_by_key(updated_signs(spark, data_dir), namespace, SIGN_TABLE, ["Name"], "signs of corrected characters")
    return spark.table(f"{namespace}.{SIGN_TABLE}")


# ---------------------------------------------------------------- result SQL

_ALL = ", ".join(ROSTER_COLUMNS)

NEWEST_UPDATES_SQL = f"""
SELECT DISTINCT {_ALL}, exported_at FROM roster_updates u
WHERE exported_at = (SELECT max(exported_at) FROM roster_updates v WHERE v.Id = u.Id)
"""

MERGED_ROSTER_SQL = f"""
WITH n AS ({NEWEST_UPDATES_SQL})
SELECT * FROM n
UNION ALL
SELECT DISTINCT {_ALL}, CAST(NULL AS TIMESTAMPTZ) AS exported_at FROM roster
WHERE Id NOT IN (SELECT Id FROM roster_updates)
"""

ROSTER_UPDATE_DIFF_SQL = f"""
WITH n AS ({NEWEST_UPDATES_SQL}),
     o AS (SELECT DISTINCT {_ALL} FROM roster),
     pairs AS (
""" + "\n     UNION ALL\n".join(
    f"       SELECT o.Id, '{c}' AS column_name, o.{c} AS old_value, n.{c} AS new_value, n.exported_at "
    f"FROM o JOIN n ON o.Id = n.Id"
    for c in ROSTER_COLUMNS if c != "Id"
) + """
     )
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
"""

_NEWEST_CLEAN_SQL = clean_entities_sql("newest")

UPSERTED_SIGNS_SQL = f"""
WITH newest AS ({NEWEST_UPDATES_SQL}),
     c AS ({_NEWEST_CLEAN_SQL}),
     s AS (SELECT Name, {main_sign_sql('Birth')} AS Astro FROM c WHERE Name IS NOT NULL),
     u AS (SELECT Name, min(Astro) AS Astro FROM s GROUP BY Name
           HAVING count(DISTINCT Astro) + max(CASE WHEN Astro IS NULL THEN 1 ELSE 0 END) = 1),
     base AS ({USABLE_SIGNS_SQL})
SELECT Name, Astro FROM u
UNION ALL
SELECT Name, Astro FROM base WHERE Name NOT IN (SELECT Name FROM u)
"""

