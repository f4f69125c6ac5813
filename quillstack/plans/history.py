"""The history of corrected characters: which version was valid when, and which corrections came too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.operators.ordered import with_earlier_maximum, with_neighbour
from quillstack.plans.roster import read_roster
from quillstack.plans.updates import ORDER, read_updates, roster_as_versions
from quillstack.sources.files import ROSTER_COLUMNS, read_table

VALUES = [c for c in ROSTER_COLUMNS if c != "Id"]

#: Arrivals, and microseconds of export time, that one task puts in order for a character with very many.
BLOCK_ARRIVALS = 100_000
BLOCK_MICROS = 3_600_000_000


def version_periods(versions: DataFrame) -> DataFrame:
    """``versions`` (the roster's columns and ``exported_at``, NULL for the oldest) with the period each was valid.

    A version that repeats the one before it is no change and is left out."""
    block = F.coalesce(F.floor(F.unix_micros(F.col(ORDER)) / BLOCK_MICROS), F.lit(-(2**62)))
    values = F.struct(*VALUES)
    changes = with_neighbour(versions.distinct(), ["Id"], ORDER, block, values, "before").where(
        F.col("before").isNull() | ~F.col("before.value").eqNullSafe(values)
    ).drop("before")
    periods = with_neighbour(changes, ["Id"], ORDER, block, F.col(ORDER), "next", after=True)
    return periods.select(
        *ROSTER_COLUMNS, F.col(ORDER).alias("valid_from"), F.col("next.value").alias("valid_to"), F.col("next").isNull().alias("is_current")
    )


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every character with the period in which it was valid."""
    updates = read_updates(spark, data_dir).select(*ROSTER_COLUMNS, ORDER)
    return version_periods(roster_as_versions(read_roster(spark, data_dir)).unionByName(updates))


def late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per export batch of ``arrivals`` (arrival_no, Id, exported_at): how many rows arrived, and how many of them
    after a newer export of the same character."""
    known = with_earlier_maximum(arrivals, ["Id"], "arrival_no", F.floor(F.col("arrival_no") / BLOCK_ARRIVALS), ORDER, "newest")
    late = F.coalesce(F.col("newest") > F.col(ORDER), F.lit(False))
    return known.groupBy(ORDER).agg(F.count(F.lit(1)).alias("arrivals"), F.count_if(late).alias("late_arrivals"))


def roster_update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and late arrivals per export batch of the roster's corrections."""
    return late_arrivals(read_table(spark, data_dir, "roster_arrivals", required=["arrival_no", "Id", ORDER]).select("arrival_no", "Id", ORDER))


# ---------------------------------------------------------------- result SQL

_VALUES = ", ".join(VALUES)

ROSTER_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT Id, {_VALUES}, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM roster
           UNION ALL SELECT DISTINCT Id, {_VALUES}, exported_at FROM roster_updates),
     l AS (SELECT *, row_number() OVER w AS n, lag(row({_VALUES})) OVER w AS before FROM v
           WINDOW w AS (PARTITION BY Id ORDER BY valid_from NULLS FIRST)),
     k AS (SELECT * FROM l WHERE n = 1 OR before IS DISTINCT FROM row({_VALUES}))
SELECT Id, {_VALUES}, valid_from, lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY Id ORDER BY valid_from NULLS FIRST)
"""

UPDATE_LATENESS_SQL = """
WITH a AS (SELECT exported_at, max(exported_at) OVER (
             PARTITION BY Id ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM roster_arrivals)
SELECT exported_at, count(*) AS arrivals, count(*) FILTER (WHERE newest > exported_at) AS late_arrivals
FROM a GROUP BY 1
"""
