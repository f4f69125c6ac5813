"""Jobs that need the right version of a character: as it stood when it was scored, the newest one to score
again, and one record for characters entered several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions import dates, text
from quillstack.operators import scoring
from quillstack.operators.ordered import with_earlier_maximum
from quillstack.plans import presets as P
from quillstack.plans.history import BLOCK_MICROS
from quillstack.plans.roster import CLEAN_ENTITIES_SQL, clean_entities, clean_for_scoring_frame, read_roster
from quillstack.plans.scoring import DEFAULT_SCORER, read_score_requests
from quillstack.plans.signs import main_sign_sql
from quillstack.plans.updates import ORDER, newest_updates, roster_as_versions
from quillstack.sources.files import ROSTER_COLUMNS, read_table

RECORD = ["Gender", "Wand", "Patronus", "Species", "Blood_status", "Loyalty", "Skills", "Birth", "House"]


def holdout_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out characters and their corrections; ``exported_at`` is NULL for the former, which are older."""
    updates = read_table(spark, data_dir, "holdout_updates", required=["Id", "Name", ORDER]).select(*ROSTER_COLUMNS, ORDER)
    return roster_as_versions(read_roster(spark, data_dir, "roster_holdout")).unionByName(updates)


def as_of(calls: DataFrame, versions: DataFrame) -> DataFrame:
    """``calls`` (request_id, Name, sent_at) with the latest of ``versions`` that has the call's name and isn't
    dated after it; of equally late ones, that with the smallest Id.

    Calls and versions of a name are put in one order of time, in which a running maximum carries the
    latest version along: no call meets more than one version, as it would in a join on ranges."""
    records = versions.select(text.strip_spaces("Name").alias("Name"), ORDER, F.struct("Id", *RECORD).alias("record")).where(F.col("Name").isNotNull())
    latest = records.groupBy("Name", ORDER).agg(F.min("record").alias("record")).select(
        "Name", F.col(ORDER).alias("at"), F.struct(ORDER, "record").alias("version"), F.lit(None).cast("long").alias("request_id")
    )
    events = latest.unionByName(calls.select("Name", F.col("sent_at").alias("at"), "request_id"), allowMissingColumns=True)
    placed = events.withColumn("place", F.struct("at", F.col("version").isNull()))
    block = F.coalesce(F.floor(F.unix_micros("at") / BLOCK_MICROS), F.lit(-(2**62)))
    known = with_earlier_maximum(placed, ["Name"], "place", block, "version", "known").where(F.col("version").isNull())
    return known.select("request_id", "Name", F.col("at").alias("sent_at"), "known.record.Id", f"known.{ORDER}", *(f"known.record.{c}" for c in RECORD))


def requests_as_of_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring call with its character's record as it stood when the call was sent."""
    return as_of(read_score_requests(spark, data_dir).select("request_id", "Name", "sent_at"), holdout_versions(spark, data_dir))


def due_characters(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """The newest version of each character, cleaned for scoring, if no successful call has been sent since it was exported."""
    newest = clean_for_scoring_frame(newest_updates(versions), carry=["Id", ORDER])
    scored = requests.where(F.col("status_code") == 200).groupBy("Name").agg(F.max("sent_at").alias("last_scored_at"))
    return newest.join(scored, "Name", "left").where(F.col("last_scored_at").isNull() | (F.col("last_scored_at") < F.col(ORDER)))


def rescore_corrected(spark: SparkSession, data_dir: str, scorer: scoring.Scorer | None = None) -> DataFrame:
    """Predictions for held-out characters never scored, or corrected since. Only these reach the
    scorer, and its first error fails the job."""
    due = due_characters(holdout_versions(spark, data_dir), read_score_requests(spark, data_dir).select("Name", "sent_at", "status_code"))
    return scoring.score_all_or_fail(due, scorer or DEFAULT_SCORER, P.PAYLOAD_FIELDS, ["Id", "Name", ORDER, "last_scored_at"])


def merge_reentries(cleaned: DataFrame) -> DataFrame:
    """One record for each name with several different rows: the values that all filled ones share. ``disputed``
    lists the columns whose filled values differ; these are NULL."""
    rest = [c for c in cleaned.columns if c != "Name"]
    row = F.struct(*rest)
    merged = cleaned.where(F.col("Name").isNotNull()).groupBy("Name").agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), *(f(c).alias(f"_{n}_{c}") for c in rest for n, f in (("min", F.min), ("max", F.max)))
    ).where(~F.col("_lo").eqNullSafe(F.col("_hi")))
    same = {c: F.col(f"_min_{c}") == F.col(f"_max_{c}") for c in rest}
    disputed = F.array_compact(F.array(*(F.when(~same[c], F.lit(c)) for c in rest)))
    records = merged.select("Name", *(F.when(same[c], F.col(f"_min_{c}")).alias(c) for c in rest), disputed.alias("disputed"))
    return dates.with_sign(records, "Birth", "Astro").select(*cleaned.columns, "Astro", "disputed")


def roster_reentry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters entered more than once with different values, merged into one record each."""
    return merge_reentries(clean_entities(spark, data_dir))


# ---------------------------------------------------------------- result SQL

_RECORD = ", ".join(RECORD)
_ALL = ", ".join(ROSTER_COLUMNS)

REQUESTS_AS_OF_SQL = f"""
WITH v AS (SELECT trim(Name, ' ') AS n, Id, NULL::TIMESTAMPTZ AS exported_at, {_RECORD} FROM roster_holdout
           UNION ALL SELECT trim(Name, ' '), Id, exported_at, {_RECORD} FROM holdout_updates),
     j AS (SELECT request_id, Name, sent_at, v.*, row_number() OVER (PARTITION BY request_id ORDER BY exported_at DESC NULLS LAST, Id) AS k
           FROM score_requests LEFT JOIN v ON n = Name AND (exported_at IS NULL OR exported_at <= sent_at))
SELECT request_id, Name, sent_at, Id, exported_at, {_RECORD} FROM j WHERE k = 1
"""

_SAME = ", ".join(f"CASE WHEN min({c}) = max({c}) THEN min({c}) END AS {c}" for c in P.CLEAN_COLUMNS if c != "Name")
_DISPUTED = ", ".join(f"CASE WHEN min({c}) <> max({c}) THEN '{c}' END" for c in P.CLEAN_COLUMNS if c != "Name")

MERGED_REENTRIES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_ENTITIES_SQL}) WHERE Name IS NOT NULL),
     m AS (SELECT Name, {_SAME}, list_filter([{_DISPUTED}], lambda x: x IS NOT NULL) AS disputed FROM d GROUP BY Name HAVING count(*) > 1)
SELECT {", ".join(P.CLEAN_COLUMNS)}, {main_sign_sql('Birth')} AS Astro, disputed FROM m
"""
