"""Roster jobs: reading the delivered roster, the cleaning recipes and their
single steps, and per-column profiles of the roster's dirt.

All cleaning runs as one projection over the scan: no shuffle, and the house
filter reaches the Parquet reader as a pushed-down ``IN`` predicate. Only the
profiles and counts aggregate (with map-side partial aggregation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions import text
from quillstack.operators import cleaning
from quillstack.plans import presets as P
from quillstack.sources.files import ROSTER_COLUMNS, read_table


# ---------------------------------------------------------------- recipes

def read_roster(spark: SparkSession, data_dir: str, table: str = "roster") -> DataFrame:
    """The delivered roster with its declared all-text schema; fails when any
    column the cleaning uses is missing."""
    return read_table(spark, data_dir, table, required=P.ENTITY_COLUMNS).select(*ROSTER_COLUMNS)


def _recipe(
    raw: DataFrame,
    columns: Sequence[str],
    marker_columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` (renamed), trim them, apply the gender correction
    on the trimmed name, then null the markers in ``marker_columns``: the
    cleaning steps composed as column expressions into one projection."""
    exprs = {P.RENAMES.get(c, c): text.strip_spaces(c) for c in columns}
    exprs[P.GENDER_FIX_COLUMN] = text.override_where(
        exprs[P.GENDER_FIX_KEY], exprs[P.GENDER_FIX_COLUMN], P.GENDER_FIXES
    )
    for c in marker_columns:
        exprs[c] = text.null_markers(exprs[c], P.MARKERS)
    return raw.select(*[e.alias(n) for n, e in exprs.items()], *carry)


def clean_entities_frame(raw: DataFrame) -> DataFrame:
    """Main cleaning recipe over raw roster rows: keep the four houses as
    stored, select and rename the 11 used columns, trim, correct one gender,
    null the markers.

    Order matters: the house filter sees the stored value (padded or re-cased
    houses are dropped), the gender correction sees trimmed names, and the
    markers are matched after trimming. The steps are the column rules of
    ``quillstack.operators.cleaning`` composed into one filter and one
    projection.
    """
    kept = raw.where(text.is_one_of("House", P.HOUSES))
    return _recipe(kept, P.ENTITY_COLUMNS, P.MARKER_COLUMNS)


def clean_for_scoring_frame(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cleaning recipe for rows to be scored: no house filter and no House or
    eye colour; otherwise as the main recipe. ``carry`` names extra columns
    passed through untouched after the nine cleaned ones."""
    return _recipe(raw, P.SCORING_ENTITY_COLUMNS, P.SCORING_MARKER_COLUMNS, carry)


def clean_dates_frame(df: DataFrame, column: str = "Birth") -> DataFrame:
    """Tidy a free-text date column: ordered qualifier rewrites, then vague
    dates masked with the placeholder string."""
    return (
        df.transform(cleaning.rewrite_text, column, P.DATE_REWRITES)
        .transform(cleaning.mask_values_containing, column, P.VAGUE_DATE_MARKERS, P.PLACEHOLDER)
    )


def light_clean_frame(raw: DataFrame) -> DataFrame:
    """Light cleaning for publishing without names: house filter, ten columns
    renamed, patronus markers as the placeholder string, dates tidied.
    Nothing is trimmed."""
    columns = [c for c in P.ENTITY_COLUMNS if c != "Name"]
    return (
        raw.transform(cleaning.filter_allowlist, "House", P.HOUSES)
        .transform(cleaning.select_columns, columns)
        .transform(cleaning.rename_columns, P.RENAMES)
        .transform(cleaning.markers_to_placeholder, ["Patronus"], P.MARKERS, P.PLACEHOLDER)
        .transform(clean_dates_frame, "Birth")
    )


# ---------------------------------------------------------------- jobs

def roster_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster row as delivered, 15 string columns."""
    return read_roster(spark, data_dir)


def clean_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main cleaning of the roster (11 columns)."""
    return clean_entities_frame(read_roster(spark, data_dir))


def clean_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out roster cleaned for scoring (9 columns, no row dropped)."""
    return clean_for_scoring_frame(read_roster(spark, data_dir, "roster_holdout"))


def allowed_house_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows whose stored House is exactly one of the four houses."""
    return read_roster(spark, data_dir).transform(cleaning.filter_allowlist, "House", P.HOUSES)


def roster_core_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster projected onto the 11 columns the cleaning uses."""
    return read_roster(spark, data_dir).transform(cleaning.select_columns, P.ENTITY_COLUMNS)


def roster_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster with its two underscored attribute columns renamed."""
    return read_roster(spark, data_dir).transform(cleaning.rename_columns, P.RENAMES)


def roster_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster value without leading and trailing U+0020 spaces."""
    return read_roster(spark, data_dir).transform(cleaning.trim_columns, ROSTER_COLUMNS)


def roster_gender_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed roster with the manual gender correction applied."""
    return roster_trimmed(spark, data_dir).transform(
        cleaning.override_by_key, P.GENDER_FIX_KEY, P.GENDER_FIX_COLUMN, P.GENDER_FIXES
    )


def roster_markers_nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed roster with marker values nulled in six attribute columns."""
    stored = [{v: k for k, v in P.RENAMES.items()}.get(c, c) for c in P.MARKER_COLUMNS]
    return roster_trimmed(spark, data_dir).transform(cleaning.markers_to_null, stored, P.MARKERS)


def roster_patronus_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw roster with whole-value patronus markers replaced by the string 'null'."""
    return read_roster(spark, data_dir).transform(
        cleaning.markers_to_placeholder, ["Patronus"], P.MARKERS, P.PLACEHOLDER
    )


def roster_house_nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw roster with House nulled where House is 'Unknown' or Skills is 'None'."""
    return read_roster(spark, data_dir).transform(
        cleaning.null_when, "House", {"House": ["Unknown"], "Skills": ["None"]}
    )


def birth_rewritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and Birth after the ordered qualifier rewrites."""
    return (
        read_roster(spark, data_dir).select("Id", "Birth")
        .transform(cleaning.rewrite_text, "Birth", P.DATE_REWRITES)
    )


def birth_vague_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and Birth, with vague dates replaced by the string 'null'."""
    return (
        read_roster(spark, data_dir).select("Id", "Birth")
        .transform(cleaning.mask_values_containing, "Birth", P.VAGUE_DATE_MARKERS, P.PLACEHOLDER)
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned roster with its birth dates tidied."""
    return clean_entities(spark, data_dir).transform(clean_dates_frame, "Birth")


def roster_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each exported roster row; rows equal in Id are copies, so
    the result has one row per Id."""
    return read_roster(spark, data_dir).transform(cleaning.drop_repeats)


def house_filter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored House values the main cleaning drops, with the rows each loses."""
    return (
        read_roster(spark, data_dir).select("House")
        .transform(cleaning.filter_rejected, "House", P.HOUSES)
        .groupBy("House").agg(F.count(F.lit(1)).alias("rows"))
    )


def house_gender_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw roster rows per stored (House, Gender)."""
    return (
        read_roster(spark, data_dir)
        .groupBy(F.col("House").alias("house"), F.col("Gender"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def house_gender_counts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned roster rows per (House, Gender)."""
    return (
        clean_entities(spark, data_dir)
        .groupBy(F.col("House").alias("house"), F.col("Gender"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def roster_holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed names found in both the roster and the held-out roster, with
    their row counts. Each side is aggregated to one row per name before the
    join, so the join moves one row per distinct name."""
    def per_name(table: str, alias: str) -> DataFrame:
        return (
            read_roster(spark, data_dir, table).select(text.strip_spaces("Name").alias("Name"))
            .where(F.col("Name").isNotNull())
            .groupBy("Name").agg(F.count(F.lit(1)).alias(alias))
        )
    return per_name("roster", "roster_rows").join(per_name("roster_holdout", "holdout_rows"), "Name")


def roster_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored column: rows, NULLs, blanks, padded values, markers and exact
    distinct values, over all rows.

    The table is unpivoted into (column, value) pairs and aggregated once per
    column, so every column is profiled in a single pass and a single shuffle;
    distinct values are counted by first reducing to distinct pairs.
    """
    raw = read_roster(spark, data_dir)
    stack = ", ".join(f"'{c}', `{c}`" for c in ROSTER_COLUMNS)
    pairs = raw.selectExpr(f"stack({len(ROSTER_COLUMNS)}, {stack}) AS (column_name, value)")
    trimmed = F.trim(F.col("value"))
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("value").isNull()
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(trimmed == F.lit(""), F.col("n")).otherwise(0)).alias("blanks"),
        F.sum(F.when(~is_null & (trimmed != F.col("value")), F.col("n")).otherwise(0)).alias("padded"),
        F.sum(F.when(trimmed.isin(P.MARKERS), F.col("n")).otherwise(0)).alias("markers"),
        F.count("value").alias("distinct_values"),
    )


def roster_distinct_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values per stored column, in one pass with
    HyperLogLog++ sketches (relative standard deviation 1%)."""
    raw = read_roster(spark, data_dir)
    stack = ", ".join(f"'{c}', `{c}`" for c in ROSTER_COLUMNS)
    pairs = raw.selectExpr(f"stack({len(ROSTER_COLUMNS)}, {stack}) AS (column_name, value)")
    return pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd=0.01).cast("double").alias("approx_distinct")
    )


# ---------------------------------------------------------------- result SQL
# DuckDB SQL over the delivered tables (registered as views by name) stating
# what the jobs above return. DuckDB's one-argument trim also strips U+00A0,
# so every trim names the space explicitly.

def _trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _marker_null(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('Unknown', 'None') THEN NULL ELSE {expr} END"


_HOUSE_LIST = ", ".join(f"'{h}'" for h in P.HOUSES)

def clean_entities_sql(table: str) -> str:
    return f"""
SELECT {_trim('Name')} AS Name,
       CASE WHEN {_trim('Name')} = 'Quillon Abernathe Yarrowby' THEN 'Male' ELSE {_trim('Gender')} END AS Gender,
       {_marker_null(_trim('Wand'))} AS Wand,
       {_marker_null(_trim('Patronus'))} AS Patronus,
       {_trim('Species')} AS Species,
       {_marker_null(_trim('Blood_status'))} AS Bloodstatus,
       {_marker_null(_trim('Loyalty'))} AS Loyalty,
       {_marker_null(_trim('Skills'))} AS Skills,
       {_trim('Birth')} AS Birth,
       {_trim('House')} AS House,
       {_marker_null(_trim('Eye_colour'))} AS Eyecolour
FROM {table}
WHERE House IN ({_HOUSE_LIST})
"""


CLEAN_ENTITIES_SQL = clean_entities_sql("roster")

CLEAN_HOLDOUT_ENTITIES_SQL = clean_entities_sql("roster_holdout")

CLEAN_FOR_SCORING_SQL = f"""
SELECT {_trim('Name')} AS Name,
       CASE WHEN {_trim('Name')} = 'Quillon Abernathe Yarrowby' THEN 'Male' ELSE {_trim('Gender')} END AS Gender,
       {_marker_null(_trim('Wand'))} AS Wand,
       {_marker_null(_trim('Patronus'))} AS Patronus,
       {_trim('Species')} AS Species,
       {_marker_null(_trim('Blood_status'))} AS Bloodstatus,
       {_marker_null(_trim('Loyalty'))} AS Loyalty,
       {_marker_null(_trim('Skills'))} AS Skills,
       {_trim('Birth')} AS Birth
FROM roster_holdout
"""

_ALL = ", ".join(ROSTER_COLUMNS)

ROSTER_READ_SQL = f"SELECT {_ALL} FROM roster"

ALLOWED_HOUSE_ROWS_SQL = f"SELECT {_ALL} FROM roster WHERE House IN ({_HOUSE_LIST})"

ROSTER_CORE_COLUMNS_SQL = f"SELECT {', '.join(P.ENTITY_COLUMNS)} FROM roster"

ROSTER_RENAMED_SQL = "SELECT " + ", ".join(
    f"{c} AS {P.RENAMES.get(c, c)}" for c in ROSTER_COLUMNS
) + " FROM roster"

ROSTER_TRIMMED_SQL = "SELECT " + ", ".join(f"{_trim(c)} AS {c}" for c in ROSTER_COLUMNS) + " FROM roster"

ROSTER_GENDER_CORRECTED_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN {_trim('Name')} = 'Quillon Abernathe Yarrowby' THEN 'Male' ELSE {_trim(c)} END AS {c}"
     if c == "Gender" else f"{_trim(c)} AS {c}")
    for c in ROSTER_COLUMNS
) + " FROM roster"

_STORED_MARKER_COLUMNS = ["Wand", "Patronus", "Blood_status", "Loyalty", "Skills", "Eye_colour"]

ROSTER_MARKERS_NULLED_SQL = "SELECT " + ", ".join(
    (f"{_marker_null(_trim(c))} AS {c}" if c in _STORED_MARKER_COLUMNS else f"{_trim(c)} AS {c}")
    for c in ROSTER_COLUMNS
) + " FROM roster"

ROSTER_PATRONUS_PLACEHOLDERS_SQL = "SELECT " + ", ".join(
    ("CASE WHEN Patronus IN ('Unknown', 'None') THEN 'null' ELSE Patronus END AS Patronus"
     if c == "Patronus" else c)
    for c in ROSTER_COLUMNS
) + " FROM roster"

ROSTER_HOUSE_NULLED_SQL = "SELECT " + ", ".join(
    ("CASE WHEN House = 'Unknown' OR Skills = 'None' THEN NULL ELSE House END AS House"
     if c == "House" else c)
    for c in ROSTER_COLUMNS
) + " FROM roster"

BIRTH_REWRITE_SQL_EXPR = "replace(replace(replace(Birth, 'Late', '28'), 'or earlier', ''), 'prior to', '')"


def _vague_mask(expr: str) -> str:
    terms = " OR ".join(f"contains({expr}, '{m}')" for m in P.VAGUE_DATE_MARKERS)
    return f"CASE WHEN {terms} THEN 'null' ELSE {expr} END"


BIRTH_REWRITTEN_SQL = f"SELECT Id, {BIRTH_REWRITE_SQL_EXPR} AS Birth FROM roster"

BIRTH_VAGUE_MASKED_SQL = f"SELECT Id, {_vague_mask('Birth')} AS Birth FROM roster"

CLEAN_DATES_SQL = f"""
WITH c AS ({CLEAN_ENTITIES_SQL})
SELECT Name, Gender, Wand, Patronus, Species, Bloodstatus, Loyalty, Skills,
       {_vague_mask(BIRTH_REWRITE_SQL_EXPR)} AS Birth, House, Eyecolour
FROM c
"""

ROSTER_DEDUPE_SQL = f"SELECT DISTINCT {_ALL} FROM roster"

HOUSE_FILTER_REJECTS_SQL = f"""
SELECT House, count(*) AS rows FROM roster
WHERE House IS NULL OR House NOT IN ({_HOUSE_LIST})
GROUP BY House
"""

HOUSE_GENDER_COUNTS_RAW_SQL = "SELECT House AS house, Gender, count(*) AS count FROM roster GROUP BY House, Gender"

HOUSE_GENDER_COUNTS_CLEAN_SQL = f"""
WITH c AS ({CLEAN_ENTITIES_SQL})
SELECT House AS house, Gender, count(*) AS count FROM c GROUP BY House, Gender
"""

ROSTER_HOLDOUT_OVERLAP_SQL = f"""
WITH r AS (SELECT {_trim('Name')} AS Name, count(*) AS roster_rows FROM roster
           WHERE Name IS NOT NULL GROUP BY 1),
     h AS (SELECT {_trim('Name')} AS Name, count(*) AS holdout_rows FROM roster_holdout
           WHERE Name IS NOT NULL GROUP BY 1)
SELECT r.Name, roster_rows, holdout_rows FROM r JOIN h ON r.Name = h.Name
"""

ROSTER_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {_trim(c)} = '') AS blanks,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {_trim(c)} <> {c}) AS padded,
       count(*) FILTER (WHERE {_trim(c)} IN ('Unknown', 'None')) AS markers,
       count(DISTINCT {c}) AS distinct_values
FROM roster"""
    for c in ROSTER_COLUMNS
)

LIGHT_CLEAN_SQL = f"""
SELECT Gender, Wand,
       CASE WHEN Patronus IN ('Unknown', 'None') THEN 'null' ELSE Patronus END AS Patronus,
       Species, Blood_status AS Bloodstatus, Loyalty, Skills,
       {_vague_mask(BIRTH_REWRITE_SQL_EXPR)} AS Birth, House, Eye_colour AS Eyecolour
FROM roster WHERE House IN ({_HOUSE_LIST})
"""
