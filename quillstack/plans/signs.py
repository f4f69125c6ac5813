"""Birth-sign jobs: day and month found in free-text birth dates, the zodiac
sign they give, and counts over cleaned characters.

The sign is computed from the cleaned but untidied Birth: tidying (rewrites,
masking) is a separate, published view of the date and does not feed the
feature. Everything is a native expression inside the scan's stage; the only
shuffles are the final group counts, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions import dates
from quillstack.functions.text import contains_any as text_contains_any
from quillstack.plans import presets as P
from quillstack.plans.roster import CLEAN_ENTITIES_SQL, clean_entities, read_roster


def sign_feature_frame(cleaned: DataFrame, key: str = "Name", birth: str = "Birth", name: str = "Astro") -> DataFrame:
    """(key, sign) for every cleaned row, repeats included."""
    return dates.with_sign(cleaned.select(key, birth), birth, name).select(key, name)


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, stored Birth and the day of the month found in it."""
    return read_roster(spark, data_dir).select("Id", "Birth", dates.day_of_month("Birth").alias("day"))


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, stored Birth and the month name found in it."""
    return read_roster(spark, data_dir).select("Id", "Birth", dates.month_name("Birth").alias("month"))


def sign_from_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, stored Birth and its lower-case sign from the main cut-offs."""
    return dates.with_sign(read_roster(spark, data_dir).select("Id", "Birth"), "Birth", "sign")


def sign_from_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, stored Birth and its capitalised sign from the alternate cut-offs."""
    return dates.with_sign(
        read_roster(spark, data_dir).select("Id", "Birth"), "Birth", "sign",
        dates.ALTERNATE_CUTOFFS, dates.SIGNS_CAPITALISED,
    )


def derive_sign_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Name, Astro) for every cleaned roster row."""
    return sign_feature_frame(clean_entities(spark, data_dir))


def sign_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned characters per derived sign, NULL included (at most 13 rows)."""
    return derive_sign_feature(spark, data_dir).groupBy("Astro").agg(F.count(F.lit(1)).alias("count"))


def sign_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned characters per (House, Astro)."""
    cleaned = clean_entities(spark, data_dir)
    return (
        dates.with_sign(cleaned.select("House", "Birth"), "Birth", "Astro")
        .groupBy("House", "Astro").agg(F.count(F.lit(1)).alias("count"))
    )


def sign_table_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows whose two cut-off tables give different signs (ignoring case).

    The (month, day) pairs on which the tables disagree are derived from the
    tables themselves, so rows are kept by a membership test on the parsed
    pair, with a cheap day test first: Spark pushes the filter below the
    parsing projection, and the short-circuit spares most rows the month
    lookup. Signs are then computed for the kept rows only.
    """
    pairs = dates.disagreeing_dates(dates.MAIN_CUTOFFS, dates.ALTERNATE_CUTOFFS)
    days = sorted({d for _, d in pairs})
    codes = F.array(*[F.lit(m * 100 + d) for m, d in pairs])
    parsed = read_roster(spark, data_dir).select(
        "Id", "Birth", dates.day_of_month("Birth").alias("_day"), dates.last_month_token("Birth").alias("_piece"),
    )
    parsed = parsed.select("Id", "Birth", "_day", dates.month_of_token("_piece").alias("_month"))
    kept = parsed.where(
        F.col("_day").isin(days) & F.array_contains(codes, F.col("_month") * 100 + F.col("_day"))
    )
    return kept.select(
        "Id", "Birth",
        dates.sign_of("_day", "_month", dates.MAIN_CUTOFFS, dates.SIGNS_LOWER).alias("sign_v1"),
        dates.sign_of("_day", "_month", dates.ALTERNATE_CUTOFFS, dates.SIGNS_CAPITALISED).alias("sign_v2"),
    )


def birth_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows per (day found, month found)."""
    cleaned = clean_entities(spark, data_dir)
    return (
        cleaned.select(
            dates.day_of_month("Birth").isNotNull().alias("day_found"),
            dates.month_name("Birth").isNotNull().alias("month_found"),
        )
        .groupBy("day_found", "month_found").agg(F.count(F.lit(1)).alias("rows"))
    )


# Shapes of free-text dates, tested in order on the text without outer spaces.
BIRTH_SHAPES = [
    ("day month year", r"^[0-9]{1,2} [A-Za-z]+[.]?,? [0-9]{4}$"),
    ("month day year", r"^[A-Za-z]+ [0-9]{1,2},? [0-9]{4}$"),
    ("day month", r"^[0-9]{1,2} [A-Za-z]+$"),
    ("month year", r"^[A-Za-z]+,? [0-9]{4}$"),
    ("year only", r"^[0-9]{4}$"),
    ("year range", r"^[0-9]{4}-[0-9]{4}$"),
]


def birth_shape(text: str) -> F.Column:
    """Shape of a free-text date: missing, empty, vague (a vagueness marker),
    qualified (a rewrite qualifier), one of ``BIRTH_SHAPES``, or other."""
    b = F.trim(F.col(text))
    out = F.when(F.col(text).isNull(), F.lit("missing")).when(b == F.lit(""), F.lit("empty"))
    out = out.when(text_contains_any(b, P.VAGUE_DATE_MARKERS), F.lit("vague"))
    out = out.when(text_contains_any(b, [old for old, _ in P.DATE_REWRITES]), F.lit("qualified"))
    for name, pattern in BIRTH_SHAPES:
        out = out.when(b.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))


def birth_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows per shape of their stored Birth, and how many of them the
    sign rules can bucket: where the free-text date parser falls short."""
    raw = read_roster(spark, data_dir).select("Birth")
    shaped = dates.with_sign(raw.withColumn("shape", birth_shape("Birth")), "Birth", "sign")
    return shaped.groupBy("shape").agg(
        F.count(F.lit(1)).alias("rows"), F.count("sign").alias("with_sign")
    )


# ---------------------------------------------------------------- result SQL
# DuckDB expressions stating the same rules (lists are 1-based in DuckDB).

def _day_sql(birth: str) -> str:
    b = f"trim({birth}, ' ')"
    found = ", ".join(f"NULLIF(regexp_extract({b}, '{p}', 1), '')" for p in dates.DAY_PATTERNS)
    return f"TRY_CAST(coalesce({found}) AS INTEGER)"


def _month_sql(birth: str) -> str:
    cases = " ".join(f"WHEN contains(p, '{m}') THEN '{m}'" for m in dates.MONTH_NAMES)
    pieces = f"string_split_regex(lower(trim({birth}, ' ')), '[ ,]')"
    return f"list_filter(list_transform({pieces}, lambda p: CASE {cases} END), lambda x: x IS NOT NULL)[-1]"


def _month_number_sql(month: str) -> str:
    names = ", ".join(f"'{m}'" for m in dates.MONTH_NAMES)
    return f"list_position([{names}], {month})"


def _sign_sql(day: str, month_no: str, cutoffs: list[int], labels: list[str]) -> str:
    cut = ", ".join(str(c) for c in cutoffs)
    lab = ", ".join(f"'{s}'" for s in labels)
    return (
        f"CASE WHEN ({day}) IS NOT NULL AND ({month_no}) BETWEEN 1 AND 12 THEN "
        f"[{lab}][(({month_no}) - 1 + CASE WHEN ({day}) >= [{cut}][({month_no})] THEN 1 ELSE 0 END) % 12 + 1] END"
    )


def main_sign_sql(birth: str) -> str:
    return _sign_sql(_day_sql(birth), _month_number_sql(_month_sql(birth)), dates.MAIN_CUTOFFS, dates.SIGNS_LOWER)


def alternate_sign_sql(birth: str) -> str:
    return _sign_sql(_day_sql(birth), _month_number_sql(_month_sql(birth)),
                     dates.ALTERNATE_CUTOFFS, dates.SIGNS_CAPITALISED)


EXTRACT_DAY_SQL = f"SELECT Id, Birth, {_day_sql('Birth')} AS day FROM roster"

EXTRACT_MONTH_SQL = f"SELECT Id, Birth, {_month_sql('Birth')} AS month FROM roster"

SIGN_FROM_MONTH_NAME_SQL = f"SELECT Id, Birth, {main_sign_sql('Birth')} AS sign FROM roster"

SIGN_FROM_MONTH_NUMBER_SQL = f"SELECT Id, Birth, {alternate_sign_sql('Birth')} AS sign FROM roster"

SIGN_FEATURE_SQL = f"""
WITH c AS ({CLEAN_ENTITIES_SQL})
SELECT Name, {main_sign_sql('Birth')} AS Astro FROM c
"""

SIGN_COUNTS_SQL = f"""
WITH f AS ({SIGN_FEATURE_SQL})
SELECT Astro, count(*) AS count FROM f GROUP BY Astro
"""

SIGN_BY_HOUSE_SQL = f"""
WITH c AS ({CLEAN_ENTITIES_SQL})
SELECT House, {main_sign_sql('Birth')} AS Astro, count(*) AS count FROM c GROUP BY 1, 2
"""

SIGN_TABLE_DISAGREEMENT_SQL = f"""
WITH s AS (SELECT Id, Birth, {main_sign_sql('Birth')} AS sign_v1, {alternate_sign_sql('Birth')} AS sign_v2
           FROM roster)
SELECT * FROM s WHERE sign_v1 IS NOT NULL AND sign_v2 IS NOT NULL AND lower(sign_v1) <> lower(sign_v2)
"""

BIRTH_PARSE_COVERAGE_SQL = f"""
WITH c AS ({CLEAN_ENTITIES_SQL})
SELECT {_day_sql('Birth')} IS NOT NULL AS day_found,
       {_month_sql('Birth')} IS NOT NULL AS month_found,
       count(*) AS rows
FROM c GROUP BY 1, 2
"""


def _shape_sql(birth: str) -> str:
    b = f"trim({birth}, ' ')"
    vague = " OR ".join(f"contains({b}, '{m}')" for m in P.VAGUE_DATE_MARKERS)
    qualified = " OR ".join(f"contains({b}, '{old}')" for old, _ in P.DATE_REWRITES)
    shapes = " ".join(f"WHEN regexp_full_match({b}, '{pat}') THEN '{name}'" for name, pat in BIRTH_SHAPES)
    return (
        f"CASE WHEN {birth} IS NULL THEN 'missing' WHEN {b} = '' THEN 'empty' "
        f"WHEN {vague} THEN 'vague' WHEN {qualified} THEN 'qualified' {shapes} ELSE 'other' END"
    )


BIRTH_SHAPES_SQL = f"""
SELECT {_shape_sql('Birth')} AS shape, count(*) AS rows,
       count({main_sign_sql('Birth')}) AS with_sign
FROM roster GROUP BY 1
"""
