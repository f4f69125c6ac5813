"""Dialogue jobs over film-script lines: reading the corpus, speaker keys,
house-mention counts per speaker and per script, top speakers, repeats, and
links between speakers and roster characters.

Speaker key: ``Character`` without outer U+0020 spaces, lower-cased, so the
many hand-typed spellings of one speaker group together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions import text
from quillstack.operators import cleaning, counts
from quillstack.plans import presets as P
from quillstack.plans.roster import CLEAN_ENTITIES_SQL, clean_entities, read_roster
from quillstack.sources.files import read_delimited_corpus, read_table


def read_script_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All script lines as delivered, one job for every script; fails when the
    table lacks ``Character`` or ``Sentence``."""
    return read_table(spark, data_dir, "script_lines", required=["script", "line_no", "Character", "Sentence"])


def script_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue line with its source script, values untouched."""
    return read_script_lines(spark, data_dir).select("script", "line_no", "Character", "Sentence")


def speaker_lines(lines: DataFrame) -> DataFrame:
    """Lines with the speaker key in place of the typed speaker."""
    return lines.transform(cleaning.normalize_key, "Character")


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """script, line_no and the speaker key of every line."""
    return speaker_lines(read_script_lines(spark, data_dir)).select("script", "line_no", "Character")


def mention_counts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """House-mention counters per ``keys`` over lines carrying a speaker key."""
    return counts.keyword_counts(lines, keys, "Sentence", P.HOUSE_KEYWORDS)


def mention_report_frame(lines: DataFrame) -> DataFrame:
    """Per speaker key, lines mentioning each house, keeping speakers with at
    least one mention. All scripts are counted in one aggregation (one
    shuffle), which equals counting per script and summing."""
    keyed = speaker_lines(lines.select("Character", "Sentence"))
    return counts.filter_any_positive(mention_counts(keyed, ["Character"]), P.COUNTERS)


def mention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speakers who mention any house, with per-house line counts."""
    return mention_report_frame(read_script_lines(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (script, speaker key), lines mentioning each house; zeros kept."""
    keyed = speaker_lines(read_script_lines(spark, data_dir).select("script", "Character", "Sentence"))
    return mention_counts(keyed, ["script", "Character"])


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-script speaker counters stacked without their script column."""
    return keyword_counts(spark, data_dir).select("Character", *P.COUNTERS)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked per-script counters summed per speaker key (zeros kept)."""
    return counts.merge_counts(union_all(spark, data_dir), ["Character"], P.COUNTERS)


def filter_any_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged counters of speakers with at least one mention."""
    return counts.filter_any_positive(merge_counts(spark, data_dir), P.COUNTERS)


def mention_report_from_files(spark: SparkSession, paths: Sequence[str], sep: str = ";") -> DataFrame:
    """The mention report over delimited script files with ``Character`` and
    ``Sentence`` columns, read as one corpus in one job."""
    corpus = read_delimited_corpus(spark, paths, ["Character", "Sentence"], sep=sep)
    return mention_report_frame(corpus)


def mention_report_per_file(frames: Sequence[DataFrame]) -> DataFrame:
    """The mention report built as the per-file counts, stacked and merged.

    Equal to ``mention_report_frame`` over the union of the files; kept for
    sources that arrive as separate tables.
    """
    per_file = [mention_counts(speaker_lines(f.select("Character", "Sentence")), ["Character"]) for f in frames]
    merged = counts.merge_counts(counts.stack(per_file), ["Character"], P.COUNTERS)
    return counts.filter_any_positive(merged, P.COUNTERS)


def top_speakers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` speakers with most lines, ranked from 1 (ties by key)."""
    keyed = speaker_lines(read_script_lines(spark, data_dir).select("Character")).where(F.col("Character").isNotNull())
    per_speaker = counts.count_by_keys(keyed, ["Character"], "lines")
    return counts.top_n(per_speaker, "Character", "lines", n)


def keyword_totals_by_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per script: lines, distinct speaker keys and lines mentioning each house."""
    lines = read_script_lines(spark, data_dir).select("script", "Character", "Sentence")
    flags = text.mention_flags("Sentence", P.HOUSE_KEYWORDS)
    return lines.groupBy("script").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(text.fold_key("Character")).alias("speakers"),
        *[F.sum(flag).cast("long").alias(alias) for alias, flag in flags.items()],
    )


def script_line_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each line loaded twice; rows equal in script and line_no
    are copies, so the result has one row per (script, line_no)."""
    return read_script_lines(spark, data_dir).transform(cleaning.drop_repeats)


def distinct_speakers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct speaker keys per script (HyperLogLog++, 1% rsd)."""
    lines = read_script_lines(spark, data_dir).select("script", text.fold_key("Character").alias("k"))
    return lines.groupBy("script").agg(F.approx_count_distinct("k", rsd=0.01).cast("double").alias("speakers"))


def speaker_roster_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speaker keys equal to a roster name key, with their line counts and the
    number of distinct roster Ids carrying that name.

    Both sides are reduced to one row per key before the join, so the join
    moves distinct names only; Spark picks the join strategy from their sizes.
    """
    speakers = counts.count_by_keys(
        speaker_lines(read_script_lines(spark, data_dir).select("Character")).where(F.col("Character").isNotNull()),
        ["Character"], "lines",
    )
    names = (
        read_roster(spark, data_dir).select(text.fold_key("Name").alias("Character"), "Id")
        .where(F.col("Character").isNotNull())
        .groupBy("Character").agg(F.count_distinct("Id").alias("roster_ids"))
    )
    return speakers.join(names, "Character")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` lines in (script, line_no) order: a repeatable preview.
    Each task keeps only its own first ``n`` rows (bounded top-k)."""
    return read_script_lines(spark, data_dir).orderBy("script", "line_no").limit(n)


# ---------------------------------------------------------------- result SQL

_KEY = "lower(trim(Character, ' '))"
_COUNTERS = ", ".join(
    f"count(*) FILTER (WHERE contains(lower(Sentence), '{w}')) AS {a}" for a, w in P.HOUSE_KEYWORDS.items()
)
_ANY = " OR ".join(f"{a} > 0" for a in P.COUNTERS)

SCRIPT_FILES_READ_SQL = "SELECT script, line_no, Character, Sentence FROM script_lines"

NORMALIZE_KEY_SQL = f"SELECT script, line_no, {_KEY} AS Character FROM script_lines"

SPEAKER_SCRIPT_MENTIONS_SQL = f"SELECT script, {_KEY} AS Character, {_COUNTERS} FROM script_lines GROUP BY 1, 2"

STACKED_MENTIONS_SQL = f"SELECT Character, {', '.join(P.COUNTERS)} FROM ({SPEAKER_SCRIPT_MENTIONS_SQL})"

SPEAKER_MENTIONS_ALL_SQL = f"SELECT {_KEY} AS Character, {_COUNTERS} FROM script_lines GROUP BY 1"

SPEAKER_MENTIONS_SQL = f"SELECT * FROM ({SPEAKER_MENTIONS_ALL_SQL}) WHERE {_ANY}"

TOP_SPEAKERS_SQL = f"""
WITH s AS (SELECT {_KEY} AS Character, count(*) AS lines FROM script_lines
           WHERE Character IS NOT NULL GROUP BY 1)
SELECT Character, lines, CAST(row_number() OVER (ORDER BY lines DESC, Character) AS INTEGER) AS rank
FROM s ORDER BY lines DESC, Character LIMIT 20
"""

SCRIPT_TOTALS_SQL = f"""
SELECT script, count(*) AS lines, count(DISTINCT {_KEY}) AS speakers, {_COUNTERS}
FROM script_lines GROUP BY script
"""

SCRIPT_LINE_DEDUPE_SQL = "SELECT DISTINCT script, line_no, Character, Sentence FROM script_lines"

SPEAKER_ROSTER_LINK_SQL = f"""
WITH s AS (SELECT {_KEY} AS Character, count(*) AS lines FROM script_lines
           WHERE Character IS NOT NULL GROUP BY 1),
     r AS (SELECT lower(trim(Name, ' ')) AS Character, count(DISTINCT Id) AS roster_ids FROM roster
           WHERE Name IS NOT NULL GROUP BY 1)
SELECT s.Character, lines, roster_ids FROM s JOIN r ON s.Character = r.Character
"""

PREVIEW_ROWS_SQL = "SELECT script, line_no, Character, Sentence FROM script_lines ORDER BY script, line_no LIMIT 100"


def speaker_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each speaker of each script to the roster character meant.

    Per (script, speaker key), in order:

    1. ``full_name``: the key equals exactly one roster name key (trimmed,
       lower-cased Name).
    2. ``script_context``: a first-name-only key (``willa``) whose first name
       is shared by exactly one full-name speaker of the same script that is
       itself a roster character: in that script the short form means them.
    3. ``first_name``: exactly one roster character has that first name.
    4. ``ambiguous``: several candidates remain (their count is reported;
       none is picked). 5. ``unmatched``: no candidate.

    Output: script, Character (speaker key), lines, resolution, candidates
    and the resolved roster Name (trimmed, as stored) when unique. Every side
    is reduced to one row per key before its join, so joins move distinct
    names, not lines.
    """
    keyed = speaker_lines(read_script_lines(spark, data_dir).select("script", "Character")).where(
        F.col("Character").isNotNull()
    )
    speakers = counts.count_by_keys(keyed, ["script", "Character"], "lines")
    return resolve_speakers(speakers, read_roster(spark, data_dir))


def resolve_speakers(speakers: DataFrame, roster: DataFrame) -> DataFrame:
    """The resolution rules of ``speaker_name_resolution`` over speakers
    already counted per (script, Character) (with a ``lines`` column) and
    raw roster rows. Extra columns of ``speakers`` are passed through."""
    names = (
        roster.select(text.strip_spaces("Name").alias("name"))
        .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
        .withColumn("full_key", F.lower("name"))
        .withColumn("first_key", F.lower(F.split("name", " ").getItem(0)))
    )
    # ``names`` is distinct, so counting rows counts candidates.
    by_full = names.groupBy("full_key").agg(
        F.count(F.lit(1)).alias("full_candidates"), F.min("name").alias("full_name")
    )
    by_first = names.groupBy("first_key").agg(
        F.count(F.lit(1)).alias("first_candidates"), F.min("name").alias("first_name")
    )
    with_full = speakers.join(by_full, speakers["Character"] == by_full["full_key"], "left")
    # Full-name speakers of each script that are unique roster characters,
    # grouped by their first name.
    in_script = (
        with_full.where(F.col("full_candidates") == 1)
        .select(F.col("script").alias("ctx_script"), F.lower(F.split("full_name", " ").getItem(0)).alias("ctx_key"),
                "full_name")
        .groupBy("ctx_script", "ctx_key")
        .agg(F.count_distinct("full_name").alias("ctx_candidates"), F.min("full_name").alias("ctx_name"))
    )
    joined = (
        with_full.join(by_first, with_full["Character"] == by_first["first_key"], "left")
        .join(in_script, (F.col("script") == F.col("ctx_script")) & (F.col("Character") == F.col("ctx_key")), "left")
    )
    full_n = F.coalesce(F.col("full_candidates"), F.lit(0))
    ctx_n = F.coalesce(F.col("ctx_candidates"), F.lit(0))
    first_n = F.coalesce(F.col("first_candidates"), F.lit(0))
    resolution = (
        F.when(full_n == 1, F.lit("full_name"))
        .when(full_n > 1, F.lit("ambiguous"))
        .when(ctx_n == 1, F.lit("script_context"))
        .when(first_n == 1, F.lit("first_name"))
        .when(first_n > 1, F.lit("ambiguous"))
        .otherwise(F.lit("unmatched"))
    )
    candidates = F.when(full_n > 0, full_n).when(ctx_n > 0, ctx_n).otherwise(first_n)
    resolved = (
        F.when(full_n == 1, F.col("full_name"))
        .when((full_n == 0) & (ctx_n == 1), F.col("ctx_name"))
        .when((full_n == 0) & (ctx_n == 0) & (first_n == 1), F.col("first_name"))
    )
    extra = [c for c in speakers.columns if c not in ("script", "Character", "lines")]
    return joined.select(
        "script", "Character", "lines", resolution.alias("resolution"),
        candidates.cast("long").alias("candidates"), resolved.alias("Name"), *extra,
    )


def house_mentions_by_speaker_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house of the speaking character, how many lines mention each house:
    do characters talk about their own house more than about others?

    Speakers are resolved to roster characters as in ``speaker_name_resolution``;
    a character's house is its cleaned House when all its cleaned rows agree.
    Lines are counted once per (script, speaker key), with their mention
    counters, and that one aggregate feeds the resolution; characters are
    reduced to one row per name, so every join moves aggregated rows only.
    Lines of unresolved speakers, or of characters without one house, are
    left out.
    """
    lines = speaker_lines(read_script_lines(spark, data_dir).select("script", "Character", "Sentence")).where(
        F.col("Character").isNotNull()
    )
    flags = text.mention_flags("Sentence", P.HOUSE_KEYWORDS)
    per_speaker = lines.groupBy("script", "Character").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(f).cast("long").alias(a) for a, f in flags.items()]
    )
    resolved = resolve_speakers(per_speaker, read_roster(spark, data_dir)).where(F.col("Name").isNotNull())
    houses = (
        clean_entities(spark, data_dir).where(F.col("Name").isNotNull())
        .groupBy("Name").agg(F.min("House").alias("lo"), F.max("House").alias("hi"))
        .where(F.col("lo") == F.col("hi")).select("Name", F.col("lo").alias("speaker_house"))
    )
    joined = resolved.join(houses, "Name")
    return joined.groupBy("speaker_house").agg(
        F.sum("lines").cast("long").alias("lines"), *[F.sum(a).cast("long").alias(a) for a in P.COUNTERS]
    )


def _resolution_sql(speakers: str, extra: str = "") -> str:
    """Resolution rules over a relation ``speakers`` (script, Character, lines, ...)."""
    return f"""
names AS (SELECT DISTINCT trim(Name, ' ') AS name FROM roster WHERE Name IS NOT NULL AND trim(Name, ' ') <> ''),
keyed AS (SELECT name, lower(name) AS full_key, lower(split_part(name, ' ', 1)) AS first_key FROM names),
by_full AS (SELECT full_key, count(*) AS full_n, min(name) AS full_name FROM keyed GROUP BY 1),
by_first AS (SELECT first_key, count(*) AS first_n, min(name) AS first_name FROM keyed GROUP BY 1),
wf AS (SELECT s.*, coalesce(f.full_n, 0) AS full_n, f.full_name
       FROM {speakers} s LEFT JOIN by_full f ON s.Character = f.full_key),
ctx AS (SELECT script AS ctx_script, lower(split_part(full_name, ' ', 1)) AS ctx_key,
               count(DISTINCT full_name) AS ctx_n, min(full_name) AS ctx_name
        FROM wf WHERE full_n = 1 GROUP BY 1, 2),
j AS (SELECT wf.*, coalesce(b.first_n, 0) AS first_n, b.first_name, coalesce(c.ctx_n, 0) AS ctx_n, c.ctx_name
      FROM wf LEFT JOIN by_first b ON wf.Character = b.first_key
              LEFT JOIN ctx c ON wf.script = c.ctx_script AND wf.Character = c.ctx_key),
resolved AS (
SELECT script, Character, lines,
       CASE WHEN full_n = 1 THEN 'full_name' WHEN full_n > 1 THEN 'ambiguous'
            WHEN ctx_n = 1 THEN 'script_context' WHEN first_n = 1 THEN 'first_name'
            WHEN first_n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS resolution,
       CAST(CASE WHEN full_n > 0 THEN full_n WHEN ctx_n > 0 THEN ctx_n ELSE first_n END AS BIGINT) AS candidates,
       CASE WHEN full_n = 1 THEN full_name WHEN full_n = 0 AND ctx_n = 1 THEN ctx_name
            WHEN full_n = 0 AND ctx_n = 0 AND first_n = 1 THEN first_name END AS Name{extra}
FROM j)"""


SPEAKER_RESOLUTION_SQL = f"""
WITH speakers AS (SELECT script, {_KEY} AS Character, count(*) AS lines FROM script_lines
                  WHERE Character IS NOT NULL GROUP BY 1, 2),
{_resolution_sql("speakers")}
SELECT * FROM resolved
"""

HOUSE_MENTIONS_BY_SPEAKER_HOUSE_SQL = f"""
WITH speakers AS (SELECT script, {_KEY} AS Character, count(*) AS lines, {_COUNTERS} FROM script_lines
                  WHERE Character IS NOT NULL GROUP BY 1, 2),
{_resolution_sql("speakers", ", " + ", ".join(P.COUNTERS))},
clean AS ({CLEAN_ENTITIES_SQL}),
houses AS (SELECT Name, min(House) AS speaker_house FROM clean WHERE Name IS NOT NULL
           GROUP BY Name HAVING min(House) = max(House))
SELECT speaker_house, CAST(sum(lines) AS BIGINT) AS lines,
       {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in P.COUNTERS)}
FROM resolved r JOIN houses h ON r.Name = h.Name
GROUP BY speaker_house
"""
