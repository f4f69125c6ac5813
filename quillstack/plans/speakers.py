"""What sets speakers apart: whom they talk with, and the words they prefer.

Speaker key: ``Character`` without outer U+0020 spaces, lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstack.operators.importance import importance
from quillstack.operators.ordered import with_neighbour
from quillstack.plans.dialogue import read_script_lines, speaker_lines

#: Lines of a long script that one task puts in order.
BLOCK_LINES = 50_000

#: Tasks that share the words of one speaker.
WORD_PARTS = 16


def exchanges(lines: DataFrame) -> DataFrame:
    """(node, partner, weight): how often the turn passes between two speakers, in each direction.

    Lines without a speaker are skipped; lines loaded twice count once."""
    spoken = speaker_lines(lines.select("script", "line_no", "Character")).where(F.col("Character").isNotNull()).distinct()
    turns = with_neighbour(spoken, ["script"], "line_no", F.floor(F.col("line_no") / BLOCK_LINES), F.col("Character"), "before")
    passed = turns.where(F.col("before.value") != F.col("Character")).select(
        F.least("before.value", "Character").alias("a"), F.greatest("before.value", "Character").alias("b")
    )
    pairs = passed.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))
    return pairs.select("weight", F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("partner")), F.struct(F.col("b").alias("node"), F.col("a").alias("partner"))
    )).alias("link")).select("link.*", "weight")


def speaker_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per speaker who exchanges turns: partners, exchanges, and importance, which is high for those who talk
    much with other important speakers."""
    return importance(exchanges(read_script_lines(spark, data_dir))).select(
        F.col("node").alias("Character"), "partners", F.col("weight").alias("exchanges"), "importance"
    )


def log_likelihood(observed: Column, expected: Column) -> Column:
    """A cell's part of the log-likelihood ratio; nothing observed adds nothing."""
    return F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0.0)


def signature_words(lines: DataFrame, most: int = 10) -> DataFrame:
    """Per speaker, the words that stand in more of their lines than among all speakers, by log-likelihood
    ratio. Spark keeps only ``most`` words of a speaker in each task before it gathers them."""
    spoken = speaker_lines(lines.select("Character", "Sentence")).where(F.col("Character").isNotNull() & F.col("Sentence").isNotNull())
    said = spoken.select("Character", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("Sentence"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    uses = said.groupBy("Character", "word").agg(F.count(F.lit(1)).alias("lines"))
    speakers = spoken.groupBy("Character").agg(F.count(F.lit(1)).alias("own")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(WORD_PARTS - 1)))
    )
    words = said.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    whole = spoken.agg(F.count(F.lit(1)).alias("total"))
    n, own, with_word, total = (F.col(c).cast("double") for c in ("lines", "own", "with_word", "total"))
    expected = own * with_word / total
    score = (
        log_likelihood(n, expected) + log_likelihood(own - n, own * (total - with_word) / total)
        + log_likelihood(with_word - n, (total - own) * with_word / total)
        + log_likelihood(total - own - with_word + n, (total - own) * (total - with_word) / total)
    )
    scored = (
        uses.join(words, "word").withColumn("part", F.pmod(F.hash("word"), F.lit(WORD_PARTS)))
        .join(speakers.join(F.broadcast(whole)), ["Character", "part"])
        .where(n > expected).select("Character", "word", "lines", expected.alias("expected"), score.alias("score"))
    )
    best = Window.partitionBy("Character").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "Character", "rank", "word", "lines", "expected", "score"
    )


def speaker_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each speaker apart, over all scripts."""
    return signature_words(read_script_lines(spark, data_dir))


# ---------------------------------------------------------------- result SQL

SIGNATURE_WORDS_SQL = r"""
WITH l AS (SELECT lower(trim(Character, ' ')) AS Character, lower(Sentence) AS s FROM script_lines
           WHERE Character IS NOT NULL AND Sentence IS NOT NULL),
     u AS (SELECT Character, unnest(list_distinct(regexp_extract_all(s, '\p{L}+'))) AS word FROM l),
     t AS (SELECT count(*)::DOUBLE AS t FROM l),
     o AS (SELECT Character, count(*)::DOUBLE AS o FROM l GROUP BY 1),
     w AS (SELECT word, count(*)::DOUBLE AS w FROM u GROUP BY 1),
     n AS (SELECT Character, word, count(*) AS lines FROM u GROUP BY 1, 2),
     e AS (SELECT Character, word, lines, o * w / t AS expected,
                  lines AS o1, o - lines AS o2, w - lines AS o3, t - o - w + lines AS o4,
                  o * w / t AS e1, o * (t - w) / t AS e2, (t - o) * w / t AS e3, (t - o) * (t - w) / t AS e4
           FROM n JOIN o USING (Character) JOIN w USING (word), t),
     c AS (SELECT Character, word, lines, expected,
                  CASE WHEN o1 > 0 THEN 2 * o1 * ln(o1 / e1) ELSE 0 END + CASE WHEN o2 > 0 THEN 2 * o2 * ln(o2 / e2) ELSE 0 END
                  + CASE WHEN o3 > 0 THEN 2 * o3 * ln(o3 / e3) ELSE 0 END + CASE WHEN o4 > 0 THEN 2 * o4 * ln(o4 / e4) ELSE 0 END AS score
           FROM e WHERE lines > expected),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Character ORDER BY score DESC, word) AS INTEGER) AS rank FROM c)
SELECT Character, rank, word, lines, expected, score FROM r WHERE rank <= 10
"""
