"""Source divergence audit: how far the vocabularies of a language's sources lie apart.

A term is a run of letters A-Z and non-ASCII characters, with A-Z in lower case. A language keeps the
terms that enough of its documents hold. Terms are counted where their texts are read, so that only one row
per term and part of the texts is shuffled.

A share is that of a term among all kept terms of a group, smoothed by two occurrences each and scaled to
whole billionths. Two shares p and q differ by (p - q)² / (p + q), rounded down. All sums are exact.

Null texts, languages and sources count as empty ones. Every row is a document of its own,
repeated or not. A group without terms has only smoothed shares; a language without kept
terms has differences of 0 and no characteristic terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstack.llm.common import read_table, staged

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000

#: Counts of terms by source that a task holds before it passes them on, and cells (terms x sources) compared at once.
COUNTS_HELD = 1_000_000
CELLS = 2_000_000

#: For each byte of a text in UTF-8: itself in a term, with A-Z in lower case, or else a space.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if re.match(TERM, chr(b)) else 32 for b in range(256))


def _counted(lang: str, documents: Counter[bytes], by_source: dict[str, Counter[bytes]]) -> pa.RecordBatch:
    """A row for each term of ``documents``, with its counts from all of ``by_source``."""
    terms = pa.array(list(documents), pa.binary())
    term = pc.index_in(pa.array(list(chain.from_iterable(by_source.values())), pa.binary()), value_set=terms).to_numpy()
    source = np.repeat(np.arange(len(by_source)), [len(c) for c in by_source.values()])
    counts = np.fromiter(chain.from_iterable(c.values() for c in by_source.values()), np.int64, len(term))
    order = np.argsort(term, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(term, minlength=len(terms)))).astype(np.int32)
    return pa.record_batch({
        "lang": pa.repeat(lang, len(terms)), "term": terms, "documents": pa.array(list(documents.values()), pa.int64()),
        "sources": pa.ListArray.from_arrays(ends, pa.array(list(by_source), pa.string()).take(pa.array(source[order]))),
        "counts": pa.ListArray.from_arrays(ends, pa.array(counts[order])),
    })


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language and term, from a part of the rows at a time: the number of ``documents`` with it, and its
    ``counts`` in the ``sources`` that have it. Each document is counted within one part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter(), defaultdict(Counter))), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                documents, by_source = held[lang]
                counts, terms = by_source[source], text.translate(_TERM_BYTES).split()
                size -= len(counts)
                counts.update(terms)
                size += len(counts)
                documents.update(set(terms))
                if size >= COUNTS_HELD:
                    yield from (_counted(name, *of) for name, of in held.items())
                    held.clear()
                    size = 0
        yield from (_counted(name, *of) for name, of in held.items())

    schema = "lang string, term binary, documents long, sources array<string>, counts array<long>"
    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(count, schema)


def kept_terms(counted: DataFrame, enough: int) -> DataFrame:
    """(lang, term, counts) of terms in at least ``enough`` documents of their language; ``counts`` holds
    (source, count) of the sources with the term."""
    counts = F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("count"))
    return (
        counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("sources", "counts")).alias("parts"))
        .where(F.col("documents") >= enough).select("lang", "term", F.inline("parts")).select("lang", "term", F.inline(counts))
        .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"))
        .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "count")).alias("counts"))
        .withColumn("term", F.col("term").cast("string"))
    )


def share(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """The smoothed share of a term with ``count`` of ``total`` occurrences, in billionths."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + 2)) div ({total} + 2 * {terms})").cast("long")


def difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def ranked(rows: DataFrame, ranks: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    numbered = rows.withColumn("rank", F.row_number().over(order))
    return numbered if ranks is None else numbered.where(F.col("rank") <= ranks)


def _pair_sums(key: tuple, shares: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources of a language, summed over some of its terms."""
    sources = pd.Index(groups["source"])
    grid = np.repeat(groups["unseen"].to_numpy()[:, None], shares["term"].nunique(), axis=1)
    grid[sources.get_indexer(shares["source"]), pd.factorize(shares["term"])[0]] = shares["p"]
    rows = []
    for i, source in enumerate(sources):
        values = ((grid - grid[i]) ** 2 // (grid + grid[i])).sum(axis=1)
        rows.append(pd.DataFrame({"lang": key[0], "source": source, "item": sources, "value": values}).drop(i))
    return pd.concat(rows)


def divergence(docs: DataFrame, enough: int = 10, top: int = 10) -> DataFrame:
    """For each group (lang, source) of ``docs`` (text, lang, source): ``pair`` rows with the difference from
    each other source of the language, and ``term`` rows with its ``top`` most characteristic terms against
    the whole language."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = staged(kept_terms(term_counts(docs), enough), "kept-terms")
    by_source = kept.select("lang", "term", F.inline("counts"))
    number = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = staged(
        docs.select("lang", "source").distinct().join(number, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "total"]), "groups",
    )
    per_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("sources"), F.max("terms").alias("terms"))
    tasks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / CELLS)).cast("int").alias("tasks")

    shares = (
        kept.withColumn("count", F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c["count"]))
        .join(per_lang.select("lang", "lang_total", tasks), "lang")
        .select("lang", "term", "tasks", "lang_total", F.col("count").alias("lang_count"), F.inline("counts"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", "term", "tasks", share("count").alias("p"), share("lang_count", "lang_total").alias("q"))
    )
    characteristic = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), difference("p", "q").alias("value"))
    tiles = groups.join(per_lang.select("lang", tasks), "lang").select(
        "lang", "source", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"),
        F.when(F.col("terms") > 0, share("0")).otherwise(0).cast("long").alias("unseen"),
    )
    pairs = (
        shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "tasks").cast("int").alias("task")).groupBy("lang", "task")
        .cogroup(tiles.groupBy("lang", "task")).applyInPandas(_pair_sums, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked(pairs).withColumn("part", F.lit("pair")).select(columns).unionByName(
        ranked(characteristic, top).withColumn("part", F.lit("term")).select(columns)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return divergence(read_table(spark, data_dir, "documents"))
