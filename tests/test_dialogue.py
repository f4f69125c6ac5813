"""Mention counting laws, the delimited multi-file reader and top-k."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from quillstack.plans import dialogue
from quillstack.sources.files import MissingColumnsError, read_delimited, read_delimited_corpus


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "script string, line_no long, Character string, Sentence string")


def test_mentions_count_lines_not_occurrences(spark):
    df = lines_df(spark, [
        ("a", 1, "ANA", "Ashcombes! ASHCOMBE beat Corvelle"),
        ("a", 2, " ana ", "nothing here"),
        ("b", 1, "Bo", None),
        ("b", 2, None, "dunmarrow's"),
        ("b", 3, None, "Dunmarrow"),
    ])
    got = {r["Character"]: tuple(r[c] for c in ("cnt_A", "cnt_B", "cnt_C", "cnt_D"))
           for r in dialogue.mention_report_frame(df).collect()}
    assert got == {"ana": (1, 0, 1, 0), None: (0, 0, 0, 2)}


def test_counts_do_not_depend_on_file_split(spark):
    rows = [("s", i, f"P{i % 3}", "corvelle ashcombe" if i % 2 else "brackenridge") for i in range(30)]
    whole = dialogue.mention_report_frame(lines_df(spark, rows))
    parts = [lines_df(spark, rows[:7]), lines_df(spark, rows[7:19]), lines_df(spark, rows[19:])]
    assert rows_of(whole) == rows_of(dialogue.mention_report_per_file(parts))


def test_mention_report_is_one_shuffle(spark, sf001):
    plan = dialogue.mention_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_delimited_corpus_reads_all_files_and_keeps_source(spark):
    folder = tempfile.mkdtemp(prefix="quillstack-csv-")
    texts = {
        "one.csv": 'Character;Sentence\nANA;"Hello\nCorvelle"\n Bo ;plain\n',
        "two.csv": "Character;Sentence\nana;ashcombe\n",
    }
    paths = []
    for name, body in texts.items():
        p = os.path.join(folder, name)
        with open(p, "w", encoding="utf-8") as fh:
            fh.write(body)
        paths.append(p)
    corpus = read_delimited_corpus(spark, paths, ["Character", "Sentence"])
    got = sorted((r["Character"], r["Sentence"], os.path.basename(r["source_file"])) for r in corpus.collect())
    assert got == [(" Bo ", "plain", "one.csv"), ("ANA", "Hello\nCorvelle", "one.csv"), ("ana", "ashcombe", "two.csv")]
    report = {r["Character"]: (r["cnt_A"], r["cnt_C"]) for r in dialogue.mention_report_from_files(spark, paths).collect()}
    assert report == {"ana": (1, 1)}


def test_delimited_file_of_another_shape_fails(spark):
    folder = tempfile.mkdtemp(prefix="quillstack-csv-")
    good = os.path.join(folder, "good.csv")
    bad = os.path.join(folder, "bad.csv")
    with open(good, "w") as fh:
        fh.write("Character;Sentence\nA;b\n")
    with open(bad, "w") as fh:
        fh.write("Character;Words\nA;b\n")
    with pytest.raises(Exception):
        read_delimited_corpus(spark, [good, bad], ["Character", "Sentence"]).collect()


def test_delimited_reader_keeps_padding_and_checks_header(spark):
    folder = tempfile.mkdtemp(prefix="quillstack-csv-")
    p = os.path.join(folder, "roster.csv")
    with open(p, "w") as fh:
        fh.write("Name;House\n Ann ; Corvelle\n")
    df = read_delimited(spark, p)
    assert df.collect()[0].asDict() == {"Name": " Ann ", "House": " Corvelle"}
    with pytest.raises(MissingColumnsError):
        read_delimited(spark, p, required=["Name", "Wand"])


def test_top_speakers_ranks_and_ties(spark):
    rows = [("s", i, c, "x") for i, c in enumerate(["b", "B ", "a", "A", "c", None, None, None])]
    out = dialogue.counts.top_n(
        dialogue.counts.count_by_keys(
            dialogue.speaker_lines(lines_df(spark, rows)).where(F.col("Character").isNotNull()), ["Character"], "lines"
        ), "Character", "lines", 2,
    )
    assert [(r["Character"], r["lines"], r["rank"]) for r in out.orderBy("rank").collect()] == [("a", 2, 1), ("b", 2, 2)]


def test_parquet_delivery_missing_a_required_column_fails(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from quillstack.plans import roster

    folder = tempfile.mkdtemp(prefix="quillstack-parquet-")
    cols = [c for c in ["Id", "Name", "Gender", "House", "Patronus", "Species", "Blood_status", "Loyalty",
                        "Skills", "Birth", "Eye_colour"]]
    pq.write_table(pa.table({c: ["x"] for c in cols}), os.path.join(folder, "roster.parquet"))
    with pytest.raises(MissingColumnsError, match="Wand"):
        roster.roster_read(spark, folder)
    lines = pa.table({"script": ["s"], "line_no": [1], "Character": ["a"]})
    pq.write_table(lines, os.path.join(folder, "script_lines.parquet"))
    with pytest.raises(MissingColumnsError, match="Sentence"):
        dialogue.script_files_read(spark, folder)


def test_delimited_writer_and_reader_round_trip_odd_values(spark):
    from pyspark.sql import types as T

    from quillstack.sources.files import write_delimited

    # Made-up values chosen to stress the format.
    rows = [("1", ""), ("2", None), ("3", ' a "quoted" ; value '), ("4", "two\nlines"), ("5", "nbsp "), ("6", ";")]
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
    folder = tempfile.mkdtemp(prefix="quillstack-csv-")
    write_delimited(spark.createDataFrame(rows, schema), os.path.join(folder, "t"))
    back = read_delimited(spark, os.path.join(folder, "t"), schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
