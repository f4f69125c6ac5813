"""Free-text date rules on hand-built rows, including odd ones, and a
calendar sweep of the two cut-off tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillstack.functions import dates
from quillstack.plans import presets as P
from quillstack.plans.roster import clean_dates_frame

NBSP = "\u00a0"
DASH = "\u2013"

# (input, day, month, sign, tidied date)
CASES = [
    ("13 February," + NBSP + "1981", 13, "february", "aquarius", "13 February," + NBSP + "1981"),
    ("1 March, 1980", 1, "march", "pisces", "1 March, 1980"),
    ("July 31 1980", 31, "july", "leo", "July 31 1980"),
    ("July 31, 1980", None, "july", None, "July 31, 1980"),
    ("July 31", None, "july", None, "July 31"),
    ("31st July 1980", None, "july", None, "31st July 1980"),
    ("13" + NBSP + "February 1981", None, "february", None, "13" + NBSP + "February 1981"),
    (f"1 September 1979 {DASH} 31 August 1980", 1, "august", "leo", "null"),
    ("on 5 or 25 May", 25, "may", "gemini", "on 5 or 25 May"),
    ("5 june/march", 5, "march", "pisces", "5 june/march"),
    ("5 June maybe", 5, "may", "taurus", "5 June maybe"),
    ("99 March", 99, "march", "aries", "99 March"),
    ("00 March", 0, "march", "pisces", "00 March"),
    ("Late July, 1980", None, "july", None, "28 July, 1980"),
    ("6 Dec. 1928", 6, None, None, "null"),
    ("prior to 4 October 1935", 4, "october", "libra", " 4 October 1935"),
    ("4 October 1935 or earlier", 4, "october", "libra", "4 October 1935 "),
    ("c. 9 May 1970", 9, "may", "taurus", "null"),
    ("Pre 1976", None, None, None, "null"),
    ("pre-1976", None, None, None, "null"),
    ("Post 1976", None, None, None, "null"),
    ("post 1976", None, None, None, "post 1976"),
    ("10th century", None, None, None, "null"),
    ("In or before 1964", None, None, None, "null"),
    ("1979-1980", None, None, None, "1979-1980"),
    ("Later", None, None, None, "28r"),
    ("", None, None, None, ""),
    (None, None, None, None, None),
    ("  22 December 1990  ", 22, "december", "capricorn", "  22 December 1990  "),
    ("20 January", 20, "january", "aquarius", "20 January"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, Birth string")
    out = df.select(
        "i",
        dates.day_of_month("Birth").alias("day"),
        dates.month_name("Birth").alias("month"),
        dates.main_sign("Birth").alias("sign"),
    ).join(clean_dates_frame(df).withColumnRenamed("Birth", "tidied"), "i")
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0]) for c in CASES])
def test_date_rules(parsed, i):
    _, day, month, sign, tidied = CASES[i]
    row = parsed[i]
    assert (row["day"], row["month"], row["sign"], row["tidied"]) == (day, month, sign, tidied)


def test_cutoff_tables_disagree_on_exactly_four_dates(spark):
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=k) for k in range(366)]
    df = spark.createDataFrame([(d.day, d.month) for d in days], "d int, m int")
    out = df.select(
        "d", "m",
        dates.sign_of("d", "m", dates.MAIN_CUTOFFS, dates.SIGNS_LOWER).alias("v1"),
        dates.sign_of("d", "m", dates.ALTERNATE_CUTOFFS, dates.SIGNS_CAPITALISED).alias("v2"),
    ).where(F.lower("v1") != F.lower("v2"))
    got = {(r["d"], r["m"]): (r["v1"], r["v2"]) for r in out.collect()}
    assert got == {
        (20, 1): ("aquarius", "Capricorn"),
        (21, 6): ("cancer", "Gemini"),
        (23, 10): ("scorpio", "Libra"),
        (22, 11): ("sagittarius", "Scorpio"),
    }


def test_every_day_gets_a_sign_and_december_wraps(spark):
    df = spark.createDataFrame([(d, m) for m in range(1, 13) for d in range(1, 32)], "d int, m int")
    signs = df.select(dates.sign_of("d", "m").alias("s"), "d", "m")
    assert signs.where(F.col("s").isNull()).count() == 0
    assert signs.where((F.col("d") == 31) & (F.col("m") == 12)).first()["s"] == "capricorn"


def test_month_outside_range_gives_null(spark):
    df = spark.createDataFrame([(5, 0), (5, 13), (None, 3)], "d int, m int")
    assert [r[0] for r in df.select(dates.sign_of("d", "m")).collect()] == [None, None, None]


def test_vague_markers_are_literal(spark):
    df = spark.createDataFrame([("Inc. 1990",), ("a-b",), ("PRE 1990",)], "Birth string")
    out = [r[0] for r in clean_dates_frame(df).collect()]
    assert out == ["null", "a-b", "PRE 1990"]
    assert P.VAGUE_DATE_MARKERS[0] == DASH


def test_month_regex_equals_piecewise_rule(spark, sf001, odd):
    from quillstack.plans.roster import read_roster

    for folder in (sf001, odd):
        df = read_roster(spark, folder).select("Birth")
        diff = df.where(~dates.month_name("Birth").eqNullSafe(dates.month_name_by_pieces("Birth")))
        assert diff.count() == 0
    tricky = spark.createDataFrame(
        [("march,june",), ("x junejuly y",), ("decembermay",), ("a\\nmay b",), (",,may,,",), ("mayo june",)],
        "Birth string",
    )
    got = tricky.select(dates.month_name("Birth").alias("a"), dates.month_name_by_pieces("Birth").alias("b"))
    assert all(r["a"] == r["b"] for r in got.collect())


def test_disagreeing_dates_are_derived_from_the_tables():
    assert dates.disagreeing_dates(dates.MAIN_CUTOFFS, dates.ALTERNATE_CUTOFFS) == [
        (1, 20), (6, 21), (10, 23), (11, 22),
    ]
    assert dates.disagreeing_dates(dates.MAIN_CUTOFFS, dates.MAIN_CUTOFFS) == []
