"""The date rules stated again in plain Python, compared with the Spark
expressions on generated strings built from digits, spaces, commas,
non-breaking spaces and month-name fragments."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quillstack.functions import dates

PIECES = [" ", " ", ",", " ", "1", "2", "9", "0", "31", "05", "march", "May", "june/", "Dec.", "maybe",
          "AUGUST", "x", "-", "–", "septembers", "januaryfebruary"]


def day_rule(text):
    if text is None:
        return None
    b = text.strip(" ")
    for pattern, anchored in ((r"([0-9]{1,2}) ", True), (r" ([0-9]{2}) ", False), (r" ([0-9]) ", False)):
        m = re.match(pattern, b) if anchored else re.search(pattern, b)
        if m:
            return int(m.group(1))
    return None


def month_rule(text):
    if text is None:
        return None
    found = None
    for piece in re.split(r"[ ,]", text.strip(" ").lower()):
        for name in dates.MONTH_NAMES:
            if name in piece:
                found = name
                break
    return found


def sign_rule(text):
    d, m = day_rule(text), month_rule(text)
    if d is None or m is None:
        return None
    n = dates.MONTH_NAMES.index(m) + 1
    return dates.SIGNS_LOWER[(n - 1 + (1 if d >= dates.MAIN_CUTOFFS[n - 1] else 0)) % 12]


texts = st.lists(st.sampled_from(PIECES), max_size=9).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40))
def test_spark_rules_equal_plain_rules(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = df.select(
        "i", dates.day_of_month("t").alias("d"), dates.month_name("t").alias("m"), dates.main_sign("t").alias("s")
    ).collect()
    for row in got:
        t = batch[row["i"]]
        assert (row["d"], row["m"], row["s"]) == (day_rule(t), month_rule(t), sign_rule(t)), t
