"""Ranges of free-text dates: one made-up text per rule, and all stored births."""

from __future__ import annotations

import calendar
import datetime as dt
import os
import re

import pytest
from conftest import data_root

from quillstack.functions.date_ranges import with_date_range
from quillstack.plans import births

CASES = {
    "13 February, 1981": ("1981-02-13", "1981-02-13"), "July 31 1980": ("1980-07-31", "1980-07-31"), " 2th April, 1963 ": ("1963-04-02", "1963-04-02"),
    "6 Dec. 1928": ("1928-12-06", "1928-12-06"), "10 december 1892": ("1892-12-10", "1892-12-10"), "10 May. 1965": ("1965-05-10", "1965-05-10"),
    "29 february 1881": ("1881-02-01", "1881-02-28"), "1870": ("1870-01-01", "1870-12-31"), "May 1870": ("1870-05-01", "1870-05-31"),
    "Late February, 1980": ("1980-02-21", "1980-02-29"), "early May 1900": ("1900-05-01", "1900-05-10"), "19th century": ("1801-01-01", "1900-12-31"),
    "1870-1871": ("1870-01-01", "1871-12-31"), "10 April 1897 – 10 November 1898": ("1897-04-10", "1898-11-10"), "2 – 5 May 1900": ("1900-05-02", "1900-05-05"),
    "between 10 August and 2 March 1918": ("1917-08-10", "1918-03-02"), "between 1 April and 2 November 1934": ("1934-04-01", "1934-11-02"),
    "Pre 1976": (None, "1975-12-31"), "pre-1976": (None, "1975-12-31"), "prior to 1 April 1946": (None, "1946-03-31"), "In or before 1870": (None, "1870-12-31"),
    "9 October 1910 or earlier": (None, "1910-10-09"), "Post 1870": ("1871-01-01", None), "c. 9 May 1970": ("1969-05-09", "1971-05-09"),
    "10 April 1901, probably": ("1901-04-10", "1901-04-10"), "April 10": (None, None), "Later": (None, None), "": (None, None), None: (None, None), "00 May 1900": ("1900-05-01", "1900-05-31"),
}


def test_each_rule(spark):
    df = with_date_range(spark.createDataFrame([(t,) for t in CASES], "Birth string"), "Birth", "a", "b")
    found = {r["Birth"]: tuple(d and d.isoformat() for d in (r["a"], r["b"])) for r in df.collect()}
    assert found == CASES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_births(spark, folder):
    df = births.birth_date_ranges(spark, os.path.join(data_root(), folder))
    assert "EvalPython" not in df._jdf.queryExecution().executedPlan().toString()
    months, plain = list(calendar.month_name), 0
    for row in df.collect():
        text, first, last = row["Birth"], row["earliest"], row["latest"]
        assert first is None or last is None or first <= last, row
        assert (first or last) or not re.search(r"\d{4}|century", text or ""), row
        date = re.fullmatch(r" *(\d+)[ \xa0]([A-Z][a-z]+),?[ \xa0](\d{4}) *", text or "")
        if date and date[2] in months:
            day = dt.date(int(date[3]), months.index(date[2]), 1)
            if int(date[1]) <= calendar.monthrange(day.year, day.month)[1]:
                plain += 1
                assert first == last == day.replace(day=int(date[1])), row
    assert plain > 50
