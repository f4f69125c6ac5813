"""First and last day that a free-text date can mean, in native expressions.

A text names one date or two (``1870-1871``, ``between 10 August and 2 March 1918``), with words that
move or open its ends:

- a missing day or month leaves the whole month or year; ``early``, ``mid`` and ``late`` a third of a month;
- a day that its month lacks (``31 April 1950``) leaves the month;
- ``19th century`` is 1801 to 1900;
- ``pre``, ``prior to`` and ``before`` end the range on the day before the date, ``or earlier`` and ``in or before``
  on its last day, and nothing bounds the start; ``post`` and ``after`` begin on the day after it, and nothing bounds the end;
- ``c.`` and ``circa`` allow a year either way;
- the first of two dates takes a missing month or year from the second. If it would then come later, it lies a year earlier.

A date without a year means no range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.functions.dates import MONTH_NAMES

_BETWEEN = r"\s*–\s*|\s+-\s+|(?<=\d{4})-(?=\d{4})|\s+and\s+|(?<!prior)\s+to\s+(?=\d|[a-z]+ \d)"
_MONTH = "|".join(m[:3] for m in MONTH_NAMES)
_THIRDS = {"early": (1, 10), "mid": (11, 20), "late": (21, 31)}


def _found(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _parts(text: Column) -> Column:
    """Century, year, month, day and third of a month named in a text."""
    month = F.array_position(F.array(*(F.lit(m[:3]) for m in MONTH_NAMES)), _found(text, rf"\b({_MONTH})[a-z]*\b"))
    return F.struct(
        _found(text, r"\b(\d{1,2})(?:st|nd|rd|th)? century").cast("int").alias("century"),
        _found(text, r"\b(\d{4})\b").cast("int").alias("year"),
        month.cast("int").alias("month"),
        _found(text, r"\b(\d{1,2})(?:st|nd|rd|th)?\b(?! century)").cast("int").alias("day"),
        _found(text, rf"\b({'|'.join(_THIRDS)})\b").alias("third"),
    )


def _days(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _range(part: str, year: Column, month: Column) -> Column:
    """First and last day of one named date; ``year`` and ``month`` stand in for missing ones."""
    century, day, third = (F.col(f"{part}.{c}") for c in ("century", "day", "third"))
    start = F.make_date(year, F.coalesce(month, F.lit(1)), F.lit(1))
    length = F.dayofmonth(F.last_day(start))
    first = F.when(day.between(1, length), day)
    last = first
    for word, (a, b) in _THIRDS.items():
        first = F.when(day.isNull() & (third == word), F.lit(a)).otherwise(first)
        last = F.when(day.isNull() & (third == word), F.least(F.lit(b), length)).otherwise(last)
    of_month = _days(F.date_add(start, F.coalesce(first, F.lit(1)) - 1), F.date_add(start, F.coalesce(last, length) - 1))
    return (
        F.when(century > 0, _days(F.make_date(century * 100 - 99, F.lit(1), F.lit(1)), F.make_date(century * 100, F.lit(12), F.lit(31))))
        .when(year.isNull(), F.lit(None))
        .when(month.isNull(), _days(start, F.make_date(year, F.lit(12), F.lit(31))))
        .otherwise(of_month)
    )


def with_date_range(df: DataFrame, text: str, first: str, last: str) -> DataFrame:
    """Add the first and last day that column ``text`` can mean; an open end, or a text without a year, gives NULL."""
    tidy = F.trim(F.regexp_replace(F.lower(text), r"[\s\x{A0}]+", " "))
    named = F.split(F.regexp_replace(tidy, r"^between ", ""), _BETWEEN, 2)
    parsed = df.select("*", tidy.alias("_tidy"), _parts(F.get(named, F.lit(0))).alias("_a"), _parts(F.get(named, F.lit(1))).alias("_b"))
    year, month = F.coalesce("_a.year", "_b.year"), F.coalesce("_a.month", F.when(F.col("_a.day").isNotNull(), F.col("_b.month")))
    ranges = parsed.select("*", _range("_a", year, month).alias("_from"), _range("_b", F.col("_b.year"), F.col("_b.month")).alias("_to"))
    borrowed = F.col("_a.year").isNull() & (F.col("_from.first") > F.col("_to.last"))
    start = F.when(borrowed, F.add_months("_from.first", -12)).otherwise(F.col("_from.first"))
    end = F.coalesce("_to.last", "_from.last")

    def says(pattern: str) -> Column:
        return F.col("_tidy").rlike(pattern)

    up_to, before, after, about = says(r"\bor earlier\b|\b(in|on) or before\b"), says(r"\b(pre|prior to|before)\b"), says(r"\b(post|after)\b"), says(r"^(c\.|ca\.|circa\b)")
    earliest = F.when(up_to | before, None).when(after, F.date_add(end, 1)).when(about, F.add_months(start, -12)).otherwise(start)
    latest = F.when(up_to, end).when(before, F.date_sub(start, 1)).when(after, None).when(about, F.add_months(end, 12)).otherwise(end)
    return ranges.select(*(F.col(c) for c in df.columns if c not in (first, last)), earliest.alias(first), latest.alias(last))
