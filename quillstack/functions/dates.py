"""Calendar features from free-text dates.

Birth dates arrive as hand-typed text in many shapes (``13 February, 1981``,
``July 31 1980``, ``c. 9 May 1970``, ranges, year-only...). These builders pull
out a day of the month and a month name with fixed, deliberately simple rules
and bucket the pair into a zodiac sign. Everything is a native Spark
expression: no Python runs per row and the year is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full English month names, January to December, as matched in lower-cased text.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Zodiac signs by index 0..11, starting with the sign in force on 1 January.
SIGNS_LOWER = [
    "capricorn", "aquarius", "pisces", "aries", "taurus", "gemini",
    "cancer", "leo", "virgo", "libra", "scorpio", "sagittarius",
]
SIGNS_CAPITALISED = [s.capitalize() for s in SIGNS_LOWER]

# First day of the later sign in each month, January to December.
# The main table, used for the sign feature:
MAIN_CUTOFFS = [20, 19, 21, 20, 21, 21, 23, 23, 23, 23, 22, 22]
# A second table that disagrees on 20 January, 21 June, 23 October and 22 November:
ALTERNATE_CUTOFFS = [21, 19, 21, 20, 21, 22, 23, 23, 23, 24, 23, 22]

# Day rules, tried in order on the text without outer spaces. Digits are ASCII
# and the surrounding spaces must be U+0020.
DAY_PATTERNS = [
    r"^([0-9]{1,2}) ",   # one or two digits at the start, then a space
    r" ([0-9]{2}) ",     # else the leftmost two-digit number between spaces
    r" ([0-9]) ",        # else the leftmost single digit between spaces
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_month(text: str | Column) -> Column:
    """Day of the month found in free text, as an int, or NULL.

    The first of ``DAY_PATTERNS`` that matches wins. There is no range check,
    so ``0`` and ``99`` pass. Digits touching a comma, letter or non-breaking
    space do not count (``July 31, 1980`` has no day).
    """
    b = F.trim(_col(text))
    found = [F.nullif(F.regexp_extract(b, p, 1), F.lit("")) for p in DAY_PATTERNS]
    return F.coalesce(*found).try_cast("int")


# The last space- or comma-delimited token of the text that contains a month
# name. The greedy prefix makes the match start as late as possible.
_LAST_MONTH_TOKEN = (
    r"(?s).*(?:^|[ ,])([^ ,]*(?:" + "|".join(MONTH_NAMES) + r")[^ ,]*)"
)


def last_month_token(text: str | Column) -> Column:
    """The last space- or comma-delimited piece of the lower-cased text that
    contains a month name; the empty string when none does."""
    return F.regexp_extract(F.lower(F.trim(_col(text))), _LAST_MONTH_TOKEN, 1)


def month_of_token(piece: str | Column) -> Column:
    """Calendar number of the first month, in calendar order, whose name the
    piece contains; NULL when none."""
    p = _col(piece)
    out = None
    for number, m in enumerate(MONTH_NAMES, start=1):
        out = (F.when if out is None else out.when)(F.contains(p, F.lit(m)), F.lit(number))
    return out


def month_name(text: str | Column) -> Column:
    """Lower-case English month name found in free text, or NULL.

    The text is lower-cased and split at spaces and commas. Each piece maps to
    the first month, in calendar order, whose full name it contains (so
    ``maybe`` is May and ``Dec.`` is nothing); the result is the month of the
    last piece that has one. A range therefore yields the month of its end.

    One regular expression finds that last piece and a ``CASE`` in calendar
    order names its month, both inside generated code.
    """
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.get(names, month_of_token(last_month_token(text)) - 1)


def month_name_by_pieces(text: str | Column) -> Column:
    """``month_name`` written as array functions over the split pieces: the
    same rule, stated piece by piece (slower; kept as the executable
    statement of the rule)."""
    pieces = F.split(F.lower(F.trim(_col(text))), "[ ,]")
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    per_piece = F.transform(
        pieces, lambda p: F.get(F.filter(names, lambda m: F.contains(p, m)), 0)
    )
    found = F.filter(per_piece, lambda m: m.isNotNull())
    return F.try_element_at(found, F.lit(-1))


def month_number(name: str | Column) -> Column:
    """Calendar number 1..12 of a lower-case month name, NULL otherwise."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    pos = F.array_position(names, _col(name))
    return F.when(pos > 0, pos.cast("int"))


def sign_of(
    day: str | Column,
    month: str | Column,
    cutoffs: Sequence[int] = MAIN_CUTOFFS,
    labels: Sequence[str] = SIGNS_LOWER,
) -> Column:
    """Zodiac sign of a (day, month number) pair.

    The sign index is ``(month - 1 + (1 if day >= cutoff[month] else 0)) % 12``
    into ``labels``. NULL when either part is NULL or the month is outside
    1..12; the day has no range check.
    """
    d, m = _col(day), _col(month)
    cut = F.get(F.array(*[F.lit(c) for c in cutoffs]), m - 1)
    later = F.when(d >= cut, F.lit(1)).otherwise(F.lit(0))
    index = F.pmod(m - 1 + later, F.lit(12))
    label = F.get(F.array(*[F.lit(s) for s in labels]), index)
    return F.when(d.isNotNull() & m.between(1, 12), label)


def disagreeing_dates(cutoffs_a: Sequence[int], cutoffs_b: Sequence[int]) -> list[tuple[int, int]]:
    """Every (month, day) the two cut-off tables bucket into different signs.

    Days found in text have at most two digits, so days 0..99 cover every
    case; a pair disagrees when exactly one table says the later sign began.
    """
    return [
        (m, d)
        for m in range(1, 13)
        for d in range(100)
        if (d >= cutoffs_a[m - 1]) != (d >= cutoffs_b[m - 1])
    ]


def sign_from_text(
    text: str | Column,
    cutoffs: Sequence[int] = MAIN_CUTOFFS,
    labels: Sequence[str] = SIGNS_LOWER,
) -> Column:
    """Zodiac sign of a free-text date: ``day_of_month`` and ``month_name``
    bucketed by ``cutoffs`` into ``labels``; NULL when either part is missing."""
    return sign_of(day_of_month(text), month_of_token(last_month_token(text)), cutoffs, labels)


def with_sign(
    df: DataFrame,
    text: str,
    name: str,
    cutoffs: Sequence[int] = MAIN_CUTOFFS,
    labels: Sequence[str] = SIGNS_LOWER,
) -> DataFrame:
    """Add the sign of free-text column ``text`` as ``name``.

    Day and month are parsed once in their own projection, then bucketed, so
    the parse is not repeated inside the bucketing expression.
    """
    keep = [F.col(c) for c in df.columns if c != name]
    parsed = df.select(*keep, day_of_month(text).alias("_sign_day"), last_month_token(text).alias("_sign_piece"))
    return parsed.select(
        *keep, sign_of("_sign_day", month_of_token("_sign_piece"), cutoffs, labels).alias(name)
    )


def main_sign(text: str | Column) -> Column:
    """Lower-case sign from the main cut-off table."""
    return sign_from_text(text, MAIN_CUTOFFS, SIGNS_LOWER)


def alternate_sign(text: str | Column) -> Column:
    """Capitalised sign from the alternate cut-off table."""
    return sign_from_text(text, ALTERNATE_CUTOFFS, SIGNS_CAPITALISED)
