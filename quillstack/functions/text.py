"""Text column builders.

Trimming here is Spark's ``trim``: it removes leading and trailing U+0020
spaces only, so tabs, newlines and non-breaking spaces (U+00A0) survive.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def fold_key(c: str | Column) -> Column:
    """Grouping key of a hand-typed name: outer spaces removed, then lower-cased.
    Inner spaces, tabs and non-breaking spaces are kept; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def is_one_of(c: str | Column, values: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; NULL is never a member."""
    return _col(c).isin(list(values))


def contains_any(c: str | Column, needles: Iterable[str]) -> Column:
    """True when the value contains any needle as a literal, case-sensitive
    substring (no pattern characters); NULL when the value is NULL."""
    col = _col(c)
    out = None
    for n in needles:
        term = F.contains(col, F.lit(n))
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def null_markers(c: str | Column, markers: Iterable[str]) -> Column:
    """NULL where the value is exactly one of ``markers`` (case-sensitive)."""
    col = _col(c)
    return F.when(~col.isin(list(markers)), col)


def markers_as(c: str | Column, markers: Iterable[str], placeholder: str) -> Column:
    """``placeholder`` where the value is exactly one of ``markers``; a real
    NULL stays NULL."""
    col = _col(c)
    return F.when(col.isin(list(markers)), F.lit(placeholder)).otherwise(col)


def override_where(key: str | Column, target: str | Column, mapping: Mapping[str, str]) -> Column:
    """``target``, replaced by the mapped value where ``key`` equals a mapped
    key exactly (whatever the old value, NULL included)."""
    out = _col(target)
    k = _col(key)
    for old, new in mapping.items():
        out = F.when(k == F.lit(old), F.lit(new)).otherwise(out)
    return out


def replace_literals(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal find-and-replace rules in order; each replaces every
    occurrence, ignoring word boundaries. NULL stays NULL."""
    col = _col(c)
    for old, new in rules:
        col = F.replace(col, F.lit(old), F.lit(new))
    return col


def mask_if_contains(c: str | Column, needles: Iterable[str], placeholder: str) -> Column:
    """Replace the value with ``placeholder`` when it contains any needle."""
    col = _col(c)
    return F.when(contains_any(col, needles), F.lit(placeholder)).otherwise(col)


def mention_flags(text: str | Column, keywords: Mapping[str, str]) -> dict[str, Column]:
    """One 0/1 column per keyword: whether the lower-cased text contains it.

    A line counts at most once per keyword however often it names it; a NULL
    text mentions nothing. Keywords must be given lower-case.
    """
    lowered = F.lower(_col(text))
    return {
        alias: F.when(F.contains(lowered, F.lit(word)), F.lit(1)).otherwise(F.lit(0))
        for alias, word in keywords.items()
    }


def split_list(c: str | Column, separator_pattern: str) -> Column:
    """Split a delimited list into trimmed, non-empty items; NULL gives an
    empty array."""
    items = F.transform(F.split(_col(c), separator_pattern), lambda x: F.trim(x))
    return F.coalesce(F.filter(items, lambda x: F.length(x) > 0), F.array().cast("array<string>"))
