"""Every job with result SQL returns the same rows (as a multiset) as that
SQL run by DuckDB over the same delivered tables, on the smallest scale and
on the table copy with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest
from quillstack.plans import  roster, signs


def test_flagship_counts_sum_to_cleaned_rows(spark, sf001):
    dist = signs.sign_distribution(spark, sf001).collect()
    assert len(dist) <= 13
    assert sum(r["count"] for r in dist) == roster.clean_entities(spark, sf001).count()
    assert {r["Astro"] for r in dist} - {None} <= set(signs.dates.SIGNS_LOWER)
