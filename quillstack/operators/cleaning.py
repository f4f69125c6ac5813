"""Rule-based cleaning operators.

Each operator is a lazy ``DataFrame -> DataFrame`` step; chains of them
collapse into one projection (and one filter) in the optimised plan, so a
whole cleaning recipe runs inside the scan's stage with no shuffle. Rules are
applied in the order the caller chains them: several rules look at values
another rule changes, so order is part of their meaning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstack.functions import text


def filter_allowlist(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly, as stored:
    case and spaces count and NULL is dropped. Pushed down to the scan."""
    return df.where(text.is_one_of(column, values))


def filter_rejected(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """The complement of ``filter_allowlist``: rows it drops, NULLs included."""
    return df.where(F.coalesce(~text.is_one_of(column, values), F.lit(True)))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project onto ``columns`` in the given order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping their position and values."""
    return df.withColumnsRenamed(dict(mapping))


def trim_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from string columns (all string
    columns by default). Idempotent."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    ]
    return df.withColumns({c: text.strip_spaces(c) for c in targets})


def override_by_key(df: DataFrame, key: str, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Set ``column`` to a fixed value on rows whose ``key`` equals a mapped
    key exactly (whatever the old value, NULL included)."""
    return df.withColumn(column, text.override_where(key, column, mapping))


def markers_to_null(df: DataFrame, columns: Sequence[str], markers: Iterable[str]) -> DataFrame:
    """Turn whole-value, case-sensitive ``markers`` into NULL in ``columns``."""
    values = list(markers)
    return df.withColumns({c: text.null_markers(c, values) for c in columns})


def markers_to_placeholder(
    df: DataFrame, columns: Sequence[str], markers: Iterable[str], placeholder: str
) -> DataFrame:
    """Replace whole-value ``markers`` by the string ``placeholder``; a real
    NULL stays NULL, so the result can hold both."""
    values = list(markers)
    return df.withColumns({c: text.markers_as(c, values, placeholder) for c in columns})


def null_when(df: DataFrame, column: str, conditions: Mapping[str, Iterable[str]]) -> DataFrame:
    """Set ``column`` to NULL where any listed column holds one of its listed
    values exactly. A NULL never meets a condition."""
    fire: Column = F.lit(False)
    for c, values in conditions.items():
        fire = fire | F.coalesce(text.is_one_of(c, values), F.lit(False))
    return df.withColumn(column, F.when(~fire, F.col(column)))


def rewrite_text(df: DataFrame, column: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply ordered literal rewrites to ``column``; nothing is trimmed after."""
    return df.withColumn(column, text.replace_literals(column, rules))


def mask_values_containing(df: DataFrame, column: str, needles: Iterable[str], placeholder: str) -> DataFrame:
    """Replace a value containing any needle with ``placeholder``."""
    return df.withColumn(column, text.mask_if_contains(column, needles, placeholder))


def normalize_key(df: DataFrame, column: str) -> DataFrame:
    """Fold outer spaces and case of ``column`` so spellings group together."""
    return df.withColumn(column, text.fold_key(column))


def drop_repeats(df: DataFrame) -> DataFrame:
    """Keep one copy of each repeated row (rows equal in every column, NULLs
    comparing equal).

    A hash aggregation keyed by the whole row: each task drops its own
    repeats before the shuffle, and nothing is sorted. (Keeping the first row
    per key instead would need a sort-based aggregation, because the other
    columns would sit in variable-width aggregation buffers.)
    """
    return df.distinct()
