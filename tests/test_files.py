"""Tables delivered as several files."""

from __future__ import annotations

import datetime as dt

import pytest

from quillstack.sources.files import TABLE_SCHEMAS, MissingColumnsError, read_table

ROWS = {
    "script_lines": [("one", 1, "Ana", "hello"), ("one", 2, None, None)],
    "score_requests": [(1, "Ana", "v1", dt.datetime(2024, 1, 1), None, 200, "[]", None)],
}


@pytest.mark.parametrize(("table", "column"), [
    ("script_lines", "Sentence"), ("script_lines", "line_no"), ("score_requests", "received_at"), ("score_requests", "status_code"),
])
def test_every_file_of_a_table_must_have_the_required_columns(spark, tmp_path, table, column):
    path = str(tmp_path / f"{table}.parquet")
    rows = spark.createDataFrame(ROWS[table], TABLE_SCHEMAS[table]).coalesce(1)
    for _ in range(3):
        rows.write.mode("append").parquet(path)
    assert read_table(spark, str(tmp_path), table).count() == 3 * len(ROWS[table])
    rows.drop(column).write.mode("append").parquet(path)
    with pytest.raises(MissingColumnsError, match=column):
        read_table(spark, str(tmp_path), table)
