"""Streams resume after a stop without losing or repeating rows, and end
equal to their batch jobs."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from quillstack.plans import dialogue, roster
from quillstack.streaming import jobs


def split_table(src: str, parts: int) -> list[str]:
    """Write a delivered table as ``parts`` Parquet files in a new folder of
    its own; returns the files in order (not yet all visible to a stream)."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="quillstack-stream-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def stage(files: list[str], visible: int) -> str:
    """Folder where the first ``visible`` files have landed."""
    folder = os.path.dirname(files[0])
    for i, f in enumerate(files):
        hidden = os.path.join(folder, "_" + os.path.basename(f))
        if i < visible and os.path.exists(hidden):
            os.rename(hidden, f)
        elif i >= visible and os.path.exists(f):
            os.rename(f, hidden)
    return folder


def test_ingest_resumes_without_loss_or_repeats(spark, odd):
    files = split_table(os.path.join(odd, "roster.parquet"), 4)
    from quillstack.sources.files import TABLE_SCHEMAS

    folder = stage(files, 2)
    jobs.append_stream(spark, folder, TABLE_SCHEMAS["roster"], roster.clean_entities_frame, "t_ingest", 1)
    folder = stage(files, 4)
    name = jobs.append_stream(spark, folder, TABLE_SCHEMAS["roster"], roster.clean_entities_frame, "t_ingest", 1)
    name2 = jobs.append_stream(spark, folder, TABLE_SCHEMAS["roster"], roster.clean_entities_frame, "t_ingest", 1)
    assert name == name2
    assert rows_of(spark.table(name)) == rows_of(roster.clean_entities(spark, odd))


def test_windowed_counts_match_batch(spark, sf001):
    from conftest import sql_rows

    got = rows_of(jobs.score_requests_windowed(spark, sf001))
    assert got == sql_rows(sf001, jobs.WINDOW_COUNTS_SQL)


def test_roster_update_stream_matches_batch_merge(spark, odd):
    from conftest import sql_rows
    from quillstack.plans import updates

    got = rows_of(jobs.roster_updates_stream(spark, odd))
    assert got == sql_rows(odd, updates.MERGED_ROSTER_SQL)


def test_windowed_counts_resume_across_runs(spark, sf001):
    from conftest import sql_rows

    files = split_table(os.path.join(sf001, "score_requests.parquet"), 4)
    folder = stage(files, 2)
    jobs.windowed_call_counts(spark, folder, max_files_per_trigger=1)
    folder = stage(files, 4)
    got = rows_of(jobs.windowed_call_counts(spark, folder, max_files_per_trigger=1))
    assert got == sql_rows(sf001, jobs.WINDOW_COUNTS_SQL)


def test_mention_report_resumes_with_running_totals(spark, odd):
    files = split_table(os.path.join(odd, "script_lines.parquet"), 4)
    folder = stage(files, 1)
    first = rows_of(jobs.speaker_mentions_stream(spark, folder, max_files_per_trigger=1))
    assert first  # a report is published after the first landing
    folder = stage(files, 4)
    got = rows_of(jobs.speaker_mentions_stream(spark, folder, max_files_per_trigger=2))
    assert got == rows_of(dialogue.mention_report(spark, odd))
    again = rows_of(jobs.speaker_mentions_stream(spark, folder))
    assert again == got


def test_roster_corrections_in_any_arrival_order(spark, odd):
    from conftest import sql_rows
    from quillstack.plans import updates
    from quillstack.sources.files import read_table

    files = list(reversed(split_table(os.path.join(odd, "roster_updates.parquet"), 4)))
    roster_rows = read_table(spark, odd, "roster")
    folder = stage(files, 2)
    jobs.roster_versions_stream(spark, folder, roster_rows, max_files_per_trigger=1)
    folder = stage(files, 4)
    got = rows_of(jobs.roster_versions_stream(spark, folder, roster_rows, max_files_per_trigger=1))
    assert got == sql_rows(odd, updates.MERGED_ROSTER_SQL)


def test_scorer_error_stops_the_scoring_stream(spark, sf001):
    from quillstack.operators import scoring
    from quillstack.plans import presets as P
    from quillstack.sources.files import TABLE_SCHEMAS

    def broken(features):
        raise RuntimeError("model unavailable")

    def score(rows):
        return scoring.batch_score(roster.clean_for_scoring_frame(rows), broken, P.PAYLOAD_FIELDS, ["Name"])

    folder = stage(split_table(os.path.join(sf001, "roster_holdout.parquet"), 2), 2)
    with pytest.raises(Exception, match="model unavailable"):
        jobs.append_stream(spark, folder, TABLE_SCHEMAS["roster_holdout"], score, "t_broken_scorer")


def test_windowed_counts_in_reverse_order_of_arrival(spark, sf001):
    from conftest import sql_rows

    files = list(reversed(split_table(os.path.join(sf001, "score_requests.parquet"), 4)))
    jobs.windowed_call_counts(spark, stage(files, 1), max_files_per_trigger=1)
    jobs.windowed_call_counts(spark, stage(files, 3), max_files_per_trigger=1)
    got = rows_of(jobs.windowed_call_counts(spark, stage(files, 4), max_files_per_trigger=1))
    assert got == sql_rows(sf001, jobs.WINDOW_COUNTS_SQL)


APPLICATION = """
import sys
from pyspark.sql import SparkSession
from quillstack.streaming import jobs
data, home = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.warehouse.dir", home + "/warehouse")
         .config("spark.checkpoint.dir", home + "/checkpoints").getOrCreate())
for name in ("roster_stream_ingest", "holdout_scoring_stream", "mention_report_stream", "score_requests_windowed", "roster_updates_stream"):
    getattr(jobs, name)(spark, data).write.mode("overwrite").parquet(f"{home}/results/{name}")
"""


def test_output_without_progress_fails(spark, sf001):
    source = os.path.join(sf001, "score_requests.parquet")
    table, _ = jobs._names(spark, "t_lost", source)
    location = jobs.catalog.table_location(spark, jobs.NAMESPACE, table)
    spark.range(1).write.parquet(f"{location}/batch=0")
    with pytest.raises(jobs.LostProgressError):
        jobs.reduce_stream(spark, source, jobs.TABLE_SCHEMAS["score_requests"], lambda df: df, "t_lost")
