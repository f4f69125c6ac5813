"""Structured Streaming versions of the roster, dialogue and scoring jobs.

Every job reads its table as a file stream with a declared schema and keeps its
progress under the cluster's ``spark.checkpoint.dir``, at a path that stays the
same when the application restarts.

- Append jobs (cleaned roster ingest, held-out scoring) use the Parquet file
  sink, whose commit log makes each micro-batch land exactly once.
- The other jobs reduce each micro-batch to partial results (counts per key, or
  the newest row per key), written to a folder named after the batch. A replayed
  batch replaces its own folder. Partial results combine in any order, so the
  published result covers every row that has arrived, however late, and no
  running state is kept.

The jobs run with the ``availableNow`` trigger: they process everything that
has landed, in as many micro-batches as ``max_files_per_trigger`` asks for,
and stop. Run them on a schedule, or swap in a processing-time trigger.
Output tables and progress are named after a digest of the source path, so
two sources never share either. A job whose output exists without its progress
fails instead of counting rows twice or skipping them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quillstack.functions import text
from quillstack.operators import scoring
from quillstack.plans import presets as P
from quillstack.plans.roster import clean_entities_frame, clean_for_scoring_frame
from quillstack.plans.scoring import DEFAULT_SCORER
from quillstack.plans.updates import ORDER, newest_updates, roster_as_versions
from quillstack.sources import catalog
from quillstack.sources.files import TABLE_SCHEMAS, read_table, stream_path, table_path

NAMESPACE = "streams"


class LostProgressError(RuntimeError):
    """A stream's output exists, but not the record of what it has read."""


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files landing at ``path`` (a folder, or one
    delivered file), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _names(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(output table name, progress folder) of a job over one source."""
    table = f"{job}_{catalog.input_digest(job, source)}"
    return table, f"{catalog.checkpoint_root(spark)}/streams/{table}"


def _require_progress(spark: SparkSession, location: str, progress: str) -> None:
    if catalog.path_exists(spark, location) and not catalog.path_exists(spark, f"{progress}/metadata"):
        raise LostProgressError(f"{location} holds results, but {progress} has no progress; restore it or move the results away")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish; re-raise its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure


def _register(spark: SparkSession, table: str, location: str) -> None:
    catalog.ensure_namespace(spark, NAMESPACE)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog.qualified(NAMESPACE, table)} USING parquet LOCATION '{location}'"
    )
    spark.catalog.refreshTable(f"{NAMESPACE}.{table}")


def append_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    transform: Callable[[DataFrame], DataFrame],
    job: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Stream ``source`` through ``transform`` and append the rows to a
    published table through the exactly-once file sink. Returns the table."""
    table, checkpoint = _names(spark, job, source)
    location = catalog.table_location(spark, NAMESPACE, table)
    _require_progress(spark, location, checkpoint)
    stream = transform(read_stream(spark, source, schema, max_files_per_trigger))
    query = (
        stream.writeStream.format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    _register(spark, table, location)
    return catalog.qualified(NAMESPACE, table)


def roster_stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean roster rows as they land and append them to a published table."""
    source = table_path(data_dir, "roster")
    name = append_stream(
        spark, source, TABLE_SCHEMAS["roster"], clean_entities_frame, "roster_clean", max_files_per_trigger
    )
    return spark.table(name)


def holdout_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    scorer: scoring.Scorer | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean and score held-out rows as they land; append (Name, prediction).
    A scorer error fails the micro-batch and stops the stream."""
    source = table_path(data_dir, "roster_holdout")

    def score(rows: DataFrame) -> DataFrame:
        return scoring.batch_score(clean_for_scoring_frame(rows), scorer or DEFAULT_SCORER, P.PAYLOAD_FIELDS, ["Name"])

    name = append_stream(
        spark, source, TABLE_SCHEMAS["roster_holdout"], score, "holdout_predictions", max_files_per_trigger
    )
    return spark.table(name)


def reduce_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    reduce: Callable[[DataFrame], DataFrame],
    job: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Partial results of all micro-batches so far, each made by ``reduce`` from
    one batch's rows."""
    table, progress = _names(spark, job, source)
    location = catalog.table_location(spark, NAMESPACE, table)
    _require_progress(spark, location, progress)

    def store(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{location}/batch={batch_id}")

    query = (
        read_stream(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(store)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    none = reduce(spark.createDataFrame([], schema))
    if not catalog.path_exists(spark, location):
        return none
    return spark.read.schema(none.schema).parquet(location).select(*none.columns)


def mention_report_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-speaker house-mention counts over all dialogue lines that have arrived;
    speakers with a mention only, so the result equals the batch mention report."""
    return speaker_mentions_stream(spark, table_path(data_dir, "script_lines"), max_files_per_trigger)


def speaker_mentions_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``mention_report_stream`` over dialogue-line files landing at ``source``."""
    flags = text.mention_flags("Sentence", P.HOUSE_KEYWORDS)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("Character").agg(*[F.sum(c).cast("long").alias(c) for c in P.COUNTERS])

    def counted(lines: DataFrame) -> DataFrame:
        return summed(lines.select(text.fold_key("Character").alias("Character"), *[f.alias(a) for a, f in flags.items()]))

    parts = reduce_stream(spark, source, TABLE_SCHEMAS["script_lines"], counted, "mention_report", max_files_per_trigger)
    return summed(parts).where(F.greatest(*P.COUNTERS) > 0)


def score_requests_windowed(
    spark: SparkSession,
    data_dir: str,
    window: str = "10 minutes",
    max_delay: str = "60 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Calls and failures per ten-minute window of sending time and model
    version, counting only calls answered at most ``max_delay`` after sending.

    Whether a call counts depends on its own times alone, so the result is the
    same in any order of arrival. A window is final once every call sent in it
    has been answered or given up; until then, later runs may raise its counts."""
    return windowed_call_counts(spark, table_path(data_dir, "score_requests"), window, max_delay, max_files_per_trigger)


def windowed_call_counts(
    spark: SparkSession,
    source: str,
    window: str = "10 minutes",
    max_delay: str = "60 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``score_requests_windowed`` over scoring-log files landing at ``source``."""
    keys = ["window_start", "window_end", "model_version"]

    def counted(calls: DataFrame) -> DataFrame:
        on_time = calls.where(F.col("received_at") <= F.col("sent_at") + F.expr(f"INTERVAL {max_delay}"))
        return on_time.select(F.window("sent_at", window).alias("w"), "model_version", "status_code").groupBy(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_version"
        ).agg(F.count("*").alias("requests"), F.count_if(F.col("status_code") != 200).alias("failures"))

    parts = reduce_stream(spark, source, TABLE_SCHEMAS["score_requests"], counted, "score_windows", max_files_per_trigger)
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("requests", "failures")])


def roster_updates_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The roster with all corrections that have arrived merged by Id, keeping the
    newest export, whatever the order of arrival."""
    return roster_versions_stream(
        spark, table_path(data_dir, "roster_updates"), read_table(spark, data_dir, "roster"), max_files_per_trigger
    )


def roster_versions_stream(spark: SparkSession, source: str, roster: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """``roster_updates_stream`` over correction files landing at ``source``, applied to ``roster``."""
    newest = reduce_stream(spark, source, TABLE_SCHEMAS["roster_updates"], newest_updates, "roster_versions", max_files_per_trigger)
    return catalog.newest_per_key(roster_as_versions(roster).unionByName(newest), ["Id"], ORDER)


# ---------------------------------------------------------------- result SQL
# What each stream's published table holds once the whole input has arrived.

WINDOW_COUNTS_SQL = """
SELECT to_timestamp(epoch_us(sent_at) // 600000000 * 600) AS window_start,
       to_timestamp(epoch_us(sent_at) // 600000000 * 600 + 600) AS window_end,
       model_version, count(*) AS requests, count(*) FILTER (WHERE status_code <> 200) AS failures
FROM score_requests
WHERE received_at IS NOT NULL AND received_at <= sent_at + INTERVAL 60 MINUTE
GROUP BY 1, 2, 3
"""
