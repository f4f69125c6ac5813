"""Batch scoring on the executors.

A scorer is any picklable callable that maps a pandas DataFrame of feature
columns to a pandas Series of answers, one per row. ``batch_score`` runs it
inside ``mapInPandas``: rows travel to Python in Arrow batches, each batch is
scored with one call, and nothing is collected to the driver. A scorer that
raises fails its task and with it the job; the scorer is not called again for
that batch by this code (task-level re-execution after a lost executor is
Spark's, governed by ``spark.task.maxFailures``).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

import pandas as pd
from pyspark import AccumulatorParam, SparkContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quillstack.sources import catalog

# Functions of this module run inside Python workers. Shipping them by value
# means executors need pandas and PySpark, but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Scorer = Callable[[pd.DataFrame], pd.Series]


class ScorerOutputError(RuntimeError):
    """A scorer returned a different number of answers than rows."""


class ScorerFailedError(RuntimeError):
    """A scorer raised an error; the message is its own."""


class _FirstMessage(AccumulatorParam):
    """Carries one error message from the tasks to the application."""

    def zero(self, value: str) -> str:
        return ""

    def addInPlace(self, value1: str, value2: str) -> str:
        return value1 or value2


def batch_score(
    df: DataFrame,
    scorer: Scorer,
    features: Sequence[str],
    keep: Sequence[str],
    output: str = "prediction",
    output_type: T.DataType | None = None,
) -> DataFrame:
    """One answer per input row from ``scorer`` over the ``features`` columns.

    The output holds the ``keep`` columns (not sent to the scorer) and
    ``output``. NULL feature values reach the scorer as missing values. The
    result depends neither on partitioning nor on batch size, as long as the
    scorer answers each row on its own.
    """
    features, keep = list(features), list(keep)
    out_type = output_type or T.StringType()
    kept_fields = [df.schema[c] for c in keep]
    schema = T.StructType(kept_fields + [T.StructField(output, out_type)])

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers = scorer(pdf[features])
            if len(answers) != len(pdf):
                raise ScorerOutputError(f"scorer returned {len(answers)} answers for {len(pdf)} rows")
            result = pdf[keep].copy()
            result[output] = list(answers)
            yield result

    return df.select(*keep, *[c for c in features if c not in keep]).mapInPandas(score_batches, schema)


@contextmanager
def _cancelled_once(sc: SparkContext, failed: Callable[[], bool]) -> Iterator[None]:
    """Cancel the Spark jobs started inside as soon as ``failed`` says so."""
    tag, done = f"scoring-{uuid4().hex}", Event()

    def watch() -> None:
        while not done.wait(0.1):
            if failed():
                sc.cancelJobsWithTag(tag)
                return

    sc.addJobTag(tag)
    watcher = Thread(target=watch, daemon=True)
    watcher.start()
    try:
        yield
    finally:
        done.set()
        watcher.join()
        sc.removeJobTag(tag)


def score_all_or_fail(df: DataFrame, scorer: Scorer, features: Sequence[str], keep: Sequence[str], output: str = "prediction") -> DataFrame:
    """``batch_score`` whose first scorer error fails the job, without calling the
    scorer for that batch again.

    Spark would run a failed task anew. So a task whose scorer fails ends early and passes
    the message on; tasks that still run or wait are then cancelled. The answers are
    written to shared storage and read back only if no scorer failed."""
    spark = df.sparkSession
    features, keep = list(features), list(keep)
    schema = T.StructType([*(df.schema[c] for c in keep), T.StructField(output, T.StringType())])
    message = spark.sparkContext.accumulator("", _FirstMessage())

    def attempt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            try:
                answers = list(scorer(pdf[features]))
                if len(answers) != len(pdf):
                    raise ScorerOutputError(f"scorer returned {len(answers)} answers for {len(pdf)} rows")
            except Exception as error:
                message.add(f"{type(error).__name__}: {error}")
                return
            yield pdf[keep].assign(**{output: answers})

    path = catalog.new_folder(spark, "scores")
    try:
        with _cancelled_once(spark.sparkContext, lambda: bool(message.value)):
            df.select(*keep, *[c for c in features if c not in keep]).mapInPandas(attempt, schema).write.parquet(path)
    except Exception as error:
        if message.value:
            raise ScorerFailedError(message.value) from error
        raise
    if message.value:
        raise ScorerFailedError(message.value)
    return spark.read.schema(schema).parquet(path)


def filled_field_scorer(labels: Sequence[str]) -> Scorer:
    """A deterministic baseline scorer: the label at index (number of non-NULL
    fields) mod len(labels). It needs no model, so pipelines can be run and
    checked end to end, and it shows whether NULLs reach the scorer intact."""
    options = list(labels)

    def score(features: pd.DataFrame) -> pd.Series:
        filled = features.notna().sum(axis=1) % len(options)
        return filled.map(lambda i: options[int(i)])

    return score
