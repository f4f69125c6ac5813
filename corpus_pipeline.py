"""From raw documents to packed training sequences.

Four stages: drop documents of low quality, leave one document of each group of
near-copies, mark out secrets, and pack what is left into sequences. Each stage
gets all documents that the one before it kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quillstack.llm import common, near_duplicates, packing, quality, secret_scan

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    return quality.keep_good_documents(docs, common.read_table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mark_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secret_scan.redacted(docs, secret_scan.pair_log_ratios(secret_scan.corpus_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A row for each piece of a document, with its sequence and offset."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_quality),
    ("near duplicates", keep_distinct),
    ("secrets", mark_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``. What each stage keeps is
    written to shared storage, so a lost executor repeats one stage at most."""
    docs = common.read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = common.staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
