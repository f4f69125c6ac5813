"""Rows shared by the tests of the training-data operators."""

from __future__ import annotations

import os

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, id string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with extra columns whose names operators use themselves."""

    def make(texts, start=0):
        rows = [(start + i, t, None, "s", None if t is None else len(t), 0.5, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOC_SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " ", "  two  spaces \n here ", "a\n b", "\x1c x\x85y", "don't 's", "é́ 東京 12½", "word " * 30_000, "tail ", "<|endoftext|> x"]


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
