"""Quality classifier: histogram gradient-boosted trees over document statistics.

Each text becomes a short vector of statistics (shares of character classes,
repetition of words and lines, line shapes). Spark ML fits boosted trees on the
labelled rows, searching splits over per-feature histograms on the executors.
The fitted trees are flattened into arrays, so scoring walks all rows of a
batch through all trees at once with numpy.

Null and empty texts have a vector too and get an ordinary score. Without
labelled rows, or with labels of one class only, every text gets the share of
label 1 among the labelled rows (0.5 without any).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstack.llm.common import cut_lineage, read_table

FEATURES = (
    "log_bytes", "upper_share", "digit_share", "space_share", "punctuation_share", "odd_symbol_share",
    "non_ascii_share", "distinct_words", "top_word_share", "repeated_neighbours", "mean_word_bytes",
    "distinct_lines", "mean_line_words", "lines_per_word", "symbol_only_words", "shouted_words",
)

#: A document is kept when its score reaches this value.
KEEP_SCORE = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, list(b" \t\r\n\v\f"))
_SENTENCE = np.isin(_BYTES, list(b".,;:?'\"()-"))
_OTHER = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_SENTENCE
_CLASSES = np.stack([_UPPER, _DIGIT, _SPACE, _SENTENCE, _OTHER, _BYTES > 127], axis=1).astype(float)


def statistics(text: str | None) -> np.ndarray:
    """The values of ``FEATURES`` for one whole text."""
    data = (text or "").encode("utf-8", "replace")
    size = max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / size
    words = data.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return np.array([
        np.log1p(len(data)), *shares,
        len(counts) / n, max(counts.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n, sum(map(len, words)) / n,
        len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines)), len(lines) / n,
        sum(c for w, c in counts.items() if not w.isalnum() and w.isascii() and w.strip(b"!#$%&*+/<=>@\\^_`{|}~") == b"") / n,
        sum(c for w, c in counts.items() if w.isupper() and len(w) > 1) / n,
    ])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([statistics(t) for t in batch], dtype=object)


@dataclass(frozen=True)
class FlatTrees:
    """Boosted trees as arrays, one row per tree.

    Node ``i`` sends a row to ``child[i]`` when its ``feature[i]`` is at most
    ``threshold[i]``, else to ``child[i] + 1``; a leaf points to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    base: float | None = None

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if self.base is not None:
            return np.full(len(rows), self.base)
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        for _ in range(self.depth):
            right = np.take_along_axis(rows, self.feature[trees, node], axis=1) > self.threshold[trees, node]
            node = self.child[trees, node] + right
        return 1 / (1 + np.exp(-2 * self.value[trees, node].sum(axis=1)))


def constant(share: float) -> FlatTrees:
    none = np.zeros((0, 0))
    return FlatTrees(none, none, none, none, 0, share)


def flatten(model: GBTClassificationModel) -> FlatTrees:
    """The arrays of a fitted Spark model."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        nodes: list[tuple[int, float, int, float]] = [(0, 0.0, 0, 0.0)]
        todo = [(0, tree._call_java("rootNode"))]
        while todo:
            at, node = todo.pop()
            if node.subtreeDepth() == 0:
                # No statistic exceeds infinity: the row stays at this leaf.
                nodes[at] = (0, np.inf, at, weight * node.prediction())
                continue
            split, first = node.split(), len(nodes)
            nodes[at] = (split.featureIndex(), split.threshold(), first, 0.0)
            nodes += [(0, 0.0, 0, 0.0)] * 2
            todo += [(first, node.leftChild()), (first + 1, node.rightChild())]
        trees.append(nodes)
    width = max(map(len, trees))
    table = np.array([t + [(0, np.inf, 0, 0.0)] * (width - len(t)) for t in trees])
    return FlatTrees(
        table[:, :, 0].astype(int), table[:, :, 1], table[:, :, 2].astype(int), table[:, :, 3],
        max(t.depth for t in model.trees),
    )


def train(labelled: DataFrame, trees: int = 20, depth: int = 4, bins: int = 64) -> FlatTrees:
    """Fit on every row of ``labelled`` (statistics, label 0 or 1); rows with another label are ignored."""
    rows = cut_lineage(
        labelled.where(F.col("label").isin(0, 1))
        .select(array_to_vector("statistics").alias("features"), F.col("label").cast("double").alias("label"))
    )
    n, ones = rows.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        return constant(ones / n if n else 0.5)
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=0.3, seed=7, minInstancesPerNode=5).fit(rows)
    return flatten(fitted)


def quality_score(model: FlatTrees, text: Column | str) -> Column:
    """Score column, 0 to 1, for a text column."""

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = np.array([statistics(t) for t in batch]).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(rows))

    return scored(text)


def is_held_out(doc_id: Column | str) -> Column:
    """The fifth of all documents that never trains a model."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> FlatTrees:
    """Fit on the documents that have a quality label and aren't held out.

    The join moves statistics, not texts."""
    known = labels.where(~is_held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    measured = docs.where(~is_held_out("doc_id")).select("doc_id", text_statistics("text").alias("statistics"))
    return train(measured.join(known, "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score and whether it would be kept."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), quality_score(model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``KEEP_SCORE``, unchanged."""
    return docs.where(quality_score(train_on_labels(docs, labels), F.col("text")) >= KEEP_SCORE)
