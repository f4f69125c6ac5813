"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Packing
only depends on how many pieces have each length, and there are no more lengths
than tokens in a sequence. So Spark counts the lengths, a search over these
counts decides which lengths share a sequence, and Spark then gives each piece
its place. The search is bin completion: around the largest piece left it
enumerates fillings that no other filling dominates, starting from the best
fit and dropping branches whose waste can't lead to fewer sequences.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstack.llm.common import read_table, staged
from quillstack.llm.tokens import library_encoder, read_file, row_slices

SEQUENCE_TOKENS = 4096

#: Pieces of one length are numbered in this many independent groups.
GROUPS = 32

#: Steps of search for one filling, and changes of earlier fillings in one search.
FILLING_STEPS, REVISIONS = 400, 2_000

#: The first search takes the first filling without waste, and changes fillings only where
#: at most ``NARROW`` lengths are left. If fewer sequences may be possible, a second one
#: changes fillings anywhere and chooses among up to ``WIDE`` without waste.
NARROW, WIDE = 64, 8

#: How often each length occurs in one sequence, longest first.
Filling = tuple[tuple[int, int], ...]


def fillings(counts: dict[int, int], lengths: list[int], room: int, width: int) -> list[tuple[int, Filling]]:
    """Fillings of ``room`` with their waste, least waste first.

    ``lengths`` lists the lengths with pieces left, ascending. The first filling
    found takes the longest piece that fits, again and again. Later ones are
    reported only if they waste less, or as much in another way. The search ends with
    ``width`` fillings without waste or after ``FILLING_STEPS`` steps.
    """
    found: list[tuple[int, Filling]] = []
    steps, whole = FILLING_STEPS, 0
    stack: list[tuple[int, int, Filling]] = [(room, len(lengths), ())]
    while stack and steps:
        steps -= 1
        left, below, chosen = stack.pop()
        at = bisect_right(lengths, left, 0, below) - 1
        if at < 0:
            if not found or left < found[0][0]:
                found.insert(0, (left, chosen))
            elif len(found) < max(4, width) and left == found[0][0]:
                found.insert(1, (left, chosen))
            whole += left == 0
            if whole == width:
                break
            continue
        length = lengths[at]
        most = min(counts[length], left // length)
        # Without this length, a shorter one must fill the room at least as well.
        if at:
            stack.append((left, at, chosen))
        if most > 1:
            stack.append((left - length, at, (*chosen, (length, 1))))
        stack.append((left - most * length, at, (*chosen, (length, most))))
    return found


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """(number of sequences, filling) that use up all ``counts`` pieces by length.

    The search ends with the fewest sequences that the tokens allow. Otherwise the
    plan is the best of a narrow and a wide search, each of them bounded by
    ``REVISIONS`` changes of earlier fillings.
    """
    total = sum(n * c for n, c in counts.items())
    fewest = -(-total // capacity)
    best: list[tuple[int, Filling]] | None = None
    best_size = 0
    # Each entry: width of its search, sequences so far, waste so far, plan so far. What
    # is left follows from the plan, so that an entry stays small.
    stack: list[tuple[int, int, int, tuple | None]] = [(width, 0, 0, None) for width in (WIDE, 1)]
    revisions = {1: REVISIONS, WIDE: REVISIONS}
    while stack:
        width, size, waste, plan = stack.pop()
        if not revisions[width] or best is not None and (size >= best_size or waste > (best_size - 1) * capacity - total):
            continue
        left, done = {n: c for n, c in counts.items() if c > 0}, plan
        while done:
            times, whole, done = done
            for n, c in whole:
                left[n] -= times * c
        left = {n: c for n, c in left.items() if c}
        lengths = sorted(left)
        while left:
            if best is not None and size + 1 >= best_size or best is not None and waste > (best_size - 1) * capacity - total:
                break
            largest = lengths[-1]
            left[largest] -= 1
            choices = fillings({n: c for n, c in left.items() if c} if not left[largest] else left,
                               lengths if left[largest] else lengths[:-1], capacity - largest, width)
            left[largest] += 1
            options = []
            for lost, filling in choices or [(capacity - largest, ())]:
                together: dict[int, int] = {largest: 1}
                for n, c in filling:
                    together[n] = together.get(n, 0) + c
                options.append((lost, tuple(together.items())))
            if width > 1 or len(left) <= NARROW:
                for lost, whole in options[1:]:
                    stack.append((width, size + 1, waste + lost, (1, whole, plan)))
            lost, whole = options[0]
            times = min(left[n] // c for n, c in whole)
            left = _without(left, whole, times)
            lengths = [n for n in lengths if n in left]
            size, waste, plan = size + times, waste + times * lost, (times, whole, plan)
        if not left and (best is None or size < best_size):
            best, best_size = [], size
            while plan:
                best.append(plan[:2])
                plan = plan[2]
        if best_size == fewest:
            break
        revisions[width] -= 1
    return (best or [])[::-1]


def _without(counts: dict[int, int], filling: Filling, times: int) -> dict[int, int]:
    rest = dict(counts)
    for n, c in filling:
        rest[n] -= c * times
        if not rest[n]:
            del rest[n]
    return rest


@dataclass(frozen=True)
class Places:
    """Runs of places for pieces of one length, ordered by length and rank."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    together: np.ndarray

    @staticmethod
    def key_of(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return length.astype(np.int64) << 45 | rank

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = self.key_of(length, rank)
        run = np.searchsorted(self.key, key, side="right") - 1
        turn, nth = np.divmod(key - self.key[run], self.together[run])
        return self.sequence[run] + turn, self.offset[run] + nth * length


def places(plan: list[tuple[int, Filling]]) -> Places:
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for length, together in filling:
            rank = used.get(length, 0)
            rows.append((length << 45 | rank, sequence, offset, together))
            used[length] = rank + times * together
            offset += length * together
        sequence += times
    return Places(*np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``.

    Expects ``length`` from 1 to ``capacity``. ``order`` names columns that tell
    pieces apart; rows equal in them and in ``length`` may swap places. A piece that
    fills a sequence needs no partner: it gets a negative number of its own. The
    driver holds ``GROUPS`` counts for each length and the search's result, whose
    sizes depend on ``capacity`` alone.
    """
    grouped = pieces.where(F.col("length") < capacity).withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(GROUPS)).cast("int"))
    before = np.zeros((capacity + 1, GROUPS), np.int64)
    for row in grouped.groupBy("length", "_group").count().collect():
        before[row["length"], row["_group"]] = row["count"]
    sums = before.sum(axis=1)
    found = places(pack_lengths({n: int(c) for n, c in enumerate(sums) if c}, capacity))
    before = np.cumsum(before, axis=1) - before

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, nth: pd.Series) -> pd.DataFrame:
        n = length.to_numpy()
        sequence, offset = found.of(n, before[n, group.to_numpy()] + nth.to_numpy() - 1)
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    nth = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order))
    columns = [*pieces.columns, "_place.sequence_id", "_place.offset"]
    placed = grouped.withColumn("_nth", nth).withColumn("_place", place("length", "_group", "_nth")).select(columns)
    alone = pieces.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    return placed.unionByName(alone.withColumn("offset", F.lit(0).cast("long")))


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Cut each tokenised document into pieces of at most ``capacity`` tokens.

    A document is its ids followed by ``end_id``, so a null or empty text has one
    token. Returns doc_id, piece, start, length and the ids' checksum
    ``ids_crc32``, with ``with_ids`` also the ids themselves.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(definition.value)
        for rows, texts in row_slices(batches):
            owner, piece, start, length, crc, held = [], [], [], [], [], []
            for i, ids in enumerate(encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for k, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at:at + capacity]
                    owner.append(i), piece.append(k), start.append(at), length.append(len(part)), crc.append(zlib.crc32(part))
                    if with_ids:
                        held.append(part)
            columns = [rows.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(held, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences themselves, from pieces with ids.
    A sequence has a bounded number of tokens."""
    ordered: Column = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """The pieces of ``docs`` with the sequence and offset that each one is given."""
    return pack(staged(token_pieces(docs, tokenizer_file, end_id), "pieces"), order=("doc_id", "piece", "ids_crc32"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
