"""Token-id files in Simple-8b coding.

A 64-bit word holds a 4-bit selector and as many ids as fit at the width that
the selector names. An id too wide for any selector has an escape in its place
and stands in a separate list. Ids come in blocks that begin with a new word, and
each block's first word is recorded, so many blocks are packed and unpacked at
once with numpy.

The files are Parquet, one row per document, in folders ``shard=0``, ``shard=1``
and so on; documents ascend by id within and across shards.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstack.llm.common import read_table
from quillstack.llm.tokens import library_encoder, read_file, row_slices
from quillstack.sources.catalog import new_folder

#: Ids per word and bits per id, by selector.
COUNT = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20])
ESCAPE = 2**20 - 1
BLOCK_IDS = 1024

FILE_SCHEMA = "doc_id long, n_ids long, words binary, block_start binary, escaped binary"

#: Documents in a shard, which one task sorts and writes.
SHARD_DOCUMENTS = 32_768


@dataclass
class Coded:
    """``words`` of all blocks, the first word of each block, and wide ids in order."""

    words: np.ndarray
    block_start: np.ndarray
    escaped: np.ndarray


def _blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First id and size of each block, and the number of blocks, for lists of ``sizes`` ids."""
    number = -(-sizes // BLOCK_IDS)
    inner = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    first = np.repeat(np.cumsum(sizes) - sizes, number) + inner * BLOCK_IDS
    return first, np.minimum(BLOCK_IDS, np.repeat(sizes, number) - inner * BLOCK_IDS), number


def pack_ids(lists: list[np.ndarray]) -> list[Coded]:
    """Code each list of unsigned 32-bit ids."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    ids = np.concatenate(lists).astype(np.uint64) if lists else np.empty(0, np.uint64)
    wide = ids >= ESCAPE
    values = np.concatenate((np.where(wide, np.uint64(ESCAPE), ids), np.zeros(COUNT[0], np.uint64)))
    # The widest id among the next COUNT[s] ones decides whether selector s can be used.
    selector = np.full(len(ids), len(COUNT) - 1, np.int8)
    widest, reach = values, 1
    for s in range(len(COUNT) - 1, -1, -1):
        while reach < COUNT[s]:
            step = min(reach, COUNT[s] - reach)
            widest = np.maximum(widest[:-step], widest[step:])
            reach += step
        fits = widest[:len(ids)] < np.uint64(1 << int(BITS[s]))
        selector[:len(fits)][fits] = s
    first, size, number = _blocks(sizes)
    # Follow all blocks at once, a word each per step.
    at, end, block = first, first + size, np.arange(len(first))
    begins, owners = [], []
    while len(at):
        begins.append(at), owners.append(block)
        at = at + COUNT[selector[at]]
        more = at < end
        at, end, block = at[more], end[more], block[more]
    if not begins:
        return [Coded(np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.uint32)) for _ in lists]
    begin, owner = np.concatenate(begins), np.concatenate(owners)
    order = np.argsort(begin)
    begin, owner = begin[order], owner[order]
    chosen, stop = selector[begin], (first + size)[owner]
    words = chosen.astype(np.uint64)
    for s, (count, bits) in enumerate(zip(COUNT, BITS, strict=True)):
        at = np.flatnonzero(chosen == s)
        for k in range(count):
            place = begin[at] + k
            words[at] |= np.where(place < stop[at], values[place], np.uint64(0)) << np.uint64(4 + k * bits)
    word_of_block = np.searchsorted(owner, np.arange(len(first) + 1))
    blocks = np.concatenate(([0], np.cumsum(number)))
    escapes = np.concatenate(([0], np.cumsum(wide)))
    ends = np.cumsum(sizes)
    out = []
    for i in range(len(lists)):
        own = word_of_block[blocks[i]:blocks[i + 1] + 1]
        out.append(Coded(
            words[own[0]:own[-1]], (own[:-1] - own[0]).astype(np.int32),
            lists[i][wide[ends[i] - sizes[i]:ends[i]]] if escapes[ends[i]] > escapes[ends[i] - sizes[i]] else np.empty(0, np.uint32),
        ))
    return out


def unpack_ids(coded: list[Coded], sizes: np.ndarray) -> np.ndarray:
    """All ids of the given lists, one after another."""
    words = np.concatenate([c.words for c in coded]) if coded else np.empty(0, np.uint64)
    chosen = (words & np.uint64(15)).astype(np.int64)
    first, size, _ = _blocks(sizes)
    shift = np.cumsum([0, *(len(c.words) for c in coded[:-1])])
    starts = np.concatenate([c.block_start + s for c, s in zip(coded, shift, strict=True)]).astype(np.int64) if coded else np.empty(0, np.int64)
    before = np.cumsum(COUNT[chosen]) - COUNT[chosen]
    length = np.diff(np.append(starts, len(words)))
    begin = np.repeat(first, length) + before - np.repeat(before[starts], length)
    stop = np.repeat(first + size, length)
    ids = np.zeros(int(sizes.sum()), np.uint32)
    for s, (count, bits) in enumerate(zip(COUNT, BITS, strict=True)):
        at = np.flatnonzero(chosen == s)
        for k in range(count):
            place = begin[at] + k
            inside = place < stop[at]
            ids[place[inside]] = words[at[inside]] >> np.uint64(4 + k * bits) & np.uint64((1 << int(bits)) - 1)
    ids[ids == ESCAPE] = np.concatenate([c.escaped for c in coded]) if coded else 0
    return ids


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode (doc_id, text) rows, close each document with ``end_id``, and write the
    files. A null text is an empty one. Null ids come first."""
    definition = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    bounds = docs.approxQuantile("doc_id", [k / shards for k in range(1, shards)], 0.1 / shards) if shards > 1 else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition.value)
        for rows, texts in row_slices(batches):
            lists = [np.append(ids, np.uint32(end_id)) for ids in encoder(texts)]
            coded = pack_ids(lists)
            owner = rows.column("doc_id")
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(np.searchsorted(bounds, owner.fill_null(-2**63).to_numpy(), side="right").astype(np.int32)),
                "doc_id": owner,
                "n_ids": pa.array(map(len, lists), pa.int64()),
                "words": pa.array([c.words.astype("<u8").tobytes() for c in coded], pa.binary()),
                "block_start": pa.array([c.block_start.astype("<i4").tobytes() for c in coded], pa.binary()),
                "escaped": pa.array([c.escaped.astype("<u4").tobytes() for c in coded], pa.binary()),
            })

    coded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, f"shard int, {FILE_SCHEMA}"
    )
    coded.repartitionById(shards, "shard").sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document in the files: doc_id, ``start`` (ids of all documents before it),
    ``n_tokens``, the ids' checksum ``ids_crc32``, and with ``with_ids`` the ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                binary = [rows.column(c).to_pylist() for c in ("words", "block_start", "escaped")]
                coded = [Coded(np.frombuffer(w, "<u8"), np.frombuffer(b, "<i4"), np.frombuffer(e, "<u4")) for w, b, e in zip(*binary, strict=True)]
                sizes = rows.column("n_ids").to_numpy()
                lists = np.split(unpack_ids(coded, sizes).astype("<u4"), np.cumsum(sizes)[:-1])
                columns = {name: rows.column(name) for name in ("shard", "doc_id", "n_ids")}
                columns["ids_crc32"] = pa.array(map(zlib.crc32, lists), pa.int64())
                if with_ids:
                    columns["ids"] = pa.array(lists, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    files = spark.read.schema(f"{FILE_SCHEMA}, shard int").parquet(path)
    ids = ["ids"] * with_ids
    rows = files.mapInArrow(decode, "shard int, doc_id long, n_ids long, ids_crc32 long" + ", ids array<int>" * with_ids)
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    # One row for each shard.
    earlier = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("earlier"))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_ids")
    return rows.withColumn("inside", inside).join(F.broadcast(earlier), "shard").select(
        "doc_id", (F.col("earlier") + F.col("inside")).alias("start"), F.col("n_ids").alias("n_tokens"), "ids_crc32", *ids
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids and list what the files hold."""
    path = new_folder(spark, "token-ids")
    write_token_files(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path, with_ids=False)
