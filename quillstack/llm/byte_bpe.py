"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash over the vocabulary resolves words that are tokens
themselves. Any other word is merged from its bytes: a heap gives the next merge
of lowest rank, and linked places keep track of the parts. Results equal those
of the tiktoken library without special tokens.

A null text is an empty one and has no ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.llm.common import read_table
from quillstack.llm.tokens import PieceEncoder, read_file, row_slices

#: Splits a text into the words that are encoded separately.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


class PerfectHash:
    """Minimal perfect hash of byte strings: each key has a slot of its own.

    Keys fall into groups. A group of several keys has a seed that sends them to
    free slots; a single key's slot is stored directly, as a negative number."""

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        groups: list[list[int]] = [[] for _ in range(n)]
        for i, key in enumerate(keys):
            groups[xxhash.xxh3_64_intdigest(key) % n].append(i)
        self.seeds = [0] * n
        self.owner = [-1] * n
        largest_first = sorted(range(n), key=lambda g: -len(groups[g]))
        single = next((k for k, g in enumerate(largest_first) if len(groups[g]) < 2), n)
        for g in largest_first[:single]:
            seed, slots = 0, set()
            while len(slots) < len(groups[g]):
                seed += 1
                slots = {s for i in groups[g] if self.owner[s := xxhash.xxh3_64_intdigest(keys[i], seed) % n] < 0}
            for i in groups[g]:
                self.owner[xxhash.xxh3_64_intdigest(keys[i], seed) % n] = i
            self.seeds[g] = seed
        free = (s for s in range(n) if self.owner[s] < 0)
        for g in largest_first[single:]:
            for i in groups[g]:
                slot = next(free)
                self.owner[slot], self.seeds[g] = i, -slot - 1

    def slot(self, key: bytes) -> int:
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        return -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings with ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        tokens = list(ranks)
        self.hash = PerfectHash(tokens)
        self.token = [tokens[i] for i in self.hash.owner]
        self.id = [ranks[t] for t in self.token]
        self.bytes_of = {i: t for t, i in ranks.items()}
        self.texts = PieceEncoder(lambda piece: [i for w in WORD.findall(piece) for i in self.word(w.encode())])

    def word(self, word: bytes) -> list[int]:
        slot = self.hash.slot(word)
        return [self.id[slot]] if self.token[slot] == word else self.merged(word)

    def merged(self, word: bytes) -> list[int]:
        """Join neighbouring parts, lowest rank first and leftmost among equals."""
        rank, n = self.ranks.get, len(word)
        stop = list(range(1, n + 1))  # where the part that begins here ends; 0 once it is joined to another
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, end = heapq.heappop(heap)
            middle = stop[at]
            if not middle or middle >= end or stop[middle] != end:
                continue  # one of the two parts has changed since
            stop[at], stop[middle] = end, 0
            if end < n:
                before[end] = at
                if (r := rank(word[at:stop[end]])) is not None:
                    heapq.heappush(heap, (r, at, stop[end]))
            if at and (r := rank(word[before[at]:end])) is not None:
                heapq.heappush(heap, (r, before[at], end))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[word[at:stop[at]]])
            at = stop[at]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def from_rank_file(content: bytes) -> ByteBpe:
    """Vocabulary from lines of a base64 token and its rank."""
    return ByteBpe({base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())})


def encode_documents(docs: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """Per row: doc_id, n_tokens, digests of the ids (little-endian, 32 bits each) and
    of the bytes they decode to, and with ``with_ids`` the ids."""
    content = docs.sparkSession.sparkContext.broadcast(read_file(rank_file))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = from_rank_file(content.value)
        for rows, texts in row_slices(batches):
            found = [ids.astype("<u4") for ids in bpe.texts(texts)]
            columns = {
                "doc_id": rows.column("doc_id"),
                "n_tokens": pa.array(map(len, found), pa.int64()),
                "ids_sha256": pa.array(hashlib.sha256(ids).hexdigest() for ids in found),
                "decoded_sha256": pa.array((hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in found), pa.string()),
            }
            if with_ids:
                columns["ids"] = pa.array(found, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and return digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_table(spark, data_dir, "documents"), path, with_ids=False)
