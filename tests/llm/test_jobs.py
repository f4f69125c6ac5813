"""The jobs over whole tables with nulls and repeated rows, against plain versions."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quillstack.llm import packing, token_files, warc


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def encoded(tokenizers_dir, name, end_id, texts):
    tokenizer = Tokenizer.from_file(f"{tokenizers_dir}/{name}")
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in texts]


@pytest.fixture(scope="module")
def documents(odd):
    rows = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=lambda r: r[0])


def test_archived_pages(spark, odd):
    pages = pq.read_table(f"{odd}/pages.parquet", columns=["page_id", "html"]).to_pylist()
    payload = {r["page_id"]: (r["html"] or "").encode() for r in pages}
    newest = {}
    for page in sorted(payload):
        newest[payload[page]] = page
    expected = {
        page: (
            len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
            *(("response", None) if newest[body] == page else ("revisit", newest[body])),
        )
        for page, body in payload.items()
    }
    got = warc.archived_pages(spark, odd).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(got) == len(pages)
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_stored_token_ids(spark, odd, tokenizers_dir, documents):
    got = token_files.stored_token_ids(spark, odd).select("doc_id", "start", "n_tokens", "ids_crc32").orderBy("doc_id").collect()
    start, expected = 0, []
    for (doc, _), ids in zip(documents, encoded(tokenizers_dir, "byte_bpe_50k.json", 0, [t for _, t in documents]), strict=True):
        expected.append((doc, start, len(ids), crc(ids)))
        start += len(ids)
    assert list(map(tuple, got)) == expected


def test_document_sequences(spark, odd, tokenizers_dir, documents):
    rows = packing.document_sequences(spark, odd).collect()
    expected = set()
    for (doc, _), ids in zip(documents, encoded(tokenizers_dir, "word_bpe_49k.json", 1, [t for _, t in documents]), strict=True):
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at:at + 4096]
            expected.add((doc, piece, at, len(part), crc(part)))
    assert len(rows) == len(expected)
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(held) == -(-sum(r["length"] for r in rows) // 4096)
