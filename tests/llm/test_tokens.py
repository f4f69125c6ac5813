"""Encoding, packing and storing token ids, against the plain libraries."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quillstack.llm import byte_bpe, packing, token_files, tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = st.text(alphabet=st.one_of(st.sampled_from(list(" \n\t'sab.,!1é́京\x1cΣ")), st.characters(exclude_categories=["Cs"])), max_size=40)


def plain(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_give_the_librarys_ids(tokenizers_dir, odd_texts, name):
    path = f"{tokenizers_dir}/{name}"
    encoder, library = tokens.library_encoder(tokens.read_file(path)), plain(path)
    assert [x.tolist() for x in encoder(odd_texts)] == [library(t) for t in odd_texts]

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, max_size=4))
    def same(texts):
        assert [x.tolist() for x in encoder(texts)] == [library(t) for t in texts]

    same()


def test_forgetting_pieces_changes_nothing():
    encoder = tokens.PieceEncoder(lambda word: [len(word)], remembered=2)
    first = [x.tolist() for x in encoder(["a bb ccc dddd", "a"])]
    assert [x.tolist() for x in encoder(["a bb ccc dddd", "a"])] == first == [[1, 3, 4, 5], [1]]


def test_byte_bpe_equals_tiktoken(make_docs, tokenizers_dir, odd_texts):
    path = f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken"
    content = tokens.read_file(path)
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.from_rank_file(content)
    assert sorted(bpe.hash.slot(t) for t in ranks) == list(range(len(ranks)))

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def same(text):
        assert bpe.texts([text])[0].tolist() == library.encode_ordinary(text)

    same()
    rows = {r["doc_id"]: r for r in byte_bpe.encode_documents(make_docs(odd_texts), path).collect()}
    for i, text in enumerate(odd_texts):
        ids = library.encode_ordinary(text or "")
        assert rows[i]["ids"] == ids and rows[i]["n_tokens"] == len(ids)
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 7), st.integers(0, 2**32 - 1)), max_size=200), max_size=6), st.integers(0, 3000))
def test_packed_ids_unpack(lists, extra):
    lists = [np.array(x, np.uint32) for x in lists] + [np.arange(extra, dtype=np.uint32) % 50_000]
    coded = token_files.pack_ids(lists)
    assert token_files.unpack_ids(coded, np.array([len(x) for x in lists])).tolist() == np.concatenate(lists).tolist()


def test_token_files_round_trip(spark, make_docs, tokenizers_dir, odd_texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_DOCUMENTS", 3)
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    token_files.write_token_files(make_docs(odd_texts).orderBy("text"), path, str(tmp_path / "ids"))
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start, library = 0, plain(path)
    for row, text in zip(rows, odd_texts, strict=True):
        ids = [*library(text), 0]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_lengths_are_packed_into_as_few_sequences_as_possible():
    def fewest(items, capacity):
        best = len(items)

        def place(i, rooms):
            nonlocal best
            if len(rooms) >= best and i < len(items) or len(rooms) > best:
                return
            if i == len(items):
                best = len(rooms)
                return
            for k in {r: j for j, r in enumerate(rooms) if r >= items[i]}.values():
                place(i + 1, [*rooms[:k], rooms[k] - items[i], *rooms[k + 1:]])
            place(i + 1, [*rooms, capacity - items[i]])

        place(0, [])
        return best

    for seed in range(40):
        rng = random.Random(seed)
        items = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        plan = packing.pack_lengths({n: items.count(n) for n in items}, 20)
        assert all(sum(n * c for n, c in filling) <= 20 for _, filling in plan)
        assert sorted((n for times, filling in plan for n, c in filling for _ in range(c * times)), reverse=True) == items
        assert sum(times for times, _ in plan) == fewest(items, 20), items


def test_packing_tries_other_fillings_without_waste():
    plan = packing.pack_lengths({60: 1, 45: 3, 30: 1, 25: 1, 20: 2, 10: 1}, 100)
    assert sum(times for times, _ in plan) == 3


def test_packed_documents_keep_every_token(make_docs, tokenizers_dir, odd_texts):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    docs = make_docs([*odd_texts, *["same words here"] * 40])
    pieces = packing.token_pieces(docs, path, end_id=1, capacity=64, with_ids=True)
    packed = packing.pack(pieces, 64).cache()
    held = {}
    for row in packed.collect():
        held.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in held.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert sum(len(r["ids"]) for r in packing.sequences(packed).collect()) == sum(len(plain(path)(r["text"])) + 1 for r in docs.collect())


def test_no_documents(spark, make_docs, tokenizers_dir, tmp_path):
    none = make_docs([])
    assert packing.packed_documents(none, f"{tokenizers_dir}/word_bpe_49k.json").count() == 0
    assert byte_bpe.encode_documents(none, f"{tokenizers_dir}/byte_bpe_multi_50k.tiktoken").count() == 0
    token_files.write_token_files(none, f"{tokenizers_dir}/byte_bpe_50k.json", str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
