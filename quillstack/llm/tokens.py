"""Token ids for whole texts, with the ids of repeated pieces remembered.

Byte-pair tokenizers never merge across a space that follows another
character, so a text can be cut before such spaces and each piece encoded on
its own. Nor do they merge a word with the punctuation or line break after it, so
pieces that are new can consist of known words. Each piece and word is encoded
once per worker while it stays in the memory, which has a fixed size.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, repeat
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NEW, _JOINED = -1, -2
_CUT = re.compile(r"(?<=\S)(?= )")
#: Between a letter and ASCII punctuation, and around a line break within text.
_WORD_END = re.compile(r"(?<=[^\W\d_])(?=[!-/:-@\[-`{-~])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")

#: The last letter of Unicode's Latin blocks. None of these letters combines with the one before it.
LAST_LATIN = "\u024f"

#: Characters of text that are encoded together.
SLICE_CHARS = 1_000_000


def _words(key: str) -> Sequence[str]:
    """The words of the piece that ``key`` stands for, see ``PieceEncoder``."""
    if key[-1] in ".,!|" and key[:-1].isalpha():
        return " " + key[:-1], key[-1]
    return _WORD_END.split(key[:-1] if key[-1] == " " else " " + key)


class _Computed(dict):
    """A dictionary that computes the values of new keys."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class PieceEncoder:
    """Encodes texts through ``encode``, which gets each new word as a string."""

    def __init__(self, encode: Callable[[str], Sequence[int]], remembered: int = 1_200_000):
        self.encode_word = encode
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        # A key is the piece after its leading space, or any other piece plus a
        # space at its end: the first kind never holds a space.
        self.place: dict[str, int] = {}
        self.words: dict[str, Sequence[int]] = _Computed(self.encode_word)
        self.start = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _add(self, keys: list[str]) -> None:
        known = len(self.start) - 1
        found = []
        place, words = self.place, self.words
        for key in keys:
            if key.isalpha():
                ids = self.encode_word(" " + key)
            elif not key or key[-1] != " " and key[-1].isspace():
                place[key] = _JOINED  # the next space belongs to the same white space
                continue
            else:
                ids = [i for word in _words(key) for i in words[word]]
            place[key] = known + len(found)
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.ids = np.concatenate((self.ids, flat))
        self.start = np.concatenate((self.start, self.start[-1] + np.cumsum(sizes)))
        # What is remembered has no cycles; the collector needn't visit it again.
        gc.freeze()

    def _places(self, keys: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.place.get, keys, repeat(_NEW)), np.int64, len(keys))
        new = np.flatnonzero(at == _NEW)
        if len(new):
            missing = [keys[i] for i in new]
            self._add(list(dict.fromkeys(missing)))
            at[new] = np.fromiter(map(self.place.__getitem__, missing), np.int64, len(new))
        return at

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; null is an empty text."""
        if len(self.place) + len(self.words) > self.remembered:
            self._forget()
        keys: list[str] = []
        stops = []
        for text in texts:
            if text:
                pieces = text.split(" ")
                pieces[0] += " "
                keys += pieces
            stops.append(len(keys))
        at = self._places(keys)
        begins = [0, *stops][:len(stops)]
        joined = np.flatnonzero(at == _JOINED)
        odd = set(np.searchsorted(stops, joined, side="right").tolist())
        out = []
        for i, (a, b) in enumerate(zip(begins, stops, strict=True)):
            own = self._places([p + " " for p in _CUT.split(texts[i])]) if i in odd else at[a:b]
            size = self.start[own + 1] - self.start[own]
            ends = np.cumsum(size)
            out.append(self.ids[np.repeat(self.start[own] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)])
        return out


@lru_cache(maxsize=2)
def library_encoder(definition: bytes) -> PieceEncoder:
    """An encoder that uses the tokenizers library, from the content of its JSON file.
    Strings of special tokens in a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    # No split pattern cuts a run of Latin letters, so such a word goes to the merge
    # model directly, in the form that the tokenizer's own first steps give each letter.
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    after_space = split(normal(" a"))[0][0].removesuffix("a")
    form = _Computed(lambda letter: split(normal(chr(letter)))[0][0])
    plain = all(form[ord(letter)] == letter for letter in ascii_letters)
    merge = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        letters = word.removeprefix(" ")
        if not letters.isalpha() or max(letters) > LAST_LATIN:
            return tokenizer.encode(word, add_special_tokens=False).ids
        formed = letters if plain and letters.isascii() else letters.translate(form)
        return [t.id for t in merge(formed if letters is word else after_space + formed)]

    return PieceEncoder(encode)


def read_file(path: str) -> bytes:
    """A vocabulary file's content, read where the job starts and sent to the
    executors, which need no copy of the file. Its size is that of a vocabulary."""
    with open(path, "rb") as file:
        return file.read()


def row_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Consecutive rows with their texts, cut so that each slice has about
    ``SLICE_CHARS`` characters, or one row."""
    for batch in batches:
        column = batch.column(text)
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
        first = 0
        while first < batch.num_rows:
            before = sizes[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(sizes, before + SLICE_CHARS, side="right")))
            yield batch.slice(first, stop - first), column.slice(first, stop - first).to_pylist()
            first = stop
