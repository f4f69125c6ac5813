"""Sets of word shingles as 64-bit hashes, for many texts at once.

Words are maximal runs of characters other than ASCII white space, with A-Z
lowered. A text's set holds its distinct runs of five words; with fewer words
the whole sequence counts as one shingle, and without words the set is empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS = 5

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE[_IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _RANDOM.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)

#: Texts are hashed together up to this many bytes, which bounds the arrays in memory.
SLICE_BYTES = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _slice_sets(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    letters = _BYTE[data] * _powers(_BASE, len(data))
    # Dividing by the first letter's power makes a word's hash the same at any place.
    words = mixed(np.add.reduceat(letters, starts) * _powers(_INVERSE, len(data))[starts])
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    runs = sum((padded[k:k + len(words)] * _PLACE[k] for k in range(1, WORDS)), words * _PLACE[0])
    ends = np.cumsum([len(t) + 1 for t in texts])
    stops = np.searchsorted(starts, ends)
    sets = []
    for first, stop in zip(np.concatenate(([0], stops[:-1])), stops, strict=True):
        if stop - first >= WORDS:
            sets.append(np.unique(mixed(runs[first:stop - WORDS + 1])))
        else:
            few = words[first:stop]
            sets.append(mixed((few * _PLACE[:len(few)]).sum(keepdims=True, dtype=np.uint64)) if len(few) else few)
    return sets


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The sorted hash set of each text, in order."""
    batch: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if batch and size + len(data) > SLICE_BYTES:
            yield from _slice_sets(batch)
            batch, size = [], 0
        batch.append(data)
        size += len(data)
    if batch:
        yield from _slice_sets(batch)
