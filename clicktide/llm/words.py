"""Words of many texts at once, as arrays of byte positions and 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clicktide.llm.columns import as_bytes

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z to a-z; every other byte stays.
FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Word bytes: ASCII letters and digits, and all of every character beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))
#: Word bytes: all but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = ~np.isin(_BYTES, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finisher of the splitmix64 generator)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int = 0) -> np.ndarray:
    """n odd pseudo-random multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


class Words(NamedTuple):
    """Words in text order; row says which text each belongs to."""

    data: np.ndarray      # all texts' bytes, A-Z lower-cased
    offsets: np.ndarray   # where each text begins in data, and the end
    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=len(self.offsets) - 1)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Maximal runs of word bytes in each text; NULL and empty texts have none."""
    raw, offsets = as_bytes(texts)
    data = FOLD[raw]
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    edges = edges[edges > 0]
    last[edges - 1] = inside[edges - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, start, stop, row, _hashes(data, inside, start, stop))


def _hashes(data, inside, start, stop) -> np.ndarray:
    if not len(start):
        return np.zeros(0, np.uint64)
    span = np.diff(np.append(start, len(data)))
    place = np.arange(start[0], len(data)) - np.repeat(start, span)
    weighted = (data[start[0]:].astype(np.uint64) + np.uint64(1)) * keys(int(span.max()))[place]
    weighted[~inside[start[0]:]] = 0
    return mix(np.add.reduceat(weighted, start - start[0]) + (stop - start).astype(np.uint64))


def grams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of every run of k words inside one text."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, key in enumerate(keys(k, seed=k)):
        total += words.hash[j:j + n] * key
    at = np.flatnonzero(words.row[:n] == words.row[k - 1:])
    return at, mix(total[at])


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of k-word shingles as (row, hash), sorted by both.

    A text of fewer than k words, but not none, has its whole word sequence as
    its only shingle.
    """
    at, value = grams(words, k)
    row = words.row[at]
    sizes = words.counts()
    begin = np.concatenate([[0], np.cumsum(sizes)])
    for n in range(1, k):
        short = np.flatnonzero(sizes == n)
        if len(short):
            total = np.full(len(short), n, np.uint64)
            for j, key in enumerate(keys(n, seed=n)):
                total += words.hash[begin[short] + j] * key
            row, value = np.concatenate([row, short]), np.concatenate([value, mix(total + np.uint64(1))])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    if len(row):
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (value[1:] != value[:-1])])
        row, value = row[new], value[new]
    return row, value
