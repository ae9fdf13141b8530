"""Periodic runs of words: stretches that repeat a sequence of words several times over.

Generated and scraped texts often get stuck in a loop. A run is a stretch of
words with a smallest period q (words q apart are identical) that holds it at
least `repeats` times, has at least `min_words` words, and cannot be longer on
either side.

Runs are sought at dyadic scales. At each scale the words are cut into blocks,
and every block is laid over the words that follow it, at all distances of the
scale at once: an exact convolution gives the sum of squared differences at each
distance, by number-theoretic transforms, and where it is zero the block occurs
again. Such a distance is a candidate for a period, which is then extended word
by word in both directions. Any run holds a whole block and its repetition at
the scale of its period, so none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clicktide.llm.columns import as_bytes, lists, with_text_columns
from clicktide.llm.words import NOT_BLANK, mix

#: A prime with a root of unity for every power of two up to 2**27, more than any text has words.
PRIME, ROOT = 15 * 2**27 + 1, 31
#: Numbers transformed at once.
AT_ONCE = 1 << 20
_RUN = T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                     T.StructField("period", T.LongType())])


def _powers(base: int, n: int) -> np.ndarray:
    """base to the powers 0 to n - 1 modulo PRIME; n is a power of two."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), PRIME) % PRIME])
    return out


def correlate(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of products, modulo PRIME, of each block with its window at shifts 0 to its length.

    Blocks have n numbers, a power of two, and windows 2 * n. The transforms
    leave their results in bit-reversed order, which products do not mind.
    """
    n = 2 * blocks.shape[1]
    both = np.concatenate([np.pad(blocks[:, ::-1], ((0, 0), (0, n // 2))), windows])
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    half = n // 2
    while half:
        x = both.reshape(len(both), -1, 2, half)
        total, difference = x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1] + PRIME
        x[:, :, 0] = np.where(total >= PRIME, total - PRIME, total)
        x[:, :, 1] = difference * _powers(pow(root, n // (2 * half), PRIME), half) % PRIME
        half //= 2
    product = both[:len(blocks)] * both[len(blocks):] % PRIME
    back, half = pow(root, -1, PRIME), 1
    while half < n:
        x = product.reshape(len(product), -1, 2, half)
        turned = x[:, :, 1] * _powers(pow(back, n // (2 * half), PRIME), half) % PRIME
        x[:, :, 1] = (x[:, :, 0] - turned) % PRIME
        x[:, :, 0] = (x[:, :, 0] + turned) % PRIME
        half *= 2
    return product[:, n // 2 - 1:] * pow(n, -1, PRIME) % PRIME


class RunFinder:
    """Finds the runs of one sequence of words, given as numbers."""

    def __init__(self, word: np.ndarray, min_words: int, repeats: int):
        self.word, self.min_words, self.repeats = word, min_words, repeats
        self.runs: dict[tuple[int, int], int] = {}    # (start, stop) to smallest period
        #: Where the run that covers a word ends, and its period; of several, the one that ends last.
        self.until, self.period = np.zeros(len(word), np.int64), np.ones(len(word), np.int64)
        self.value = (mix(word.astype(np.uint64)) % np.uint64(PRIME)).astype(np.int64)
        self.squares = np.append(0, np.cumsum(self.value * self.value % PRIME))
        order = np.argsort(word, kind="stable")
        same = np.flatnonzero(word[order[1:]] == word[order[:-1]])
        #: How far on each word occurs next.
        self.next = np.full(len(word), len(word), np.int64)
        self.next[order[same]] = order[same + 1] - order[same]

    def find(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs, by start and period."""
        size = 1 << max(0, (self.min_words // 3).bit_length() - 1)
        nearest = 1
        while self.repeats * nearest <= len(self.word):
            self._scale(size, nearest)
            size, nearest = size if nearest < size else 2 * size, size if nearest < size else 2 * size
        return sorted((start, stop - start, period) for (start, stop), period in self.runs.items())

    def _scale(self, size: int, nearest: int) -> None:
        """Seek periods from nearest to nearest + size by blocks of size words."""
        last = nearest + size
        begin = np.arange(0, len(self.word) - size - nearest + 1, size)
        if not len(begin):
            return
        # A block can only occur again within reach if each of its words does, and inside
        # a known run of a short period it would only give that period's multiples.
        near = np.maximum.reduceat(self.next[:begin[-1] + size], begin) <= last
        known = (self.until[begin] >= begin + last + size) & (self.period[begin] <= size)
        begin = begin[near & ~known]
        for part in np.array_split(begin, 1 + 2 * size * len(begin) // AT_ONCE) if len(begin) else ():
            block = part[:, None] + np.arange(size)
            window = part[:, None] + nearest + np.arange(2 * size)
            inside = window < len(self.word)
            sums = correlate(self.value[block], np.where(inside, self.value[np.where(inside, window, 0)], 0))
            stop = part[:, None] + np.arange(nearest, last + 1) + size
            fits = stop <= len(self.word)
            stop = np.where(fits, stop, size)
            squares = (self.squares[part + size] - self.squares[part])[:, None] + self.squares[stop] - self.squares[stop - size]
            row, shift = np.nonzero(fits & ((squares - 2 * sums) % PRIME == 0))
            self._extend(part[row], shift + nearest, size)

    def _extend(self, at: np.ndarray, period: np.ndarray, size: int) -> None:
        """Turn blocks that occur again, a period further on, into runs."""
        order = np.lexsort((at, period))
        done = (0, 0)  # period and end of the stretch before
        for i, q in zip(at[order].tolist(), period[order].tolist()):
            if done[0] == q and i < done[1] or self.until[i] >= i + q + size and q % self.period[i] == 0:
                continue
            start, stop = i - self._reach(i, i + q, -1), i + self._reach(i, i + q, 1)
            done = q, stop
            stop += q
            if stop - start < max(self.min_words, self.repeats * q) or (start, stop) in self.runs:
                continue
            self.runs[start, stop] = q
            own = slice(start, stop)
            self.period[own] = np.where(self.until[own] < stop, q, self.period[own])
            self.until[own] = np.maximum(self.until[own], stop)

    def _reach(self, a: int, b: int, step: int) -> int:
        """How many words from a and b on (from before them, backwards) are equal."""
        done, width = 0, 64
        while True:
            if step > 0:
                width = min(width, len(self.word) - b - done)
                same = self.word[a + done:a + done + width] == self.word[b + done:b + done + width]
            else:
                width = min(width, a - done)
                same = (self.word[a - done - width:a - done] == self.word[b - done - width:b - done])[::-1]
            if not same.all():
                return done + int(np.argmin(same))
            done += width
            if not width:
                return done
            width *= 2


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and length of all words, and the number of each word's text."""
    inside = np.append(NOT_BLANK[data], False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets[:-1]] = inside[offsets[:-1]]
    start = np.flatnonzero(first)
    row = np.searchsorted(offsets, start, "right") - 1
    filled = np.append(0, np.cumsum(inside))
    size = filled[np.append(start[1:], len(data))] - filled[start] if len(start) else start
    return start, size, row


def collapse_runs(docs: DataFrame, text: str = "text", min_words: int = 24, repeats: int = 3) -> DataFrame:
    """docs with n_words, periodic_runs and collapsed_text.

    Words are runs of anything but ASCII white space, numbered from 0.
    periodic_runs lists the start, length and period of every run, by start and
    period. collapsed_text joins with single blanks the words that stay when
    each run keeps only its first period. A text without runs keeps all its
    words; NULL, empty and blank texts have no words and collapse to the empty
    text. Columns of docs with these names are replaced. No row moves, and a
    long text costs little more per word than short ones.
    """
    if repeats < 3 or min_words < 1:
        raise ValueError("a run holds its period at least three times and one word or more")

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = as_bytes(texts)
        start, size, row = _words(data, offsets)
        n = len(texts)
        counts = np.bincount(row, minlength=n)
        # Equal words get equal numbers within a text, but never across texts.
        letters = data[np.append(NOT_BLANK[data], False)[:-1]]
        edges = np.append(0, np.cumsum(size))
        words = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
        number = words.indices.to_numpy().astype(np.int64) + row * len(words.dictionary)
        runs = np.array(RunFinder(number, min_words, repeats).find(), np.int64).reshape(-1, 3)
        own = row[runs[:, 0]]
        first = np.cumsum(counts) - counts
        listed = lists(np.zeros(len(runs)), np.bincount(own, minlength=n))
        found = pa.ListArray.from_arrays(listed.offsets, pa.StructArray.from_arrays(
            [pa.array(x) for x in (runs[:, 0] - first[own], runs[:, 1], runs[:, 2])], ["start", "length", "period"]))
        depth = np.zeros(len(row) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
        # Each kept word takes its letters and a blank, but for the last one of its text.
        last = np.append(row[kept][1:] != row[kept][:-1], True)[:len(kept)]
        width = size[kept] + ~last
        stop = np.cumsum(width)
        out = data[np.minimum(np.repeat(start[kept] - stop + width, width) + np.arange(width.sum()), max(len(data) - 1, 0))]
        out[stop[~last] - 1] = 32
        ends = np.append(0, np.cumsum(np.bincount(row[kept], width, n).astype(np.int64)))
        collapsed = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(ends), pa.py_buffer(out)])
        return [pa.array(counts, pa.int64()), found, collapsed.cast(pa.string())]

    return with_text_columns(docs, text, [T.StructField("n_words", T.LongType()), T.StructField("periodic_runs", T.ArrayType(_RUN)),
                                          T.StructField("collapsed_text", T.StringType())], lambda: compute)
