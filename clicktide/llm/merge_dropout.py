"""Encoding and lossless decoding with a SentencePiece BPE model and merge dropout.

Symbols are merged from an agenda, best score first. Each candidate merge is
skipped with the dropout rate, by a hash keyed with the seed, the text, the
merge's place in it and the piece it would make. So a word, like a text, has
many segmentations, all made of the model's own pieces and all decoding to the
text itself. Without dropout the ids are those of the sentencepiece library.

Most neighbouring letters stand side by side in no piece. Texts fall apart into
short stretches there, and the agendas of all stretches of a slice are worked
off at once, one candidate of each at a time.
"""

from __future__ import annotations

import heapq
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clicktide.llm.columns import as_bytes, lists, share_package, with_text_columns
from clicktide.llm.words import mix

#: Longest stretch merged together with others; a longer one gets a heap of its own.
TOGETHER = 128
#: Text encoded at once; the agendas take some 200 times as much memory.
SLICE_BYTES = 1 << 18
_BLANK = "▁"
_NONE, _APART = -1, -2
_IDLE = np.iinfo(np.int64).max
_WORD = (1 << 64) - 1


def _mix_one(x: int) -> int:
    """words.mix for one number."""
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _WORD
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _WORD
    return x ^ x >> 31


class PairTable:
    """A hash table from pairs of small numbers to numbers, read for many pairs at once."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, _WORD, np.uint64), np.full(1 << bits, _APART, np.int32)
        key = np.array([a << 32 | b for a, b in pairs], np.uint64)
        value, slot = np.array(list(pairs.values()), np.int32), self._slot(key)
        while len(key):
            free = self.keys[slot] == _WORD
            self.keys[slot[free]] = key[free]
            placed = self.keys[slot] == key
            self.values[slot[placed]] = value[placed]
            key, value, slot = key[~placed], value[~placed], slot[~placed] + 1 & self.last

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pairs' values, or _APART for pairs that are not listed."""
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self._slot(key)
        found, value = self.keys[slot], self.values[slot]
        other = np.flatnonzero((found != key) & (found != _WORD))
        while len(other):
            slot[other] = slot[other] + 1 & self.last
            found, value[other] = self.keys[slot[other]], self.values[slot[other]]
            other = other[(found != key[other]) & (found != _WORD)]
        return value


class DropoutEncoder:
    """Encodes with one model, seed and dropout rate; decodes any ids of the model."""

    def __init__(self, model_file: str, dropout: float, seed: int):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        scores: dict[str, float] = {}
        ids: dict[str, int] = {}
        self.bytes = [b""] * model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain = piece.replace(_BLANK, " ")
                scores[plain], ids[plain] = model.get_score(i), i
                self.bytes[i] = plain.encode()
        #: A symbol is a piece's rank; letters that are no pieces themselves follow.
        self.pieces = sorted(scores, key=lambda piece: -scores[piece])
        self.ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        letters = sorted({c for piece in self.pieces for c in piece} - set(self.pieces))
        symbols = self.ranks | {c: len(self.pieces) + i for i, c in enumerate(letters)}
        self.ids = np.array([ids[piece] for piece in self.pieces] + [_NONE] * (len(letters) + 1), np.int32)
        self.unknown = len(symbols)
        self.letters = np.full(0x110000, self.unknown, np.int32)
        for c, symbol in symbols.items():
            if len(c) == 1:
                self.letters[ord(c)] = symbol
        pairs = {(symbols[a], symbols[b]): _NONE for piece in self.pieces for a, b in zip(piece, piece[1:])}
        for piece, rank in self.ranks.items():
            for i in range(1, len(piece)):
                if piece[:i] in symbols and piece[i:] in symbols:
                    pairs[symbols[piece[:i]], symbols[piece[i:]]] = rank
        self.pairs = PairTable(pairs)
        self.seed = seed & 0xFFFFFFFF
        #: A merge is skipped when the upper 53 bits of its hash are below this.
        self.skipped = int(dropout * 2**53)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids; none for NULL and empty texts."""
        texts = texts.cast(pa.large_string()).fill_null("")
        keys = np.array([crc32(t, self.seed) << 32 for t in texts.cast(pa.large_binary()).to_pylist()], np.uint64)
        # Every text is encoded with a blank before it.
        blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(blank, texts, none))
        raw, offsets = as_bytes(texts)
        code = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), "<u4")
        at = np.flatnonzero((raw & 0xC0) != 0x80)     # first byte of each letter
        edges = np.searchsorted(at, offsets)
        # The hash of a merge starts from its text and its letter's number there.
        key = np.repeat(keys - edges[:-1].astype(np.uint64), np.diff(edges)) + np.arange(len(code), dtype=np.uint64)
        symbol = self._merge(code, edges[1:], key)
        ids = np.full(len(raw), _NONE, np.int32)
        left = np.flatnonzero(symbol >= 0)
        ids[at[left]] = self.ids[symbol[left]]
        single = left[self.ids[symbol[left]] == _NONE]   # letters without a piece: their bytes
        size = np.diff(np.append(at, len(raw)))[single]
        own = np.repeat(at[single] - np.cumsum(size) + size, size) + np.arange(size.sum())
        ids[own] = self.byte_ids[raw[own]]
        made = ids >= 0
        total = np.append(0, np.cumsum(made))[offsets]
        return lists(ids[made], np.diff(total))

    def _merge(self, code: np.ndarray, ends: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Each letter's symbol after all merges, _NONE where an earlier letter's piece holds it."""
        symbol, n = self.letters[code], len(code)
        if not n:
            return symbol
        pair = np.append(self.pairs.find(symbol[:-1], symbol[1:]), _APART).astype(np.int64)
        pair[ends[ends > 0] - 1] = _APART
        stop = np.flatnonzero(pair == _APART) + 1
        start = np.append(0, stop[:-1])
        for a, b in zip(start[stop - start > TOGETHER].tolist(), stop[stop - start > TOGETHER].tolist()):
            symbol[a:b] = self._merge_alone(code[a:b], symbol[a:b], key[a:b])
        some = (stop - start > 1) & (stop - start <= TOGETHER)
        start, stop = start[some], stop[some]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        agenda = np.where(pair >= 0, pair << 32 | np.arange(n), _IDLE)
        place, fresh = np.zeros(n + 1, np.int64), True
        while len(start):
            if fresh:  # keep only the agendas of stretches still in work
                size = stop - start
                first = np.cumsum(size) - size
                own = np.repeat(start - first, size) + np.arange(size.sum())
                agenda = agenda[own] if len(agenda) == n else agenda[place[own]]
                place[own], fresh = np.arange(len(own)), False
            best = np.minimum.reduceat(agenda, first)
            live = best != _IDLE
            if live.mean() < 0.75:
                start, stop, fresh = start[live], stop[live], True
                continue
            best, begin, end = best[live], start[live], stop[live]
            i, made = best & 0xFFFFFFFF, best >> 32
            agenda[place[i]] = _IDLE
            if self.skipped:
                kept = mix(mix(key[i]) + made.astype(np.uint64)) >> np.uint64(11) >= self.skipped
                i, made, begin, end = i[kept], made[kept], begin[kept], end[kept]
            j = after[i]
            k, h = after[j], before[i]
            symbol[i], symbol[j], after[i] = made, _NONE, k
            agenda[place[j]] = _IDLE
            inside = k < end
            before[k[inside]] = i[inside]
            self._propose(agenda, place, i[inside], symbol[i[inside]], symbol[k[inside]])
            inside = h >= begin
            self._propose(agenda, place, h[inside], symbol[h[inside]], symbol[i[inside]])
        return symbol

    def _propose(self, agenda, place, i, left, right) -> None:
        """Enter the merges of left and right symbols, which begin at i."""
        made = self.pairs.find(left, right).astype(np.int64)
        agenda[place[i]] = np.where(made >= 0, made << 32 | i, _IDLE)

    def _merge_alone(self, code: np.ndarray, symbol: np.ndarray, key: np.ndarray) -> np.ndarray:
        """The same for one stretch, with a heap and a linked list."""
        text, rank_of, n = code.tobytes().decode("utf-32-le"), self.ranks.get, len(code)
        at = [*text, ""]  # the last item stands after the end and, as at[-1], before the start
        after, before = list(range(1, n + 2)), list(range(-1, n))
        agenda = [(rank, i, text[i:i + 2]) for i in range(n - 1) if (rank := rank_of(text[i:i + 2])) is not None]
        heapq.heapify(agenda)
        key, symbol = key.tolist(), symbol.copy()
        while agenda:
            rank, i, both = heapq.heappop(agenda)
            left, j = at[i], after[i]
            if not left or not at[j] or left + at[j] != both \
                    or _mix_one(_mix_one(key[i]) + rank & _WORD) >> 11 < self.skipped:
                continue
            at[i], at[j] = both, ""
            symbol[i], symbol[j] = rank, _NONE
            after[i] = k = after[j]
            before[k] = i
            if at[k] and (rank := rank_of(both + at[k])) is not None:
                heapq.heappush(agenda, (rank, i, both + at[k]))
            h = before[i]
            if at[h] and (rank := rank_of(at[h] + both)) is not None:
                heapq.heappush(agenda, (rank, h, at[h] + both))
        return symbol

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids were encoded from; NULL stays NULL."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        edges = np.append(0, np.cumsum(sizes))
        pieces = pa.array(self.bytes, pa.large_binary()).take(ids.flatten())
        _, offsets, data = pieces.buffers()
        at = np.frombuffer(offsets, np.int64)[:len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8)[:at[-1]] if data is not None else np.zeros(0, np.uint8)
        # Every text was encoded with a blank before it, which goes again.
        data = np.delete(data, at[edges[:-1][sizes > 0]])
        begin = at[edges] - np.append(0, np.cumsum(sizes > 0))
        texts = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(begin.astype(np.int64)), pa.py_buffer(data)])
        return pc.if_else(ids.is_valid(), texts.cast(pa.string()), None)


@cache
def encoder(model_file: str, dropout: float, seed: int) -> DropoutEncoder:
    """The worker's encoder, kept between tasks."""
    return DropoutEncoder(model_file, dropout, seed)


def encode_pieces(df: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0,
                  text: str = "text") -> DataFrame:
    """df with piece_ids (array of int) of its whole texts; NULL and empty texts have no ids.

    The same text, seed and rate give the same ids wherever and however often
    they are computed. A column of df named piece_ids is replaced. model_file
    must be readable by the Python workers.
    """
    def start():
        encode = encoder(model_file, dropout, seed).encode
        return lambda texts: [encode(texts)]

    return with_text_columns(df, text, [T.StructField("piece_ids", T.ArrayType(T.IntegerType()))], start, SLICE_BYTES)


def decode_pieces(df: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """df with decoded, the text of each row's ids; NULL ids give NULL.

    A column of df named decoded is replaced.
    """
    share_package(df)
    kept = [i for i, name in enumerate(df.columns) if name.lower() != "decoded"]
    at = df.columns.index(ids)
    schema = T.StructType([df.schema[i] for i in kept] + [T.StructField("decoded", T.StringType())])
    names = schema.names

    def run(batches):
        decode = encoder(model_file, 0.0, 0).decode
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + [decode(part.column(at))], names=names)

    return df.mapInArrow(run, schema)
