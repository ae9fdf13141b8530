"""Token counts of texts under a byte-level BPE vocabulary, without making ids.

Each pre-token is merged with a heap of adjacent pairs over a linked list: pop
the pair of lowest rank, join it, push its two new neighbours. A text's count
is its initial symbols minus its merges.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from clicktide.llm.columns import as_bytes, with_text_columns
from clicktide.llm.memo import Memo

#: White space that the pre-tokenizer knows besides blank, tab, line feed and carriage return.
_RARE_SPACE = [*map(chr, [0x0B, 0x0C, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000])]
_CHUNK = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")


class BytePairCounter:
    """Counts tokens as the tokenizers library gives them for a byte-level BPE file.

    Texts are cut into chunks that end where a pre-token ends whatever follows,
    so each different chunk is merged once.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer file")
        self.pairs = [tuple(pair) for pair in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.by_piece = Memo(self.merge, 500_000)
        self.by_chunk = Memo(self._chunk, 500_000)
        self.after_blank = Memo(self._word)

    def merge(self, symbols: str) -> int:
        """Tokens that one pre-token's symbols merge into."""
        rank_of, count = self.ranks.get, len(symbols)
        agenda = [rank << 32 | i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        heapq.heapify(agenda)
        at = [*symbols, None]  # the last item stands after the end and, as at[-1], before the start
        after, before = list(range(1, count + 2)), list(range(-1, count))
        while agenda:
            lowest = heapq.heappop(agenda)
            i = lowest & 0xFFFFFFFF
            left, right = self.pairs[lowest >> 32]
            j = after[i]
            if at[i] != left or at[j] != right:
                continue
            at[i], at[j] = left + right, None
            count -= 1
            after[i] = k = after[j]
            before[k] = i
            if (rank := rank_of((at[i], at[k]))) is not None:
                heapq.heappush(agenda, rank << 32 | i)
            h = before[i]
            if (rank := rank_of((at[h], at[i]))) is not None:
                heapq.heappush(agenda, rank << 32 | h)
        return count

    def _chunk(self, chunk: str) -> int:
        return sum(self.by_piece[piece] for piece, _ in self.split(chunk))

    def _word(self, word: str) -> int:
        """Tokens of a blank and a word; most words are letters and perhaps one mark."""
        if word.isascii():
            if word.isalpha():
                return self.merge("Ġ" + word)
            if word[:-1].isalpha() and word[-1] in ".,!?;:":
                return self.after_blank[word[:-1]] + 1
        return self._chunk(" " + word)

    def _plain(self, text: str) -> int:
        if not text:
            return 0
        if any(c in text for c in _RARE_SPACE):
            return self._chunk(text)
        if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or "\t" in text or "\r" in text \
                or text[0] in " \n" or text[-1] in " \n":
            return sum(map(self.by_chunk.__getitem__, _CHUNK.findall(text)))
        first, *rest = text.split(" ")
        return self.by_chunk[first] + sum(map(self.after_blank.__getitem__, rest))

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string inside it is one token."""
        if self.special is None:
            return self._plain(text)
        parts = self.special.split(text)
        return sum(map(self._plain, parts)) + len(parts) - 1


@cache
def counter(tokenizer_file: str) -> BytePairCounter:
    """The worker's counter, kept between tasks."""
    return BytePairCounter(tokenizer_file)


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """df with n_bytes (UTF-8) and n_tokens of its whole texts; NULL counts as empty.

    tokenizer_file must be readable by the Python workers.
    """
    def start():
        count = counter(tokenizer_file).count

        def compute(texts: pa.Array) -> list[pa.Array]:
            _, offsets = as_bytes(texts)
            counts = [count(t) if t else 0 for t in texts.to_pylist()]
            return [pa.array(np.diff(offsets)), pa.array(counts, pa.int64())]
        return compute

    return with_text_columns(df, text, [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())], start)
