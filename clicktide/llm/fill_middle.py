"""Fill-in-the-middle training texts: prefix, middle and suffix put in another order.

A text is cut twice, between lines or between characters, and its parts are
joined with sentinels, so that a model sees what stands after a gap before it
fills the gap. Texts are handled as bytes. Where a code point's byte lies, or
how many code points stand before a byte, follows from a sparse index of the
characters that take more than one byte: all other places are arithmetic.
"""

from __future__ import annotations

import struct
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.llm.columns import as_bytes, share_package, slices

PLAIN, PSM, SPM = "plain", "psm", "spm"


class Sentinels(NamedTuple):
    """What stands before each part in the output."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """A sentinel must not arise where two parts meet, or texts could not be rebuilt."""
        if len(set(self)) < 3 or "" in self or any(s[0] in t[1:] for s in self for t in self):
            raise ValueError("sentinels must differ, and none may hold another's first character further on")


class CharacterIndex:
    """Converts between code points and bytes of UTF-8 data by its multibyte characters alone."""

    def __init__(self, data: np.ndarray):
        lead = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        #: Bytes beyond one per character, up to and with each multibyte character.
        self.excess = np.append(0, np.cumsum(extra))
        self.byte = lead                                  # first byte of each
        self.point = lead - self.excess[:-1]              # its number among all code points

    def points(self, at: np.ndarray) -> np.ndarray:
        """Code points before these bytes, each the first of a character or the end."""
        return at - self.excess[np.searchsorted(self.byte, at)]

    def bytes(self, point: np.ndarray) -> np.ndarray:
        """First bytes of these code points."""
        return point + self.excess[np.searchsorted(self.point, point)]


def _draws(seed: int, key) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the seed and the row's key."""
    return struct.unpack(">4I", sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])


def fill_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "line", rate: int = 100,
                spm_rate: int = 50, seed: int = 0, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """docs with fim_text, fim_form, n_units, prefix_chars and middle_chars.

    The prefix ends after one drawn number of units, the middle after another,
    from none to all; a unit is a line with its line feed, or a character. Of
    100 texts, rate are rearranged, spm_rate of those with the suffix first
    (spm), the others with the prefix first (psm). The rest, and texts that are
    empty or hold a sentinel, stay as they are (plain) and have NULL as both
    lengths, which count code points.

    Draws depend on the seed and the row's key alone: rows that share a key
    share their draws, and a NULL key counts as empty. NULL texts count as
    empty. Columns of docs with the names above are replaced. No row moves.
    """
    sentinels.check()
    if unit not in ("line", "character"):
        raise ValueError("unit must be 'line' or 'character'")
    share_package(docs)
    fields = [T.StructField("fim_text", T.StringType()), T.StructField("fim_form", T.StringType()),
              T.StructField("n_units", T.LongType()), T.StructField("prefix_chars", T.LongType()),
              T.StructField("middle_chars", T.LongType())]
    new = {f.name for f in fields}
    kept = [i for i, name in enumerate(docs.columns) if name.lower() not in new]
    schema = T.StructType([docs.schema[i] for i in kept] + fields)
    at, by = docs.columns.index(text), docs.columns.index(key)
    marks = [s.encode() for s in sentinels]

    def rearrange(texts: pa.Array, keys: list) -> list[pa.Array]:
        data, offsets = as_bytes(texts)
        index = CharacterIndex(data)
        if unit == "line":  # ends of lines; a text's last line may lack its line feed
            end = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][np.diff(offsets) > 0])
            first = np.searchsorted(end, offsets, "right")
        else:
            first = index.points(offsets)
        n = np.diff(first)
        draws = np.array([_draws(seed, k) for k in keys], np.int64).reshape(-1, 4)
        cuts = np.sort(draws[:, :2] % (n[:, None] + 1), 1)
        if unit == "line":
            at_byte = np.where(cuts > 0, np.append(end, 0)[first[:-1, None] + cuts - 1], offsets[:-1, None])
        else:
            at_byte = index.bytes(first[:-1, None] + cuts)
        whole, out, forms = data.tobytes(), [], []
        for a, (b, c), d, (_, _, third, fourth) in zip(offsets[:-1].tolist(), at_byte.tolist(), offsets[1:].tolist(), draws.tolist()):
            own = whole[a:d]
            if a == d or third % 100 >= rate or any(m in own for m in marks):
                forms.append(PLAIN)
                out.append(own)
            elif fourth % 100 < spm_rate:
                forms.append(SPM)
                out.append(b"".join([marks[1], whole[c:d], marks[0], whole[a:b], marks[2], whole[b:c]]))
            else:
                forms.append(PSM)
                out.append(b"".join([marks[0], whole[a:b], marks[1], whole[c:d], marks[2], whole[b:c]]))
        plain = np.array([form == PLAIN for form in forms], bool)
        point = index.points(np.column_stack([offsets[:-1], at_byte]))
        return [pa.array(out, pa.binary()).cast(pa.string()), pa.array(forms, pa.string()), pa.array(n, pa.int64()),
                *(pa.array(x, pa.int64(), mask=plain) for x in np.diff(point, axis=1).T)]

    def run(batches):
        for batch in batches:
            for part in slices(batch, at):
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + rearrange(part.column(at), part.column(by).to_pylist()),
                                                 names=schema.names)

    return docs.mapInArrow(run, schema)


def restored(fim_text: str = "fim_text", fim_form: str = "fim_form", sentinels: Sentinels = Sentinels()):
    """The original text, as a column computed from the output and its form alone."""
    out, (p, s, m) = F.col(fim_text), map(F.lit, sentinels)
    one, two = F.lit(1), F.lit(2)
    middle = F.split_part(out, m, two)
    before = F.split_part(out, m, one)
    psm = F.concat(F.split_part(F.split_part(before, s, one), p, two), middle, F.split_part(before, s, two))
    spm = F.concat(F.split_part(before, p, two), middle, F.split_part(F.split_part(before, p, one), s, two))
    return F.when(F.col(fim_form) == PSM, psm).when(F.col(fim_form) == SPM, spm).otherwise(out)
