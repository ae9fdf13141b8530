"""Packing documents into training sequences, similar ones next to each other.

Every document's tokens are hashed into a vector, which is projected to a few
dimensions and placed on a Hilbert curve. In the order of the curve, neighbours
mostly resemble each other. Laid end to end in that order, the documents fill
one sequence after the other; a document that runs over a sequence's end goes on
in the next one. Only the very last tokens do not fill a sequence. They make up
shorter ones whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.columns import share_package, slices
from clicktide.llm.words import mix
from clicktide.workspace import materialize, new_work_dir

#: Length of the hashed vectors, and the dimensions and bits per dimension of the curve.
BUCKETS, DIMENSIONS, BITS = 256, 4, 15


class TokenEncoder:
    """Ids as the tokenizers library gives them for a byte-level BPE file, made by tiktoken, which is faster."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        made = [vocabulary["".join(pair)] for pair in merges]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"] \
                or made != sorted(made):
            raise ValueError("not a plain byte-level BPE tokenizer file with ids in the order of its merges")
        # In the file, bytes that are no visible characters are written as the code points from 256 on.
        shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        value = {chr(b): b for b in shown}
        value |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        # The pattern that byte-level BPE splits texts with before merging.
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.library = tiktoken.Encoding(os.path.basename(tokenizer_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        self.dtype = "<u2" if self.library.max_token_value < 1 << 16 else "<u4"

    def encode(self, text: str | None) -> np.ndarray:
        return self.library.encode_to_numpy(text or "", allowed_special="all").astype(self.dtype)


@cache
def encoder(tokenizer_file: str) -> TokenEncoder:
    """The worker's encoder, kept between tasks."""
    return TokenEncoder(tokenizer_file)


def hilbert_key(cell: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below 2**bits.

    Quadrants are turned and mirrored from the largest to the smallest, as each
    has to begin where the one before it ends; then the numbers' bits, as a Gray
    code, are read across the dimensions.
    """
    x = cell.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in x:
            upper = axis >> level & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & lower)
            x[0] ^= np.where(upper, lower, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, 0)
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """Where documents of these token ids lie on the curve."""
    row = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    bucket = mix(np.concatenate(ids).astype(np.uint64) + np.uint64(1)) % np.uint64(BUCKETS)
    vectors = np.sqrt(np.bincount(row * BUCKETS + bucket.astype(np.int64), minlength=len(ids) * BUCKETS).reshape(-1, BUCKETS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = (mix(np.arange(BUCKETS * DIMENSIONS, dtype=np.uint64) + np.uint64(1 << 32)) & np.uint64(1)).astype(float) * 2 - 1
    place = vectors @ signs.reshape(BUCKETS, DIMENSIONS) / 8     # nearly always between -0.5 and 0.5
    return hilbert_key(np.clip((place + 0.5) * 2**BITS, 0, 2**BITS - 1), BITS)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    A document's tokens are those of its whole text and end_id; a NULL text
    counts as empty. Each piece holds those from start on, and stands at offset
    in its sequence; ids are little-endian unsigned 32-bit integers. Every row
    of docs is packed on its own, also those that share a doc_id or have none.

    Token ids are stored once. Only their numbers are sorted, in ranges that
    split documents of equal content too, and what reaches the driver is one
    sum. The result does not depend on how the input is partitioned, but for the
    order of rows that share both doc_id and place on the curve.
    """
    if length < 1:
        raise ValueError("length must be positive")
    share_package(docs)
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing")

    def encode(batches):
        known = encoder(tokenizer_file)
        end = np.array([end_id], known.dtype)
        for batch in batches:
            for part in slices(batch, 1):
                ids = [np.concatenate([known.encode(t), end]) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(curve_keys(ids)), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.tobytes() for i in ids], pa.binary())], names=["doc_id", "key", "doc_tokens", "tokens"])

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .mapInArrow(encode, "doc_id long, key long, doc_tokens long, tokens binary")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)

    def add_up(batches):
        range_, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = total + np.cumsum(batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(sums), range_, np.int64)), pa.array(sums), batch.column(1)],
                names=["row", "range", "sum", "doc_tokens"])
            total = int(sums[-1]) if len(sums) else total

    order = ["key", "doc_id", "row"]
    placed = materialize(stored.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("row", "doc_tokens").mapInArrow(add_up, "row long, range long, sum long, doc_tokens long"))
    ranges = placed.groupBy("range").agg(F.max("sum").alias("size"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    total = placed.agg(F.sum("doc_tokens")).first()[0] or 0
    starts = placed.join(F.broadcast(ranges), "range").select("row", (F.col("before") + F.col("sum") - F.col("doc_tokens")).alias("place"))

    # Where the sequences after the last full one begin.
    edges = [total // length * length]
    for bit in range(length.bit_length() - 1, -1, -1):
        if total % length >> bit & 1:
            edges.append(edges[-1] + (1 << bit))
    edges = np.array(edges)

    def cut(batches):
        dtype = encoder(tokenizer_file).dtype
        for batch in batches:
            for part in slices(batch, 2):
                rows = []
                for doc, n, tokens, place in zip(*part.to_pydict().values()):
                    ids, start = np.frombuffer(tokens, dtype).astype("<u4"), 0
                    while start < n:
                        at = place + start
                        if at < edges[0]:
                            number, first, stop = at // length, at // length * length, (at // length + 1) * length
                        else:
                            i = int(np.searchsorted(edges, at, "right"))
                            number, first, stop = edges[0] // length + i - 1, edges[i - 1], edges[i]
                        size = int(min(n - start, stop - at))
                        rows.append((doc, start, size, n, int(number), int(at - first), ids[start:start + size].tobytes()))
                        start += size
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 6 + [pa.binary()]
    return (stored.join(starts, "row").select("doc_id", "doc_tokens", "tokens", "place")
            .mapInArrow(cut, ", ".join(f"{name} long" for name in names[:-1]) + ", ids binary"))


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from their pieces: sequence_id, n_tokens, doc_ids and ids, both in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts.ids", F.lit(b""), lambda all_, ids: F.concat(all_, ids)).alias("ids")))
