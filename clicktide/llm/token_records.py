"""Token ids of documents as framed binary records with an offset index.

A folder of records holds ``data/``, files written in ascending document order,
and ``index/``, a Parquet table with one row per record. One record is

    8 bytes   length of the body, little-endian
    4 bytes   masked CRC-32 of those 8 bytes
    body      document id (8 bytes, signed), bytes per token id (1 byte: 2 or 4),
              then the token ids, little-endian
    4 bytes   masked CRC-32 of the body
    1 byte    line feed

A masked checksum is the CRC rotated right by 15 bits plus 0xA282EAD8, so that
checksums of data that hold checksums stay sound. A reader that shuffles takes
rows of the index in any order and seeks to each record's offset.
"""

from __future__ import annotations

import os
import struct
from functools import cache
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.columns import share_package, slices
from clicktide.llm.memo import Memo

#: A file ends after so many records or bytes, whichever comes first.
RECORDS_PER_FILE = 4096
FILE_BYTES = 16 << 20


def masked_crc(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    """One record of a document's token ids, each stored in width bytes."""
    body = struct.pack("<qB", doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(body))
    return b"".join([length, struct.pack("<I", masked_crc(length)), body, struct.pack("<I", masked_crc(body)), b"\n"])


def parse(record: bytes | memoryview) -> tuple[int, np.ndarray]:
    """Document id and token ids of one framed record; raises if it is damaged."""
    length, length_crc = struct.unpack_from("<QI", record)
    body = record[12:12 + length]
    if masked_crc(record[:8]) != length_crc or len(record) != length + 17 \
            or masked_crc(body) != struct.unpack_from("<I", record, 12 + length)[0]:
        raise ValueError("damaged token record")
    doc_id, width = struct.unpack_from("<qB", body)
    return doc_id, np.frombuffer(body, f"<u{width}", offset=9)


def read_record(file: BinaryIO, offset: int, n_bytes: int) -> tuple[int, np.ndarray]:
    """The record that an index row points to, from its open data file."""
    file.seek(offset)
    return parse(file.read(n_bytes))


class WordEncoder:
    """Encodes texts as the tokenizers library does, each different word once.

    Only for vocabularies that drop white space, whose tokens end with words.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        if self._whole(b"a b") != self._whole(b"a") + self._whole(b"b"):
            raise ValueError("this vocabulary keeps white space")
        self.model = self.tokenizer.model
        #: Words of ASCII letters need none of the library's text preparation, which costs more than
        #: the merges, if case is ignored and no added token can stand inside them.
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.direct = not any(t.isalpha() for t in added) and all(
            self._letters(w) == self._whole(w) for w in (b"a", b"Zebra", b"THE", b"quickbrownfoxjumpsoverthelazydog"))
        #: Marks that are tokens of their own after a word.
        self.marks = {m: self._whole(m) for m in (b".", b",", b";", b":", b"!", b"?")
                      if self._whole(b"abc" + m) == self._whole(b"abc") + self._whole(m)}
        self.by_word = Memo(self.encode_word)

    def _whole(self, text: bytes) -> bytes:
        return self._pack(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    def _letters(self, word: bytes) -> bytes:
        return self._pack([token.id for token in self.model.tokenize(word.lower().decode())])

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def encode_word(self, word: bytes) -> bytes:
        if self.direct and word.isalpha():
            return self._letters(word)
        if self.direct and word[-1:] in self.marks and word[:-1].isalpha():
            return self._letters(word[:-1]) + self.marks[word[-1:]]
        return self._whole(word)

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.by_word.__getitem__, (text or "").encode().split())), f"<u{self.width}")


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(tokenizer_file)


def write_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                  doc_id: str = "doc_id", text: str = "text",
                  records_per_file: int = RECORDS_PER_FILE) -> None:
    """Encode whole texts, append end_id to each, and write records and index to path.

    A NULL text counts as empty, so its record holds end_id alone. Rows without
    a doc_id are not written; rows that share one each get a record. The data
    goes through Spark's own file commit, so a lost executor leaves no partial
    files, and path may lie on any storage Spark can write.
    """
    share_package(docs)
    ordered = (docs.where(F.col(doc_id).isNotNull())
               .select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def run(batches):
        words = encoder(tokenizer_file)
        end = np.array([end_id], f"<u{words.width}")
        records, size = [], 0

        def file():
            """A row with all bytes of one file but its last line feed, which the text writer adds."""
            return pa.RecordBatch.from_arrays([pa.array([b"".join(records)[:-1]], pa.binary())], names=["records"])

        for batch in batches:
            for part in map(pa.RecordBatch.to_pydict, slices(batch, 1)):
                for i, t in zip(part["doc_id"], part["text"]):
                    records.append(frame(i, np.concatenate([words.encode(t), end]), words.width))
                    size += len(records[-1])
                    if len(records) >= records_per_file or size >= FILE_BYTES:
                        yield file()
                        records, size = [], 0
        if records:
            yield file()

    # The text writer puts a string's bytes down as they are.
    (ordered.mapInArrow(run, "records binary").select(F.col("records").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(f"{path}/data"))
    spark = docs.sparkSession
    read_records(spark, path).drop("ids").write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of a folder of records: all that read_records gives but the ids.

    It was made by reading the finished files back, so its counts and checksums
    are those of what is stored.
    """
    return spark.read.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records: file, offset, n_bytes, doc_id, n_tokens, ids_crc32 and ids.

    ids_crc32 is the unsigned CRC-32 of the ids as little-endian 32-bit
    integers; ids holds those bytes. Every checksum is verified.
    """
    files = spark.read.format("binaryFile").load(f"{path}/data").select("path", "content")
    share_package(files)

    def run(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = memoryview(content.as_buffer())
                at, rows = 0, []
                while at < len(content):
                    size = struct.unpack_from("<Q", content, at)[0] + 17
                    doc_id, ids = parse(content[at:at + size])
                    wide = ids.astype("<u4").tobytes()
                    rows.append((name, at, size, doc_id, len(ids), crc32(wide), wide))
                    at += size
                    if len(rows) == 256 or at >= len(content):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows = []

    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["file", "offset", "n_bytes", "doc_id", "n_tokens", "ids_crc32", "ids"]
    return files.mapInArrow(run, "file string, offset long, n_bytes long, doc_id long, n_tokens long, "
                                 "ids_crc32 long, ids binary")


def record_starts(records: DataFrame) -> DataFrame:
    """Records (or their index) with start, the number of ids before each in document order.

    Files follow each other by their first document, so only one row per file
    is summed in one place; within a file the sum runs over its own records.
    """
    files = records.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return (records.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(files, "file").withColumn("start", F.col("file_start") + F.col("in_file")).drop("file_start", "in_file"))
