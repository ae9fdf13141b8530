"""Adding columns to a DataFrame from its text, in bounded Arrow slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 20


def share_package(df: DataFrame) -> None:
    """Let Python workers import this package from where the driver found it."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = df.sparkSession.sparkContext.environment
    paths = env.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([p for p in paths if p] + [root])


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its len + 1 row offsets; NULL counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows holding about size bytes of text each."""
    if not batch.num_rows:
        return
    _, offsets = as_bytes(batch.column(column))
    piece = offsets[:-1] // size
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def with_text_columns(df: DataFrame, text: str, fields: list[T.StructField],
                      start: Callable[[], Callable[[pa.Array], list[pa.Array]]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """df with columns computed from its text column.

    start runs once per task and returns the function from a slice of texts to
    the new columns. A column of df that has a new column's name is replaced.
    No row moves: the plan stays one scan without a shuffle.
    """
    share_package(df)
    new = {f.name.lower() for f in fields}
    at = df.columns.index(text)
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in new]
    schema = T.StructType([df.schema[i] for i in kept] + fields)
    names = schema.names

    def run(batches):
        compute = start()
        for batch in batches:
            for part in slices(batch, at, slice_bytes):
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + compute(part.column(at)), names=names)

    return df.mapInArrow(run, schema)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A list column: row i takes the next sizes[i] values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))
