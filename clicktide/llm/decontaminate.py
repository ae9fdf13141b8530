"""Finding benchmark passages in training documents by winnowed fingerprints.

Of every window of consecutive k-word hashes the smallest is a fingerprint, in
documents and benchmark items alike. Two texts that share `span` words in a row
therefore share a fingerprint inside them. Each shared fingerprint is extended to
the runs of `span` words that it stands for, and those that an item holds are
hits; neighbouring hits make up whole passages.

Work grows with the lengths of the texts, not with the number of places where
their fingerprints meet: a text that repeats one word meets an item that does the
same once for each of its own words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.llm.columns import with_text_columns
from clicktide.llm.words import ALPHANUMERIC, Words, grams, split_words

#: Words hashed together; must be below the shortest shared span to be found.
GRAM = 8
#: Most benchmark text that one index, and so one broadcast, holds.
INDEX_BYTES = 32 << 20


def winnow(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the fingerprints of all runs of span words."""
    _, place, at, value = runs(words, span)
    place = np.unique(place)
    return at[place], value[place]


def runs(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of every run of span words inside a text, and the number of its
    fingerprint among all hashes; then those hashes' first words and values."""
    gram = min(GRAM, span)
    at, value = grams(words, gram)
    width = span - gram + 1
    n = len(at) - width + 1
    if n <= 0:
        return at[:0], at[:0], at, value
    least, place = value[:n].copy(), np.arange(n)
    for j in range(1, width):
        lower = value[j:j + n] < least
        least[lower], place[lower] = value[j:j + n][lower], np.flatnonzero(lower) + j
    inside = at[width - 1:] - at[:n] == width - 1  # windows inside one text
    return at[:n][inside], place[inside], at, value


class BenchmarkIndex:
    """Fingerprints and runs of some benchmark items."""

    def __init__(self, item_ids: list, texts: list, span: int):
        self.span = span
        self.item_ids = np.array(item_ids, np.int64)
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.prints = np.unique(winnow(words, span)[1])
        sizes = words.counts()
        #: By length of run, their hashes and the items that hold each: those of span words, and whole shorter items.
        self.runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in {span, *np.unique(sizes[(sizes > 0) & (sizes < span)]).tolist()}:
            first, value = grams(words, n)
            item = words.row[first]
            if n < span:
                first, value, item = (x[sizes[item] == n] for x in (first, value, item))
            held = np.unique(np.stack([value.view(np.int64), item], 1), axis=0)
            value, edges = np.unique(held[:, 0], return_index=True)
            self.runs[n] = value, np.append(edges, len(held)), held[:, 1]

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """First word and word after the last of every run that items hold, and
        (text, item) for all texts with such runs."""
        starts, stops, items = [], [], []
        for n, (known, edges, item) in self.runs.items():
            first, value = grams(words, n)
            if n == self.span:  # only runs whose fingerprint is shared can be held by an item
                begin, place, _, prints = runs(words, n)
                shared = np.isin(prints[place], self.prints)
                kept = np.isin(first, begin[shared])
                first, value = first[kept], value[kept]
            value = value.view(np.int64)
            at = np.minimum(np.searchsorted(known, value), max(len(known) - 1, 0))
            held = known[at] == value if len(known) else np.zeros(len(value), bool)
            starts.append(first[held])
            stops.append(first[held] + n)
            pair = np.unique(np.stack([words.row[first[held]], at[held]], 1), axis=0)
            size = edges[pair[:, 1] + 1] - edges[pair[:, 1]] if len(pair) else pair[:, 0]
            own = np.repeat(edges[pair[:, 1]] - np.cumsum(size) + size, size) + np.arange(size.sum()) if len(pair) else size
            items.append((np.repeat(pair[:, 0], size), item[own]))
        return np.concatenate(starts), np.concatenate(stops), items


def passages(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words merged where they overlap or touch within a text; row is that of each word."""
    depth = np.zeros(len(row) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, stop, -1)
    hit = np.cumsum(depth)[:-1] > 0
    edge = np.append(True, row[1:] != row[:-1])[:len(row)]
    first = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])[:len(row)]))
    last = np.flatnonzero(hit & (np.append(edge[1:], True)[:len(row)] | ~np.append(hit[1:], False)[:len(row)]))
    return first, last + 1


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, span: int = 13, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  index_bytes: int = INDEX_BYTES) -> DataFrame:
    """docs with n_words, n_hit, hit_spans and item_ids.

    Words are runs of letters and digits with A-Z lower-cased. A word is hit if
    it lies in a run of span words that an item holds too; an item of fewer
    words is sought whole. hit_spans are the stretches of hit words as positions
    [start, stop); with several indexes they may overlap. item_ids are the items they come from.
    NULL, empty and wordless texts have no hits, and NULL ids or wordless items
    none to give. Columns of docs with these names are replaced.

    Documents are scanned in place, without a shuffle. The benchmark is
    broadcast as an index of at most index_bytes of text; a larger one is cut
    into several such indexes, which all see every document.
    """
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // index_bytes
    names = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex([r.id for r in rows], [r.text for r in rows], span))
        spans, ids = f"_spans_{part}", f"_items_{part}"
        names.append((spans, ids))
        docs = _scan(docs, index, text, spans, ids)
    spans = F.array_sort(F.concat(*[F.col(s) for s, _ in names]))
    merged = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct((done["n"] + F.greatest(s["stop"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("n"),
                                 F.greatest(s["stop"], done["end"]).alias("end")))
    added = {"n_hit": merged["n"].cast("long"), "hit_spans": spans,
             "item_ids": F.array_sort(F.array_distinct(F.concat(*[F.col(i) for _, i in names])))}
    hidden = {n for pair in names for n in pair}
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in hidden and c.lower() not in added],
                       *[value.alias(name) for name, value in added.items()])


def _scan(docs: DataFrame, index, text: str, spans: str, ids: str) -> DataFrame:
    def start():
        known: BenchmarkIndex = index.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            words = split_words(texts, ALPHANUMERIC)
            sizes = words.counts()
            start, stop, items = known.hits(words)
            first, stop = passages(words.row, start, stop)
            row = words.row[first]
            begin = (np.cumsum(sizes) - sizes)[row]

            def grouped(row, *values):
                """Different values per text, as list offsets and columns."""
                table = np.unique(np.stack([row, *values], 1), axis=0)
                edges = np.searchsorted(table[:, 0], np.arange(len(sizes) + 1))
                return pa.array(edges, pa.int32()), [table[:, i + 1] for i in range(len(values))]

            edges, (a, b) = grouped(row, first - begin, stop - begin)
            stretches = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(
                [pa.array(a, pa.int32()), pa.array(b, pa.int32())], ["start", "stop"]))
            owner, item = (np.concatenate(x) for x in zip(*items))
            edges, (found,) = grouped(owner, known.item_ids[item])
            return [pa.array(sizes, pa.int64()), stretches, pa.ListArray.from_arrays(edges, pa.array(found, pa.int64()))]
        return compute

    return with_text_columns(docs, text, [T.StructField("n_words", T.LongType()), T.StructField(spans, _SPANS),
                                          T.StructField(ids, T.ArrayType(T.LongType()))], start)
