"""Removing passages that other documents, or earlier places, already hold.

Texts are cut into units: lines, and the sentences in them. Only a unit's words
count, so case, spacing and punctuation do not matter. Digests of all units are
grouped globally. A unit's earliest occurrence, by document and place, stays. At
every other one the text is compared word by word with the surroundings of the
earliest, so that a passage is found whole though it begins or ends inside a
sentence. Stretches that overlap or touch make up one passage.

A passage without any whole unit of UNIT_WORDS words, such as a piece from the
inside of one long sentence, is not found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.columns import lists, share_package, slices
from clicktide.llm.words import ALPHANUMERIC, Words, keys, mix, split_words
from clicktide.workspace import fits_broadcast, materialize

#: Words from which a unit is compared by itself.
UNIT_WORDS = 4
#: Most digests that are sent to the units instead of shuffling those.
BROADCAST_ROWS = 1_000_000
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def _units(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every unit and the word after its last."""
    if not len(words.start):
        return words.start, words.start
    ends = np.append(0, np.cumsum(_ENDS[words.data]))
    apart = (ends[words.start[1:]] > ends[words.stop[:-1]]) | (words.row[1:] != words.row[:-1])
    first = np.append(0, np.flatnonzero(apart) + 1)
    return first, np.append(first[1:], len(words.start))


def _digests(words: Words, first: np.ndarray, stop: np.ndarray, seed: int) -> np.ndarray:
    """64 bits of each unit's words in their order."""
    if not len(first):
        return np.zeros(0, np.int64)
    place = np.arange(len(words.hash)) - np.repeat(first, stop - first)
    return mix(np.add.reduceat(words.hash * keys(int(place.max()) + 1, seed)[place], first)).view(np.int64)


def _list_units(batches):
    """Digest and number in its text of every unit that is long enough."""
    for batch in batches:
        for part in slices(batch, 2):
            words = split_words(part.column(2), ALPHANUMERIC)
            first, stop = _units(words)
            row = words.row[first]
            number = np.arange(len(first)) - np.searchsorted(row, row)
            long = np.flatnonzero(stop - first >= UNIT_WORDS)
            own = pa.array(row[long])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(own), part.column(1).take(own), pa.array(number[long], pa.int32()),
                 pa.array(_digests(words, first, stop, 101)[long])], names=["id", "version", "number", "a"])


def _surroundings(batches):
    """The listed units with offsets, a second digest, and the words beside them that may have to be compared.

    A word beside a unit is its hash's upper 32 bits and the character offset of
    its far end. The words of a neighbouring unit that is repeated itself are
    left out, except around units that may be the earliest.
    """
    for batch in batches:
        for part in slices(batch, 2):
            words = split_words(part.column(2), ALPHANUMERIC)
            first, stop = _units(words)
            row = words.row[first]
            n, sizes = len(first), part.column(3).value_lengths().to_numpy()
            listed = np.repeat(np.searchsorted(row, np.arange(part.num_rows)), sizes) + part.column(3).flatten().to_numpy()
            early = part.column(4).flatten().to_numpy(zero_copy_only=False).astype(bool)
            late = np.zeros(n + 2, bool)
            late[listed[~early] + 1] = True
            character = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
            origin = character[words.offsets[:-1]]
            begin, end = character[words.start] - origin[words.row], character[words.stop] - origin[words.row]
            upper = (words.hash >> np.uint64(32) << np.uint64(32)).view(np.int64)
            # On each side, compare up to the next unit that is long enough and with it, unless it is repeated itself.
            long = stop - first >= UNIT_WORDS
            text_start, text_end = np.diff(row, prepend=-1) != 0, np.diff(row, append=part.num_rows) != 0
            up = np.minimum.accumulate(np.append(np.where(long | text_end, np.arange(n), n - 1), n - 1)[::-1])[::-1][listed + 1]
            down = np.append(0, np.maximum.accumulate(np.where(long | text_start, np.arange(n), 0)))[listed]
            beside = []
            for other, near, far in ((down, stop, first), (up, first, stop)):
                whole = early | ~late[other + 1]
                size = np.abs(np.where(whole, far[other], near[other]) - (first if other is down else stop)[listed])
                size = np.where((other != listed) & (row[other] == row[listed]), size, 0)
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = np.repeat(first[listed], size) - 1 - place if other is down else np.repeat(stop[listed], size) + place
                beside.append(lists(upper[at] | (begin if other is down else end)[at], size))
            own = pa.array(row[listed])
            at = first[listed] - np.searchsorted(words.row, row[listed])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(own), part.column(1).take(own), pa.array(_digests(words, first, stop, 101)[listed]),
                 pa.array(_digests(words, first, stop, 202)[listed]), pa.array(early), pa.array(at, pa.int32()),
                 pa.array((stop - first)[listed], pa.int32()), pa.array(begin[first[listed]], pa.int32()),
                 pa.array(end[stop[listed] - 1], pa.int32()), *beside],
                names=["id", "version", "a", "b", "early", "at", "n", "start", "stop", "left", "right"])


def _agreeing(one: str, other: str) -> Column:
    """How many of the first words of two lists are equal."""
    differ = F.zip_with(one, other, lambda x, y: ~F.shiftright(x, 32).eqNullSafe(F.shiftright(y, 32)))
    found = F.array_position(differ, True)
    return F.when(found > 0, found - 1).otherwise(F.size(differ)).cast("int")


def repeated_passages(docs: DataFrame, min_words: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages to remove: doc_id, version, start, stop, n_words and first_doc_id.

    All words that lie in a repeated unit, or beside one and are equal there,
    belong to a passage, which counts from min_words words on. Earliest is the
    smallest doc_id, and within a text the first place. start and stop are
    character offsets in the original text, and first_doc_id is the smallest
    document that holds a part of the passage. version is a hash of the text:
    rows that share a doc_id count as one document, yet each keeps its own
    offsets. Rows without a doc_id and texts without long enough units have no
    passages.

    Digests are counted with partial sums before the shuffle. Texts move once,
    and only those with a unit that occurs again.
    """
    share_package(docs)
    texts = (docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
             .select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")))
    units = texts.mapInArrow(_list_units, "id long, version long, number int, a long")
    common = materialize(units.groupBy("a").agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("least"))
                         .where("times > 1").select("a", "least"))
    side = F.broadcast(common) if fits_broadcast(common, BROADCAST_ROWS) else common
    early = F.col("id") == F.col("least")
    places = materialize(units.join(side, "a").groupBy("id", "version")
                         .agg(F.sort_array(F.collect_set(F.struct("number", early.alias("early")))).alias("units"))
                         .select("id", "version", F.col("units.number").alias("numbers"), F.col("units.early").alias("early")))
    found = materialize(texts.join(places, ["id", "version"]).select("id", "version", "text", "numbers", "early")
                        .mapInArrow(_surroundings, "id long, version long, a long, b long, early boolean, at int, n int, start int, stop int, "
                                                   "left array<long>, right array<long>"))
    # Materialized, so that the join shuffles both sides anew and can split a hot unit.
    earliest = materialize(found.where("early").groupBy("a", "b").agg(F.min(F.struct("id", "version", "at", "left", "right")).alias("first")))
    here = F.struct("id", "version", "at") == F.struct("first.id", "first.version", "first.at")
    left, right = _agreeing("left", "first.left"), _agreeing("right", "first.right")
    edge = lambda side, size, own: F.when(size > 0, F.get(side, size - 1).bitwiseAND(0xFFFFFFFF)).otherwise(F.col(own))
    stretches = (found.join(earliest, ["a", "b"]).where(~here).withColumns({"before": left, "after": right})
                 .select("id", "version", (F.col("at") - F.col("before")).alias("at"), (F.col("at") + F.col("n") + F.col("after")).alias("end"),
                         edge("left", F.col("before"), "start").alias("start"), edge("right", F.col("after"), "stop").alias("stop"),
                         F.col("first.id").alias("least")))
    order = Window.partitionBy("id", "version").orderBy("at", "end")
    so_far = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("at") > so_far, F.lit(True)).cast("int")
    return (stretches.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order))
            .groupBy("id", "version", "passage")
            .agg(F.min("start").cast("int").alias("start"), F.max("stop").cast("int").alias("stop"),
                 (F.max("end") - F.min("at")).cast("long").alias("n_words"), F.min("least").alias("first_doc_id"))
            .where(F.col("n_words") >= min_words)
            .select(F.col("id").alias("doc_id"), "version", "start", "stop", "n_words", "first_doc_id"))


def remove_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with the passages cut out of text, by the offsets that repeated_passages gives."""
    cuts = (passages.groupBy(F.col("doc_id").alias("id"), "version")
            .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts")))
    # All of a row's columns stay inside one, so that none can clash with the helper columns.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).cast("long").alias("id"),
                       F.xxhash64(text).alias("version"))
    joined = rows.join(cuts, ["id", "version"], "left")
    whole = F.col("row").getField(text)
    begin = lambda i: F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0))
    end = lambda i: F.coalesce(F.get("cuts", i)["start"], F.length(whole))
    kept = F.array_join(F.transform(F.sequence(F.lit(0), F.size("cuts")),
                                    lambda i: F.substring(whole, begin(i) + 1, end(i) - begin(i))), "")
    return joined.select(*[(F.when(F.col("cuts").isNull(), whole).otherwise(kept) if c == text else F.col("row").getField(c)).alias(c)
                           for c in docs.columns])
