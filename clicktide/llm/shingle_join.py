"""Near-duplicate documents: a similarity join on sets of word shingles.

1. Texts with equal sets become one node, so copies cost nothing further.
2. Each set is cut into more parts than two linked sets can differ in, so any
   two linked sets have an equal part. The hashes of its parts are a document's
   signatures, and documents that share one are joined into neighbourhoods.
   Signatures travel in packed arrays, each at most once per array.
3. Passages that many texts quote can join most of a corpus into one
   neighbourhood. Large ones are therefore split: their sets are cut into more
   parts than needed, so that linked sets have many in common, and each set may
   leave out as many of its most frequent signatures.
4. Inside a neighbourhood an R-tree over group counts finds and verifies the
   links (see count_tree).
5. Links are merged into groups.

The result is exact: no bucket, candidate list or group is cut.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.llm.columns import lists, share_package, slices, with_text_columns
from clicktide.llm.components import components
from clicktide.llm.count_tree import SetJoin
from clicktide.llm.words import NOT_BLANK, mix, shingles, split_words
from clicktide.workspace import checkpoint_root, materialize

#: Shingles compared in one task; larger neighbourhoods are cut into blocks that meet pairwise.
BLOCK_SHINGLES = 2_000_000
#: Signatures that are sorted together before they are dealt to their buckets.
PACK_SIGNATURES = 1_000_000
#: Shingles behind one bucket of signatures; a set has about half as many signatures as shingles.
BUCKET_SHINGLES = 2_000_000
#: Parts added for splitting large neighbourhoods, as a share of those in which two linked sets can differ.
SURPLUS = 0.5
#: Most rows that are sent to the texts to pick those with neighbours; beyond it both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def _sums(slot: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values per slot, modulo 2**64."""
    low = np.bincount(slot, (value & np.uint64(0xFFFFFFFF)).astype(float), n).astype(np.uint64)
    high = np.bincount(slot, (value >> np.uint64(32)).astype(float), n).astype(np.uint64)
    return low + (high << np.uint64(32))


class Partition:
    """Signatures such that sets with a Jaccard similarity of num / den or more share one.

    Sets of similar size use the same number of parts. A set near the lower end
    of its size class also gives the signatures of the class below, where its
    smaller partners are.

    With a surplus of parts, linked sets have more than one in common. Whatever
    order all signatures are put in, a set may then leave out its last ones, as
    many as its rule says, and still shares one of the others.
    """

    def __init__(self, num: int, den: int, surplus: float = 0, largest: int = 1 << 31):
        self.num, self.den = num, den
        begin, parts, spare = [-(-num // (den - num))], [], []
        while begin[-1] < largest:
            end = max(begin[-1] + 1, -(-begin[-1] * max(5 * num, 4 * den) // (4 * num)))
            smaller = end - 1
            differ = (smaller + smaller * den // num) * (den - num) // (den + num)
            extra = int(surplus * differ)
            while True:  # leave room for the parts that stay empty by chance
                m = differ + 1 + extra
                empty = m * np.exp(-begin[-1] / m)
                if extra >= empty + 0.5 * np.sqrt(empty) or m >= begin[-1]:
                    break
                extra = max(extra + 1, int(empty))
            begin.append(end)
            parts.append(m)
            spare.append(extra)
        self.begin, self.parts, self.spare = np.array(begin), np.array(parts), np.array(spare)

    def signatures(self, row: np.ndarray, value: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, signature, rule) of sets given as sorted (row, value) with their sizes.

        A set's signatures with the same rule belong together; the rule's lower
        half is how many of them may be left out.
        """
        starts = np.cumsum(sizes) - sizes
        sets = np.flatnonzero(sizes >= self.begin[0])
        level = np.searchsorted(self.begin, sizes[sets], "right") - 1
        lower = (level > 0) & (self.num * sizes[sets] <= self.den * (self.begin[level] - 1))
        sets, level = np.concatenate([sets, sets[lower]]), np.concatenate([level, level[lower] - 1])
        found, turn = [(row[:0], value[:0], row[:0])], 0
        while len(sets):
            n, m = sizes[sets], self.parts[level]
            entry = np.repeat(np.arange(len(sets)), n)
            own = value[np.arange(n.sum()) + np.repeat(starts[sets] - (np.cumsum(n) - n), n)]
            first = np.cumsum(m) - m
            slot = first[entry] + (mix(own + np.uint64(2 * turn + 1)) % m[entry].astype(np.uint64)).astype(np.int64)
            total = int(m.sum())
            filled = np.bincount(slot, minlength=total) > 0
            owner = np.repeat(np.arange(len(sets)), m)
            place = (np.arange(total) - first[owner]).astype(np.uint64) + (level[owner].astype(np.uint64) << np.uint64(40)) \
                + (np.uint64(turn) << np.uint64(50))
            signature = mix(_sums(slot, mix(own ^ np.uint64(0x5851F42D4C957F2D)), total) + mix(place + np.uint64(1)))
            surplus = np.bincount(owner[filled], minlength=len(sets)) - (m - self.spare[level])
            rule = (turn << 48) + (level << 32) + np.maximum(surplus, 0)
            found.append((sets[owner[filled]], signature[filled], rule[owner[filled]]))
            # Parts that are empty in both sets tell nothing. With too many of them a
            # set is cut anew; of two linked sets, the one that stops first is enough.
            again = np.bincount(owner[~filled], minlength=len(sets)) > self.spare[level]
            sets, level, turn = sets[again], level[again], turn + 1
        rows, signatures, rules = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(rows, kind="stable")
        return rows[order], signatures[order], rules[order]


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Each text's set size and 128-bit set digest (a, b)."""
    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            row, value = shingles(split_words(texts, NOT_BLANK), words)
            sizes = np.bincount(row, minlength=len(texts))
            digests = [_sums(row, mix(value + np.uint64(seed)), len(texts)).view(np.int64) for seed in (11, 23)]
            return [pa.array(sizes, pa.int64()), *map(pa.array, digests)]
        return compute

    return with_text_columns(docs, "text", [T.StructField(n, T.LongType()) for n in ("n_shingles", "a", "b")], start).drop("text")


def links_by_signature(signature: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each signature's smallest node, as positions in the input, and links (node, least) of its other nodes."""
    order = np.lexsort((node, signature))
    begins = np.ones(len(order), bool)
    begins[1:] = signature[order][1:] != signature[order][:-1]
    first = order[begins]
    others, least = node[order], node[first][np.cumsum(begins) - 1]
    differ = others != least
    links = np.unique(np.rec.fromarrays([others[differ], least[differ]], names="a,b"))
    return first, links["a"], links["b"]


def _dealt(key: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Columns as one row of lists per bucket, which the upper half of the key chooses."""
    bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)
    used = np.flatnonzero(sizes)
    return pa.RecordBatch.from_arrays(
        [pa.array(used), *(lists(c[order].view(np.int64), sizes[used]) for c in columns.values())], names=["bucket", *columns])


def _flat(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table[c].combine_chunks().flatten().to_numpy() for c in columns]


def _deal_links(signature: np.ndarray, node: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Signatures for their buckets, each with its smallest document only.

    The others are linked to that one by a signature of their own, which spreads
    the links of a frequent signature over all buckets.
    """
    first, a, b = links_by_signature(signature, node)
    own = mix(a.astype(np.uint64) + mix(b.astype(np.uint64) + np.uint64(7)))
    signature, node = np.concatenate([signature[first], own, own]), np.concatenate([node[first], a, b])
    return _dealt(signature, buckets, signatures=signature, nodes=node)


def _link(table: pa.Table) -> pa.Table:
    _, a, b = links_by_signature(*_flat(table, "signatures", "nodes"))
    return pa.table({"a": a, "b": b})


def _map_signatures(docs: DataFrame, words: int, partition: tuple, deal, schema: str) -> DataFrame:
    """What deal makes of (signature, node, rule), many documents' at a time."""
    share_package(docs)

    def pack(batches):
        parts, held, size = Partition(*partition), [], 0
        for batch in batches:
            for part in slices(batch, 1):
                row, value = shingles(split_words(part.column(1), NOT_BLANK), words)
                rows, signature, rule = parts.signatures(row, value, np.bincount(row, minlength=part.num_rows))
                held.append((signature, part.column(0).to_numpy()[rows], rule))
                size += len(rows)
                if size >= PACK_SIGNATURES:
                    yield deal(*(np.concatenate(x) for x in zip(*held)))
                    held, size = [], 0
        if size:
            yield deal(*(np.concatenate(x) for x in zip(*held)))

    return docs.where("id is not null").select(F.col("id").cast("long").alias("id"), "text").mapInArrow(pack, schema)


def _candidates(docs: DataFrame, words: int, num: int, den: int, buckets: int) -> DataFrame:
    """Links (a, b) that join all documents sharing a signature."""
    return (_map_signatures(docs, words, (num, den), lambda signature, node, rule: _deal_links(signature, node, buckets),
                            "bucket long, signatures array<long>, nodes array<long>")
            .groupBy("bucket").applyInArrow(_link, "a long, b long"))


def rarest(signature: np.ndarray, node: np.ndarray, rule: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Positions of the signatures that remain when each document leaves out its most frequent ones.

    Signatures that only one document has are not among the rows. They are the
    rarest, so the number to leave out is the same without them.
    """
    order = np.lexsort((signature, count, rule, node))
    begins = np.ones(len(order), bool)
    begins[1:] = (np.diff(node[order]) != 0) | (np.diff(rule[order]) != 0)
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, len(order)))
    place = np.arange(len(order)) - np.repeat(first, sizes)
    return order[place < np.repeat(sizes, sizes) - (rule[order] & 0xFFFFFFFF)]


def _rare_candidates(docs: DataFrame, words: int, num: int, den: int, buckets: int) -> DataFrame:
    """Links (a, b) like those of _candidates, but without each document's most frequent signatures."""
    def count(table: pa.Table) -> pa.Table:
        signature, node, rule = _flat(table, "signatures", "nodes", "rules")
        _, which, counts = np.unique(signature, return_inverse=True, return_counts=True)
        held = counts[which]
        shared = held > 1
        node = node[shared]
        return pa.Table.from_batches([_dealt(mix(node.astype(np.uint64)), buckets, signatures=signature[shared],
                                             nodes=node, rules=rule[shared], counts=held[shared])])

    def pick(table: pa.Table) -> pa.Table:
        signature, node, rule, held = _flat(table, "signatures", "nodes", "rules", "counts")
        kept = rarest(signature, node, rule, held)
        return pa.Table.from_batches([_deal_links(signature[kept].view(np.uint64), node[kept], buckets)])

    packed = "bucket long, signatures array<long>, nodes array<long>"
    return (_map_signatures(docs, words, (num, den, SURPLUS), lambda signature, node, rule: _dealt(
                signature, buckets, signatures=signature, nodes=node, rules=rule), f"{packed}, rules array<long>")
            .groupBy("bucket").applyInArrow(count, f"{packed}, rules array<long>, counts array<long>")
            .groupBy("bucket").applyInArrow(pick, packed)
            .groupBy("bucket").applyInArrow(_link, "a long, b long"))


def _split_large(docs: DataFrame, near: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """near (node, component, n) with neighbourhoods above BLOCK_SHINGLES split where no link can be."""
    sizes = near.groupBy("component").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK_SHINGLES)
    large = materialize(near.join(sizes.select("component"), "component", "left_semi").select("node", "n"))
    rows, total = large.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not rows:
        return near
    nodes = large.select(F.col("node").alias("id"))
    texts = docs.join(F.broadcast(nodes) if rows <= BROADCAST_ROWS else nodes, "id", "left_semi")
    split = components(_rare_candidates(texts, words, num, den, 1 + total // BUCKET_SHINGLES))
    return (near.join(large.select("node"), "node", "left_anti").select("node", "component", "n")
            .union(split.join(large, "node").select("node", "component", "n")))


def group_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Two
    documents are linked when the Jaccard similarity of their sets of shingles
    (words consecutive words; a shorter text is one shingle) is at least
    similarity. component_id is the smallest doc_id that links reach, the
    document itself included. Texts that are NULL, empty or wordless have no
    shingles and no links. Rows that share a doc_id should hold the same text, as
    different ones can land in different groups; rows without one have no component.
    """
    ratio = Fraction(similarity).limit_denominator(1000)
    num, den = ratio.numerator, ratio.denominator
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    profiles = _profiles(docs, words).checkpoint()
    sets = (profiles.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
            .groupBy("a", "b").agg(F.min("id").alias("node"), F.first("n_shingles").alias("n")))
    buckets = 1 + (profiles.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES
    near = materialize(components(_candidates(docs, words, num, den, buckets)).join(sets.select("node", "n"), "node"))
    groups = components(_verify(docs, _split_large(docs, near, words, num, den), words, num, den))
    nodes = materialize(sets.select("a", "b", "node").join(groups, "node", "left"))
    return (profiles.join(nodes, ["a", "b"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("component_id")))


def _verify(docs: DataFrame, near: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """Links (a, b) that hold, from nodes with their neighbourhood (component) and size n.

    Small neighbourhoods are compared many to a task. A large one is cut into
    blocks of about BLOCK_SHINGLES, and each pair of blocks is a task's work.
    """
    near = near.checkpoint()
    rows, total = near.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tasks = 1 + total // (BLOCK_SHINGLES // 4)
    # Copies alone, which are one node here, have nothing to compare.
    sizes = (near.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("nodes"))
             .where("nodes > 1").drop("nodes"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")) + 1
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y")))).otherwise(
        F.transform(F.sequence(F.lit(1).cast("long"), F.col("blocks")),
                    lambda other: F.struct(F.least(block, other).alias("x"), F.greatest(block, other).alias("y"))))
    units = (near.join(sizes, "component").select("node", "component", "blocks", F.explode(pairs).alias("pair"))
             .select("node", "component", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                     .otherwise(F.col("component")).alias("unit"), "pair.x", "pair.y"))
    if rows * (2 + total // BLOCK_SHINGLES) <= BROADCAST_ROWS:  # no node has more blocks than that
        units = F.broadcast(units)
    share_package(docs)

    def join_unit(table: pa.Table) -> pa.Table:
        table = table.select(["component", "node", "text"]).sort_by("component").combine_chunks()
        rows, values, done = [], [], 0
        for batch in table.to_batches():
            for part in slices(batch, 2):
                row, value = shingles(split_words(part.column(2), NOT_BLANK), words)
                rows.append(row + done)
                values.append(value)
                done += part.num_rows
        row, value = np.concatenate(rows), np.concatenate(values)
        starts = np.searchsorted(row, np.arange(done + 1))
        component, node = table["component"].to_numpy(), table["node"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(component)) + 1).tolist(), done]
        least = []
        for a, b in zip(edges, edges[1:]):
            group = SetJoin(value[starts[a]:starts[b]], starts[a:b + 1] - starts[a], num, den).groups()
            smallest = np.full(b - a, np.iinfo(np.int64).max)
            np.minimum.at(smallest, group, node[a:b])
            least.append(smallest[group])
        return pa.table({"a": node, "b": np.concatenate(least)})

    return (docs.join(units, docs["id"] == units["node"]).select("unit", "x", "y", "component", "node", "text")
            .groupBy("unit", "x", "y").applyInArrow(join_unit, "a long, b long"))
