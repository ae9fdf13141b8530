"""Exact top-k search by inner product, with a KD-tree per shard of vectors.

Queries are handled in blocks. A task takes one block through its shards one
after the other and carries every query's k-th best score along, so later trees
are pruned by what earlier ones gave.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.columns import share_package

LEAF = 256
SHARD_ROWS = 2048
SHARDS_PER_TASK = 4
QUERY_ROWS = 512


def kd_order(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows in leaf order: halves by the median of the widest coordinate, ties by id."""
    done, pending = [], [np.argsort(ids)]
    while pending:
        rows = pending.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        own = vectors[rows]
        widest = np.argmax(own.max(0) - own.min(0))
        rows = rows[np.argsort(own[:, widest], kind="stable")]
        middle = (len(rows) // 2 + LEAF - 1) // LEAF * LEAF  # leaves are full, but for the last
        pending += [rows[middle:], rows[:middle]]
    return np.concatenate(done)


class Best:
    """The k best (score, id) of each query so far; ties go to smaller ids."""

    def __init__(self, n: int, k: int):
        self.score = np.full((n, k), -np.inf)
        self.id = np.full((n, k), np.iinfo(np.int64).max)

    def take(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer scores (queries x candidates) of the candidates ids."""
        row, column = np.nonzero(scores >= self.score[queries, -1:])
        if not len(row):
            return
        hit, first, times = np.unique(row, return_index=True, return_counts=True)
        shape = len(hit), int(times.max())
        new_score, new_id = np.full(shape, -np.inf), np.full(shape, np.iinfo(np.int64).max)
        at = np.repeat(np.arange(len(hit)), times), np.arange(len(row)) - np.repeat(first, times)
        new_score[at], new_id[at] = scores[row, column], ids[column]
        own = queries[hit]
        score = np.concatenate([self.score[own], new_score], 1)
        id_ = np.concatenate([self.id[own], new_id], 1)
        order = np.lexsort((id_, -score), axis=1)[:, :self.score.shape[1]]
        self.score[own] = np.take_along_axis(score, order, 1)
        self.id[own] = np.take_along_axis(id_, order, 1)


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, best: Best) -> None:
    """Best-first walk of one shard's tree, given in leaf order, for a block of queries.

    A box of vectors gives a query at most the sum, over coordinates, of the
    larger product with its two edges. Boxes are visited from the highest bound
    on, each only for the queries whose k-th score it can reach.
    """
    starts = np.arange(0, len(ids), LEAF)
    levels = [(np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))]
    while len(levels[-1][0]) > 1:
        halves = np.arange(0, len(levels[-1][0]), 2)
        levels.append((np.minimum.reduceat(levels[-1][0], halves), np.maximum.reduceat(levels[-1][1], halves)))
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)

    def bound(level, node, some):
        low, high = levels[level]
        return plus[some] @ high[node] + minus[some] @ low[node]

    everyone = np.arange(len(queries))
    top = len(levels) - 1
    first = bound(top, 0, everyone)
    agenda = [(-first.max(), top, 0, everyone, first)]
    while agenda:
        _, level, node, some, bounds = heapq.heappop(agenda)
        some = some[bounds >= best.score[some, -1]]
        if not len(some):
            continue
        if level:
            for child in range(2 * node, min(2 * node + 2, len(levels[level - 1][0]))):
                bounds = bound(level - 1, child, some)
                heapq.heappush(agenda, (-bounds.max(), level - 1, child, some, bounds))
            continue
        leaf = slice(node * LEAF, (node + 1) * LEAF)
        scores = queries[some] @ vectors[leaf].T
        scores[query_ids[some][:, None] == ids[leaf][None, :]] = -np.inf
        scores[np.isneginf(scores)] = np.nan  # never offered
        best.take(some, scores, ids[leaf])


def _pack(rows: DataFrame, block: str, tree: bool) -> DataFrame:
    """One row per block: its ids and vectors as bytes, in KD-tree order for shards."""
    share_package(rows)

    def pack(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = kd_order(vectors, ids) if tree else np.argsort(ids)
        small = vectors.astype(np.float32)
        if np.array_equal(small, vectors):
            vectors = small
        return pa.table({"block": table[block][:1], "dims": table["dims"][:1], "ids": pa.array([ids[order].tobytes()]),
                         "vectors": pa.array([vectors[order].tobytes()]), "kind": pa.array([vectors.dtype.str])})

    return rows.groupBy(block, "dims").applyInArrow(pack, "block long, dims int, ids binary, vectors binary, kind string")


def is_finite(vector: Column) -> Column:
    """Whether an array holds neither NULL nor non-finite values."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors.

    The score is the inner product in double precision; ties go to the smaller
    vec_id, and a row with the query's own id is no candidate. With fewer
    candidates than k, all are returned. Rows with a NULL id, or a vector that
    is NULL, empty or holds NULL or non-finite values, take no part; repeated
    rows count once, and vectors are only compared with those of equal length.

    Work is the number of query blocks times shards, as exact search asks for;
    what moves is packed vectors, and only k rows per query leave each task.
    """
    def clean(df):
        v = F.col(vector).cast("array<double>")
        return (df.select(F.col(vec_id).cast("long").alias("id"), v.alias("vector"), F.size(v).alias("dims"))
                .where(F.col("id").isNotNull() & (F.col("dims") > 0) & is_finite(F.col("vector"))).distinct())

    rows, asked = clean(vectors), clean(queries)
    shards = 1 + vectors.count() // SHARD_ROWS
    blocks = 1 + queries.count() // QUERY_ROWS
    share = lambda n: F.pmod(F.xxhash64("id"), F.lit(n).cast("long"))
    shard = _pack(rows.withColumn("shard", share(shards)), "shard", True).withColumnRenamed("block", "shard")
    block = _pack(asked.withColumn("part", share(blocks)), "part", False).select(
        F.col("block").alias("to"), "dims", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("kind").alias("q_kind"))
    met = (shard.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
           .withColumn("lane", F.floor(F.col("shard") / SHARDS_PER_TASK))
           .join(block, ["to", "dims"]))

    def run(table: pa.Table) -> pa.Table:
        read = lambda row, data, kind: np.frombuffer(data, kind).reshape(-1, row["dims"]).astype(np.float64)
        best = None
        for i in range(table.num_rows):
            row = table.slice(i, 1).to_pylist()[0]
            if best is None:
                query_ids, queries = np.frombuffer(row["q_ids"], np.int64), read(row, row["q_vectors"], row["q_kind"])
                best = Best(len(query_ids), k)
            search(read(row, row["vectors"], row["kind"]), np.frombuffer(row["ids"], np.int64), queries, query_ids, best)
        found = np.isfinite(best.score)
        return pa.table({"query_id": np.repeat(query_ids, found.sum(1)), "vec_id": best.id[found], "score": best.score[found]})

    best = met.groupBy("to", "dims", "lane").applyInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
