"""Dropping lines that many documents share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.workspace import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _digest(key: Column) -> Column:
    """128 bits of a key, as two hashes with different starting values."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """docs with shared lines dropped from text, plus n_lines and n_dropped.

    A line whose key has at least min_length characters and stands in at least
    min_documents different documents stays only in the smallest doc_id that
    holds it, with all its repeats there. Other lines stay in their order.
    NULL and empty texts are one empty line. Rows without a doc_id keep all
    their lines and do not count as documents; rows that share a doc_id count
    as one document. A column named n_lines or n_dropped is replaced.

    Only digests of lines are shuffled to be counted, with counts merged before
    the shuffle; texts move once, to meet the positions of their dropped lines.
    A line in a large share of all documents is one row per task in the count,
    and its join partition can be split by adaptive execution.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = (docs.where(F.col(doc_id).isNotNull())
             .select(F.col(doc_id).alias("id"), F.xxhash64(body).alias("version"),
                     F.posexplode(F.split(body, "\n", -1)).alias("at", "line"))
             .select("id", "version", "at", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_length)
             .select("id", "version", "at", _digest(F.col("key")).alias("digest")))
    if min_documents == 2:  # two different ids tell as much as a distinct count, and merge early
        shared = (lines.groupBy("digest").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
                  .where(F.col("keeper") < F.col("last")))
    else:
        shared = (lines.select("digest", "id").distinct().groupBy("digest")
                  .agg(F.min("id").alias("keeper"), F.count("id").alias("n")).where(F.col("n") >= min_documents))
    # Materialized, so that the join shuffles both sides anew and can split a hot digest.
    shared = materialize(shared.select("digest", "keeper"))
    dropped = (lines.join(shared, "digest").where(F.col("id") > F.col("keeper"))
               .groupBy("id", "version").agg(F.array_sort(F.collect_set("at")).alias("_cuts")))

    cut = dropped.withColumnsRenamed({"id": "_cut_id", "version": "_cut_version"})
    joined = (docs.withColumn("_version", F.xxhash64(body))
              .join(cut, (F.col(doc_id) == F.col("_cut_id")) & (F.col("_version") == F.col("_cut_version")), "left")
              .withColumn("_lines", F.split(body, "\n", -1)))
    # The lines that stay are the runs between dropped ones.
    begin = lambda i: F.when(i == 0, 0).otherwise(F.get("_cuts", i - 1) + 1)
    end = lambda i: F.coalesce(F.get("_cuts", i), F.size("_lines"))
    runs = F.transform(F.sequence(F.lit(0), F.size("_cuts")), lambda i: F.slice("_lines", begin(i) + 1, end(i) - begin(i)))
    kept = F.when(F.col("_cuts").isNull(), body).otherwise(F.array_join(F.flatten(runs), "\n"))
    return joined.select(*[kept.alias(c) if c == text else F.col(f"`{c}`")
                           for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")],
                         F.size("_lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("_cuts"), F.lit(0)).cast("long").alias("n_dropped"))
