"""Runnable jobs on the text tables: each takes a SparkSession and a folder of tables.

The folder holds ``documents``, ``benchmark``, ``labels`` and ``embeddings`` as
Parquet. The environment variable TOKENIZER_DIR names the folder of vocabulary
files, on the driver and on every Python worker's machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import decontaminate, fill_middle, language, line_dedup, merge_dropout, nearest, packing
from clicktide.llm import passage_dedup, periodic_runs, shingle_join, token_counts, token_records, toxicity
from clicktide.workspace import new_work_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(n: int):
    """Which of n parts a document belongs to, by a checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def write_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Token records of all documents, written and read back, with each record's place among all ids."""
    path = new_work_dir(spark, "token-records")
    token_records.write_records(read(spark, root, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    return (token_records.record_starts(token_records.read_index(spark, path))
            .select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "n_bytes"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 20 words or more that earlier documents hold, with their original offsets."""
    return passage_dedup.repeated_passages(read(spark, root, "documents")).drop("version")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in 13-word passages of the benchmark; 5 % of them contaminate it."""
    found = decontaminate.find_overlaps(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(listed.cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def is_contaminated():
    """A document is contaminated when a twentieth of its words are benchmark words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because a smaller doc_id holds them, and a digest of the rest."""
    return (line_dedup.dedup_lines(read(spark, root, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vec_id, in steps of 1/64."""
    # floor() gives integers, also for components that are not finite.
    steps = read(spark, root, "embeddings").where(nearest.is_finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    found = nearest.top_k(steps, steps.where(F.col("vec_id") % 20 == 0), k=20)
    return found.withColumn("score", F.col("score").cast("long"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the rest is held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read(spark, root, "labels").where(fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; the rest is held out."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(fold(4) != 2))
    return language.detect_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.count_tokens(read(spark, root, "documents").select("doc_id", "text"), tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of each document with one merge in ten dropped, and whether they decode to its text."""
    model = tokenizer("piece_bpe_32k.model")
    ids = merge_dropout.encode_pieces(read(spark, root, "documents").select("doc_id", "text"), model)
    return merge_dropout.decode_pieces(ids, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are 90 % alike."""
    return shingle_join.group_near_duplicates(read(spark, root, "documents"), words=3, similarity=0.9)


def digest(text):
    """Hexadecimal SHA-256 of a text column's UTF-8 bytes."""
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)


def middle_filling(spark: SparkSession, root: str) -> DataFrame:
    """Documents cut between lines and rearranged for filling the middle, with digests of output and restored text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return fill_middle.fill_middle(docs, seed=7).select(
        "doc_id", F.col("n_units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
        digest("fim_text").alias("output_sha256"), digest(fill_middle.restored()).alias("restored_sha256"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens, similar documents side by side."""
    pieces = packing.pack_documents(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def loop_report(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs, the most repetitive one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate("periodic_runs", F.get("periodic_runs", F.lit(0)), lambda a, b: F.when(more(b, a), b).otherwise(a))
    listed = F.transform("periodic_runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("periodic_runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        digest(F.array_join(listed, "")).alias("runs_sha256"), digest("collapsed_text").alias("collapsed_sha256")))
