"""Preparing a training corpus: from raw documents to piece ids, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; the
next stage gets what was written of it. All but the last return documents with
their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import jobs
from clicktide.llm.decontaminate import find_overlaps
from clicktide.llm.line_dedup import dedup_lines
from clicktide.llm.merge_dropout import encode_pieces
from clicktide.llm.shingle_join import group_near_duplicates
from clicktide.llm.toxicity import fit, score_toxicity
from clicktide.workspace import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity models, fitted on all labels, do not reject."""
    model = fit(docs, jobs.read(spark, root, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that a smaller doc_id holds already."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The smallest doc_id of each group of near-duplicate documents."""
    groups = group_near_duplicates(docs)
    extra = groups.where(F.col("doc_id") > F.col("component_id")).select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words."""
    found = find_overlaps(docs, jobs.read(spark, root, "benchmark"))
    return found.where(~jobs.is_contaminated()).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id and piece_ids of every document, ready for training."""
    return encode_pieces(docs.select("doc_id", "text"), jobs.tokenizer("piece_bpe_32k.model"))\
        .select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the one before it stored."""
    docs, path = jobs.read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
