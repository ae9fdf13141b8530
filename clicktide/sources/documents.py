"""Raw JSON event documents: decode them, set bad ones aside, and shape the rest as stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions import documents as D
from clicktide.functions import truncate_seconds
from clicktide.schema import DAY_EVENT_COLUMNS, EVENT_SCHEMA
from clicktide.workspace import materialize

DECODED_COLUMNS = ["doc_seq", "id", "user_id", "session_id", "ip", "event_type", "uri", "target_id",
                   "amount", "utm_medium", "duration_seconds", "occurred_at", "agg_date"]
QUARANTINE_COLUMNS = ["doc_seq", "batch_id", "ingested_at", "body", "reason"]


class RejectedDocuments(ValueError):
    """Raised in strict mode when any document fails decoding."""


def decode(raw: DataFrame) -> DataFrame:
    """Every raw document with its decoded event fields and reject reason.

    Keeps doc_seq, batch_id, ingested_at and body; ``reason`` is NULL for an
    accepted document. Works on batch and streaming frames alike.

    The decoded columns come out of a generator of one row. A filter on them
    stays above it, where plain columns would let Spark move it below and decode
    every document again for each field that the filter tests.
    """
    with_doc = raw.select("doc_seq", "batch_id", "ingested_at", "body", D.parsed("body").alias("_doc"))
    doc = F.col("_doc")
    typed = with_doc.select("doc_seq", "batch_id", "ingested_at", "body", *D.field_kinds(doc), *D.event_fields(doc))
    decoded = F.struct(D.reject_reason(F.col("occurred_at")).alias("reason"),
                       *[c for c in DECODED_COLUMNS if c not in ("doc_seq", "agg_date")],
                       F.to_date("occurred_at").alias("agg_date"))
    return typed.select("doc_seq", "batch_id", "ingested_at", "body", F.inline(F.array(decoded)))


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted documents as typed event rows keyed by doc_seq."""
    return decoded.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected documents with their reason, body unchanged."""
    return decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_event_docs(raw: DataFrame, mode: str = "strict", quarantine_path: str | None = None) -> DataFrame:
    """Decode documents into event rows.

    mode 'strict' fails the job when any document is rejected; mode
    'quarantine' writes rejected documents (with doc_seq and reason) to
    ``quarantine_path`` and returns the accepted ones.
    """
    if mode not in ("strict", "quarantine"):
        raise ValueError("mode must be 'strict' or 'quarantine'")
    decoded = decode(raw)
    if mode == "strict":
        bad = decoded.where(F.col("reason").isNotNull()).select("doc_seq", "reason").limit(5).collect()
        if bad:
            raise RejectedDocuments(f"documents failed decoding, e.g. {[tuple(r) for r in bad]}")
        return accepted(decoded)
    if quarantine_path is None:
        raise ValueError("quarantine mode needs a quarantine_path")
    # Both outputs share one decoding; of accepted documents no body is kept for it.
    decoded = materialize(decoded.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body"))))
    rejected(decoded).write.mode("append").parquet(quarantine_path)
    return accepted(decoded)


def as_ingested(rows: DataFrame, *kept: str) -> DataFrame:
    """Event rows as stored: a fresh random UUID where no id was given, whole seconds.

    kept names columns of rows to carry along.
    """
    t = truncate_seconds("occurred_at")
    return rows.select(
        F.coalesce(F.col("id"), F.expr("uuid()")).alias("id"),
        *[c for c in EVENT_SCHEMA.names if c not in ("id", "occurred_at")],
        t.alias("occurred_at"), F.to_date(t).alias("agg_date"), *kept,
    ).select(*DAY_EVENT_COLUMNS, *kept)
