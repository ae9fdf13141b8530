"""Continuous ingest: decode arriving documents and append them to the event table.

Two file-sink queries read the same document stream: accepted rows go to the
event table laid out by agg_date, rejected documents to a quarantine. The file
sink commits each micro-batch atomically in its metadata log and the
checkpoint records progress, so a restart resumes after the last committed
batch: nothing is lost or appended twice, and an id generated for a document
without one is fixed once its batch commits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktide.schema import RAW_DOC_SCHEMA
from clicktide.sources import documents as S
from clicktide.sources.event_table import EventTable


def document_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None,
                    bytes_per_batch: int = 256 * 2**20) -> DataFrame:
    """Documents arriving as Parquet files in a landing folder, oldest file first.

    A batch takes the files that wait, up to bytes_per_batch of them, so the time
    to catch up follows the size of a backlog and not its number of files.
    files_per_batch limits their number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(RAW_DOC_SCHEMA).option(*limit).parquet(landing_path)


def start_ingest(docs: DataFrame, table_path: str, quarantine_path: str, checkpoint_root: str,
                 available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the event-table and quarantine sinks over one document stream.

    Read the rows back with ``EventTable(spark, table_path).read()``.
    """
    def trig(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=processing_time or "1 minute")

    decoded = S.decode(docs)
    events = S.as_ingested(decoded.where(decoded["reason"].isNull()))
    events_q = trig(events.writeStream.format("parquet").outputMode("append")
                    .partitionBy("agg_date")
                    .option("path", EventTable.streamed(table_path))
                    .option("checkpointLocation", os.path.join(checkpoint_root, "events"))).start()
    rejected_q = trig(S.rejected(decoded).writeStream.format("parquet").outputMode("append")
                      .option("path", quarantine_path)
                      .option("checkpointLocation", os.path.join(checkpoint_root, "quarantine"))).start()
    return [events_q, rejected_q]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
