"""The event table: appended load by load, laid out by day, with an index of event ids.

    PATH/appended/load=N/rejected=false/agg_date=D/   events of the Nth load
    PATH/appended/load=N/rejected=true/               documents that it set aside
    PATH/streamed/                                    what a document stream appended
    PATH/ids/buckets=B/part=P/bucket=I/               ids of load P, or of the base tables

A load is one write. It stores the events, keeps the rejected documents and, read
back by its number, is the result that the caller gets, with the very ids that
were stored. It counts once its write has been committed; what a stopped run left
behind stays unread, and its number is not given again. One writer may append at
a time, beside any number of readers and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.schema import DAY_EVENT_COLUMNS, EVENT_SCHEMA, RAW_DOC_SCHEMA
from clicktide.sources import documents as S
from clicktide.sources.tables import folder_names, read_events
from clicktide.workspace import fits_broadcast, materialize

#: What a load keeps of the documents its rows come from; all NULL for other rows.
SOURCE_FIELDS = [*RAW_DOC_SCHEMA.fields, T.StructField("reason", T.StringType())]
LOAD_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, *SOURCE_FIELDS, T.StructField("load", T.IntegerType()),
                            T.StructField("rejected", T.BooleanType()), T.StructField("agg_date", T.DateType())])
COMMITTED = "_SUCCESS"


class EventTable:
    """An event table, optionally on top of read-only base tables.

    Reads see the base tables and all that loads and streams have stored, by
    this object or any other. id_buckets is the number of parts that the index
    of ids is cut into; a larger table wants more.
    """

    def __init__(self, spark: SparkSession, path: str, base_paths: tuple[str, ...] = (), id_buckets: int = 64):
        self.spark = spark
        self.path = path
        self.base_paths = tuple(base_paths)
        self.id_buckets = id_buckets

    @staticmethod
    def streamed(path: str) -> str:
        """Where a stream puts the rows of the event table at path."""
        return f"{path}/streamed"

    def _numbers(self) -> list[int]:
        """Numbers of all loads, finished or not."""
        return sorted(int(n.split("=")[1]) for n in folder_names(self.spark, f"{self.path}/appended") if n.startswith("load="))

    def loads(self) -> list[int]:
        """Numbers of the committed loads."""
        return [n for n in self._numbers() if COMMITTED in folder_names(self.spark, f"{self.path}/appended/load={n}")]

    def _stored(self, loads: list[int]) -> DataFrame:
        """Rows of these loads, rejected documents included."""
        if not loads:
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in LOAD_SCHEMA.fields])
        root = f"{self.path}/appended"
        return self.spark.read.schema(LOAD_SCHEMA).option("basePath", root).parquet(*[f"{root}/load={n}" for n in loads])

    def _from_stream(self) -> list[DataFrame]:
        path = self.streamed(self.path)
        return [read_events(self.spark, path)] if any(n.startswith("agg_date=") for n in folder_names(self.spark, path)) else []

    def is_new(self) -> bool:
        """True while there are no base tables and neither a load nor a stream has stored anything."""
        return not (self.base_paths or self.loads() or self._from_stream())

    def read(self) -> DataFrame:
        """All events with agg_date."""
        out = self._stored(self.loads()).where(~F.col("rejected")).select(*DAY_EVENT_COLUMNS)
        for more in [read_events(self.spark, p) for p in self.base_paths] + self._from_stream():
            out = out.unionByName(more.select(*DAY_EVENT_COLUMNS))
        return out

    def rejected(self) -> DataFrame:
        """Documents that the loads set aside, with their reason."""
        return self._stored(self.loads()).where("rejected").select(*S.QUARANTINE_COLUMNS)

    def append(self, rows: DataFrame) -> DataFrame:
        """Store event rows as a new load and return its events as stored; errors propagate.

        Rows with a reason are rejected documents: kept, but no events.
        """
        number = max(self._numbers(), default=0) + 1
        given = set(rows.columns)
        source = [F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_FIELDS]
        rows = rows.select(*DAY_EVENT_COLUMNS, *source).withColumn("rejected", F.col("reason").isNotNull())
        rows.write.partitionBy("rejected", "agg_date").parquet(f"{self.path}/appended/load={number}")
        if number not in self.loads():
            raise RuntimeError(f"load {number} left no {COMMITTED} file; the session must not turn those off")
        return self._stored([number]).where(~F.col("rejected")).select(*DAY_EVENT_COLUMNS)

    def not_loaded(self, raw: DataFrame) -> DataFrame:
        """Those of these documents that no load has taken yet, accepted or rejected.

        Only their numbers are compared; bodies do not move while the new
        numbers are few enough to be sent to them.
        """
        taken = self._stored(self.loads()).where("doc_seq is not null").select("doc_seq")
        new = materialize(raw.select("doc_seq").join(taken, "doc_seq", "left_anti"))
        return raw.join(F.broadcast(new) if fits_broadcast(new, 1_000_000) else new, "doc_seq", "left_semi")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.id_buckets)).cast("int").alias("bucket")

    def _index(self) -> str:
        """Bring the index of ids up to date with base tables and loads; its place."""
        root = f"{self.path}/ids/buckets={self.id_buckets}"
        done = {n for n in folder_names(self.spark, root) if COMMITTED in folder_names(self.spark, f"{root}/{n}")}
        parts = {f"part={n}": [self._stored([n]).where(~F.col("rejected"))] for n in self.loads()}
        if self.base_paths:
            parts["part=base"] = [read_events(self.spark, p) for p in self.base_paths]
        for name in sorted(parts.keys() - done):
            for i, rows in enumerate(parts[name]):
                ids = rows.select("id").where("id is not null").distinct().select("id", self._bucket())
                # One file for each bucket. An index that a stopped run began is written anew.
                (ids.repartition(self.id_buckets, "bucket").write.mode("append" if i else "overwrite")
                 .partitionBy("bucket").parquet(f"{root}/{name}"))
        return root

    def known_ids(self, ids: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
        """Those of these ids that the table holds.

        Of the index, only the buckets that the ids fall into are read. What a
        stream appended has no index and is scanned.
        """
        ids = materialize(ids.select("id").where("id is not null").distinct())
        side = F.broadcast(ids) if fits_broadcast(ids, max_broadcast_rows) else ids
        held = [rows.select("id") for rows in self._from_stream()]
        root = self._index()
        if folder_names(self.spark, root):
            buckets = [r["bucket"] for r in ids.select(self._bucket()).distinct().collect()]
            index = self.spark.read.schema("id string, part string, bucket int").parquet(root)
            held.append(index.where(F.col("bucket").isin(buckets)).select("id"))
        if not held:
            return ids.limit(0)
        found = held[0] if len(held) == 1 else held[0].unionByName(held[1])
        return found.join(side, "id", "left_semi").distinct()


def ingest(rows: DataFrame, table: EventTable) -> DataFrame:
    """Append decoded rows to the event table and return them as stored. No de-duplication."""
    return table.append(S.as_ingested(rows))


def ingest_documents(raw: DataFrame, table: EventTable) -> DataFrame:
    """Decode documents and append them in one write; the events as stored.

    Each document is decoded once, on its way to storage. Rejected ones are set
    aside in the same load.
    """
    decoded = S.decode(raw)
    bad = F.col("reason").isNotNull()
    rows = S.as_ingested(decoded, "doc_seq", "batch_id", "ingested_at", "body", "reason")
    return table.append(rows.withColumn("body", F.when(bad, F.col("body"))).withColumn("agg_date", F.when(~bad, F.col("agg_date"))))


def _unknown(rows: DataFrame, table: EventTable, max_broadcast_rows: int) -> DataFrame:
    """Materialized rows whose id the table does not hold."""
    seen = materialize(table.known_ids(rows, max_broadcast_rows))
    return rows.join(F.broadcast(seen) if fits_broadcast(seen, max_broadcast_rows) else seen, ["id"], "left_anti")


def upsert(rows: DataFrame, table: EventTable, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Merge accepted documents into the event table by id; return the appended rows.

    A document with an id is appended only if the id is neither stored nor
    carried by an earlier document (lower doc_seq) of the same input; one
    without an id is always appended under a fresh UUID.
    """
    rows = materialize(rows)
    first = (rows.where("id is not null").groupBy("id")
             .agg(F.min_by(F.struct(*rows.columns), F.col("doc_seq")).alias("r")).select("r.*"))
    new = _unknown(materialize(first), table, max_broadcast_rows).select(rows.columns)
    return ingest(new.unionByName(rows.where("id is null")), table)


def import_events(rows: DataFrame, table: EventTable, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Load events from elsewhere as they are, each id once; return the appended rows.

    Ids that the table holds are left out, so importing the same rows again
    changes nothing. Times keep their fraction, and events without a time are
    loaded too. Every event needs an id. A new table has no ids to compare with:
    the rows go straight to it, without a copy in the checkpoint folder.
    """
    rows = rows.select(*[F.coalesce("id", F.raise_error(F.lit("an event without id"))).alias("id") if c == "id" else c
                         for c in DAY_EVENT_COLUMNS])
    once = rows.dropDuplicates(["id"])
    new = once if table.is_new() else _unknown(materialize(once), table, max_broadcast_rows)
    return table.append(new.select(*DAY_EVENT_COLUMNS))
