"""The result store: three tables laid out by agg_date, replaced a day at a time.

Replacing days is idempotent. New rows are written with dynamic partition
overwrite, which swaps in exactly the agg_date folders present in the new
rows; a listed day that now has no rows (only bots, or clicks that vanished)
gets an empty overwrite of its own folder, so its stale rows disappear. Days
not listed are never touched. The channel summary is written last, because the
list of available dates is read from it.
"""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.schema import (
    BOT_COLUMNS, CLICK_COLUMNS, HOURLY_COLUMNS, STORED_SCHEMAS, SUMMARY_COLUMNS,
)

TABLES = ("hourly_traffic", "click_counts", "channel_summary")
# Result columns and the audit stamps each stored table carries.
RESULT_COLUMNS = {"channel_summary": SUMMARY_COLUMNS, "hourly_traffic": HOURLY_COLUMNS,
                  "click_counts": CLICK_COLUMNS, "bots": BOT_COLUMNS}
STAMPS = {"channel_summary": ["created_at", "updated_at"], "hourly_traffic": [],
          "click_counts": ["created_at"], "bots": []}


def stamp_audit(df: DataFrame, table: str, at: _dt.datetime | None = None) -> DataFrame:
    """Add the write-time stamps a stored table carries (created_at, updated_at).

    ``at`` fixes the stamp (the write time of the run); by default it is the
    query's local wall-clock time.
    """
    now: Column = F.localtimestamp() if at is None else F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
    out = df.select(*RESULT_COLUMNS[table])
    for name in STAMPS[table]:
        out = out.withColumn(name, now)
    return out


class ResultStore:
    """Three result tables below one folder, each partitioned by agg_date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def read(self, table: str) -> DataFrame:
        """A stored table under its declared schema (empty if never written)."""
        schema = STORED_SCHEMAS[table]
        cols = [f.name for f in schema.fields]
        try:
            return self.spark.read.schema(schema).parquet(self.path(table)).select(*cols)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return self._empty(table)

    def stored_days(self, table: str) -> set[_dt.date]:
        """Days that have a folder in a stored table (a listing, no data read)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return set()
        days = set()
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("agg_date="):
                try:
                    days.add(_dt.date.fromisoformat(name.split("=", 1)[1]))
                except ValueError:
                    continue
        return days

    def _write_days(self, table: str, rows: DataFrame) -> None:
        # Clustered by day, so a day folder gets one file instead of one per upstream
        # task; a day with very many click targets is split over several.
        cols = [f.name for f in STORED_SCHEMAS[table].fields]
        (rows.select(*cols).hint("rebalance", F.col("agg_date")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("agg_date").parquet(self.path(table)))

    def _empty(self, table: str) -> DataFrame:
        """A zero-row frame of a stored schema, built on the JVM side."""
        schema = STORED_SCHEMAS[table]
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _clear_day(self, table: str, day: _dt.date) -> None:
        empty = self._empty(table).drop("agg_date")
        empty.write.mode("overwrite").parquet(os.path.join(self.path(table), f"agg_date={day.isoformat()}"))

    def load(self, table: str, rows: DataFrame) -> None:
        """Write existing stored rows (with their own stamps) as the table's content."""
        cols = [f.name for f in STORED_SCHEMAS[table].fields]
        (rows.select(*cols).hint("rebalance", F.col("agg_date")).write.mode("overwrite")
         .partitionBy("agg_date").parquet(self.path(table)))

    def replace_days(self, table: str, rows: DataFrame, days: Iterable[_dt.date],
                     at: _dt.datetime | None = None) -> None:
        """Make the listed days of a table hold exactly ``rows`` of those days.

        Rows outside the listed days are ignored. A listed day without new rows
        is emptied; any other day keeps its files as they are.
        """
        days = sorted(set(days))
        if not days:
            return
        # One literal write time, so recomputing the rows gives the same stamps.
        at = at or _dt.datetime.now().replace(microsecond=0)
        new = stamp_audit(rows.where(F.col("agg_date").isin(*days)), table, at)
        written = {r["agg_date"] for r in new.select("agg_date").distinct().collect()}
        if written:
            self._write_days(table, new)
        stored = self.stored_days(table)
        empty = [d for d in days if d not in written and d in stored]
        if empty:
            # Each emptied day is one tiny overwrite job; submit them concurrently.
            with ThreadPoolExecutor(max_workers=min(8, len(empty))) as pool:
                list(pool.map(lambda d: self._clear_day(table, d), empty))

    def replace_all(self, results: dict[str, DataFrame], days: Iterable[_dt.date],
                    at: _dt.datetime | None = None) -> None:
        """Replace the days in every table, the channel summary last."""
        days = sorted(set(days))
        for table in TABLES:
            if table in results:
                self.replace_days(table, results[table], days, at)
