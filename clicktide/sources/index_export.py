"""Events kept elsewhere under the field names of the event documents, such as a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktide.functions import documents as D
from clicktide.schema import DAY_EVENT_COLUMNS

#: Fields as the documents name them; times are ISO text.
EXPORT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in D.STRING_FIELDS]
                             + [T.StructField(name, T.LongType()) for name, _ in D.INTEGER_FIELDS]
                             + [T.StructField(D.TIME_FIELD[0], T.StringType())])


def read_index_export(spark: SparkSession, location: str | None, format: str = "json", **options: str) -> DataFrame:
    """Event rows with agg_date from any source that Spark reads.

    format, options and location are those of ``spark.read``: files of JSON
    documents, or a connector to the search index itself. Other fields are
    ignored and missing ones are NULL. The wall clock of a time is kept and its
    zone ignored. A document that cannot be parsed or a time that is none fails
    the read.
    """
    if format == "json":
        options = {"mode": "FAILFAST", **options}
    found = spark.read.format(format).options(**options).schema(EXPORT_SCHEMA).load(location)
    text = F.col(D.TIME_FIELD[0])
    bad = F.raise_error(F.concat(F.lit("not a date-time: "), text)).cast("timestamp_ntz")
    time = F.when(text.isNotNull(), F.coalesce(D.wall_clock(text), bad))
    return (found.select(*[F.col(name).alias(column) for name, column in D.STRING_FIELDS + D.INTEGER_FIELDS], time.alias("occurred_at"))
            .withColumn("agg_date", F.to_date("occurred_at")).select(*DAY_EVENT_COLUMNS))
