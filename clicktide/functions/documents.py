"""Strict decoding of JSON event documents with built-in variant functions.

A body must be one JSON object. Fields bind by exact camelCase name; unknown
fields are ignored; an absent field or a JSON null gives NULL. String fields
must hold JSON strings, amount and durationSeconds JSON integers that fit a
BIGINT, and occurredAt ISO local date-time text (``yyyy-MM-ddTHH:mm`` with
optional ``:ss`` and fraction, optionally followed by a zone offset that is
ignored: the wall clock is kept). Everything runs as JVM expressions over one
parsed variant per document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON field name -> event column, for the text fields.
STRING_FIELDS = [
    ("id", "id"), ("userId", "user_id"), ("sessionId", "session_id"), ("ip", "ip"),
    ("eventType", "event_type"), ("uri", "uri"), ("targetId", "target_id"),
    ("utmMedium", "utm_medium"),
]
# JSON field name -> event column, for the integer fields.
INTEGER_FIELDS = [("amount", "amount"), ("durationSeconds", "duration_seconds")]
TIME_FIELD = ("occurredAt", "occurred_at")

# ISO local date-time, optional seconds and fraction, optional zone offset.
ISO_DATE_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"

NOT_JSON = "not_json"
BAD_TIME = "bad_time"
BAD_TYPE = "bad_type"


def _kind_column(name: str) -> str:
    return f"_k_{name}"


def field_kinds(doc: Column) -> list[Column]:
    """Per JSON field, its variant type name: NULL when absent, 'VOID' for JSON null.

    Computed once per document in its own projection, so the checks below are
    plain string comparisons.
    """
    names = [n for n, _ in STRING_FIELDS] + [n for n, _ in INTEGER_FIELDS] + [TIME_FIELD[0]]
    kinds = [F.schema_of_variant(F.variant_get(doc, f"$.{n}", "variant")).alias(_kind_column(n)) for n in names]
    top = F.when(doc.isNotNull(), F.schema_of_variant(doc).startswith("OBJECT")).otherwise(F.lit(False))
    return [top.alias("_is_object")] + kinds


def _given(name: str) -> Column:
    k = F.col(_kind_column(name))
    return k.isNotNull() & (k != F.lit("VOID"))


def parsed(body: Column | str = "body") -> Column:
    """The body parsed to a variant, NULL when it is not exactly one JSON value.

    The parser stops after the first value, so the body must also parse as an
    array element and as a field: text after the value, another value or an
    unmatched bracket fails in one of them.
    """
    b = F.col(body) if isinstance(body, str) else body
    alone = (F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), b, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(b))


def time_text(doc: Column) -> Column:
    return F.try_variant_get(doc, f"$.{TIME_FIELD[0]}", "string")


def wall_clock(text: Column) -> Column:
    """The wall-clock time of valid ISO text (offset dropped, fraction to micros); else NULL."""
    fraction = F.substring(F.regexp_extract(text, ISO_DATE_TIME, 3), 1, 7)
    seconds = F.coalesce(F.nullif(F.regexp_extract(text, ISO_DATE_TIME, 2), F.lit("")), F.lit(":00")).substr(1, 3)
    local = F.concat(F.regexp_extract(text, ISO_DATE_TIME, 1), seconds, fraction)
    return F.when(text.rlike(ISO_DATE_TIME), local.try_cast("timestamp_ntz"))


def reject_reason(occurred_at: Column) -> Column:
    """'not_json', 'bad_time', 'bad_type', or NULL for an accepted document.

    Reads the columns made by ``field_kinds`` and the decoded time.
    """
    time_bad = _given(TIME_FIELD[0]) & ~((F.col(_kind_column(TIME_FIELD[0])) == F.lit("STRING"))
                                         & occurred_at.isNotNull())
    type_bad = F.lit(False)
    for name, _ in STRING_FIELDS:
        type_bad = type_bad | (_given(name) & (F.col(_kind_column(name)) != F.lit("STRING")))
    for name, _ in INTEGER_FIELDS:
        type_bad = type_bad | (_given(name) & (F.col(_kind_column(name)) != F.lit("BIGINT")))
    return (F.when(~F.col("_is_object"), F.lit(NOT_JSON))
            .when(time_bad, F.lit(BAD_TIME))
            .when(type_bad, F.lit(BAD_TYPE)))


def event_fields(doc: Column) -> list[Column]:
    """The ten event columns plus id, typed, from a parsed document."""
    cols = [F.try_variant_get(doc, f"$.{name}", "string").alias(col) for name, col in STRING_FIELDS]
    cols += [F.try_variant_get(doc, f"$.{name}", "bigint").alias(col) for name, col in INTEGER_FIELDS]
    cols.append(wall_clock(time_text(doc)).alias(TIME_FIELD[1]))
    return cols
