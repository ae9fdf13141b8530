"""Scalar column functions.

Times are zone-less wall clock (TIMESTAMP_NTZ) throughout: no function here
reads the session time zone, so results do not change with it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.config import DIRECT_LABEL, DIRECT_SHORT_LABEL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: _dt.date | _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal; a date becomes its midnight."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(time: Column | str = "occurred_at") -> Column:
    """The calendar day of a wall-clock time; NULL stays NULL."""
    return F.to_date(_col(time))


def event_hour(time: Column | str = "occurred_at") -> Column:
    """Hour 0 to 23 of a wall-clock time, or of ISO date-time text."""
    t = _col(time)
    return F.hour(t.cast("timestamp_ntz")).cast("int")


def truncate_seconds(time: Column | str) -> Column:
    """Cut a wall-clock time to the whole second, staying zone-less."""
    t = _col(time).cast("timestamp_ntz")
    zero = F.lit(0)
    return t - F.make_dt_interval(zero, zero, zero, F.extract(F.lit("SECOND"), t) % 1)


def wall_micros(time: Column | str) -> Column:
    """Microseconds of a wall-clock time since 1970, as if every day had 24 hours."""
    t = _col(time)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def default_channel(channel: Column | str = "utm_medium", label: str = DIRECT_LABEL) -> Column:
    """Replace only a NULL channel with the direct-traffic label; '' stays."""
    return F.coalesce(_col(channel), F.lit(label))


def is_type(event_type: str, column: Column | str = "event_type") -> Column:
    """Exact, case-sensitive match on the event type; NULL never matches."""
    return F.coalesce(_col(column) == F.lit(event_type), F.lit(False))


def conversion_rate(purchases: Column | str, total: Column | str) -> Column:
    """Purchases over all events, times 100, rounded half up to 2 places.

    The division happens in doubles before the multiplication, so 23 of 160
    gives 14.37. No purchases gives 0.00.
    """
    ratio = F.try_divide(_col(purchases).cast("double"), _col(total).cast("double"))
    return F.coalesce(F.round(ratio * F.lit(100.0), 2), F.lit(0.0)).cast("decimal(5,2)")


def channel_label(channel: Column | str = "utm_medium", label: str = DIRECT_LABEL) -> Column:
    """Chart label of a stored channel: NULL and '' both show as direct traffic."""
    c = _col(channel)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(label)).otherwise(c)


def click_label(channel: Column | str = "utm_medium", target: Column | str = "target_id",
                direct: str = DIRECT_SHORT_LABEL) -> Column:
    """'channel / target' label of a click row, as the dashboard prints it."""
    c, t = _col(channel), _col(target)
    shown = F.when(c.isNull() | (c == F.lit("")), F.lit(direct)).otherwise(c)
    return F.concat(shown, F.lit(" / "), F.coalesce(t, F.lit("null")))
