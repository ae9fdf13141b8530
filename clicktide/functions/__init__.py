"""Column expressions shared by the operators: all built-in Spark functions."""

from clicktide.functions.columns import (
    channel_label,
    click_label,
    conversion_rate,
    day_of,
    default_channel,
    event_hour,
    is_type,
    ntz,
    truncate_seconds,
    wall_micros,
)

__all__ = [
    "channel_label", "click_label", "conversion_rate", "day_of", "default_channel",
    "event_hour", "is_type", "ntz", "truncate_seconds", "wall_micros",
]
