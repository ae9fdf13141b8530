"""Constants of the analytics rules, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass

# Channel label given to events without a utm_medium ("direct traffic").
DIRECT_LABEL = "직접유입"
# Shorter direct-traffic label used in click labels ("direct").
DIRECT_SHORT_LABEL = "직접"

# The event types the web shop emits, spelled exactly as stored.
PAGE_VIEW = "PAGE_VIEW"
PAGE_LEAVE = "PAGE_LEAVE"
CLICK = "CLICK"
PURCHASE = "PURCHASE"
LOGIN = "LOGIN"
SIGN_UP = "SIGN_UP"
KNOWN_EVENT_TYPES = (PAGE_VIEW, PAGE_LEAVE, CLICK, PURCHASE, LOGIN, SIGN_UP)


@dataclass(frozen=True)
class Config:
    """Parameters of bot detection, rollups, refresh and dashboard reads.

    min_page_views, min_purchases: an IP is a bot on a day when it reaches both
        counts on that day (inclusive).
    bounce_seconds: a page leave with a dwell time strictly below this is a bounce.
    direct_label: channel given to events whose utm_medium is NULL.
    refresh_days: the weekly refresh recomputes this many days before as_of.
    date_limit: how many summarised dates the date list returns.
    top_k: how many channel and target pairs the click ranking keeps per day.
    broadcast_max_rows: largest bot table that is broadcast to the event scan;
        above it the bot exclusion runs as a salted shuffle anti-join.
    salt_buckets: how many buckets a hot (day, ip) key is split into when the
        bot exclusion has to shuffle.
    """

    min_page_views: int = 1000
    min_purchases: int = 50
    bounce_seconds: int = 10
    direct_label: str = DIRECT_LABEL
    refresh_days: int = 7
    date_limit: int = 30
    top_k: int = 10
    broadcast_max_rows: int = 1_000_000
    salt_buckets: int = 32

    def __post_init__(self) -> None:
        if self.min_page_views < 1 or self.min_purchases < 1:
            raise ValueError("bot thresholds must be at least 1")
        if self.refresh_days < 1 or self.date_limit < 1 or self.top_k < 1:
            raise ValueError("refresh_days, date_limit and top_k must be positive")
        if self.salt_buckets < 1:
            raise ValueError("salt_buckets must be positive")


DEFAULT = Config()
