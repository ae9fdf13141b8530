"""The jobs' results restated in DuckDB SQL, used to cross-check the Spark plans.

Each constant is a complete query over the project's tables registered as
views under their own names (web_events, saved_channel_summary, ...). The bot
rule and the channel summary are written in their join form (heavy viewers
joined with heavy buyers; traffic left-joined with purchases and dwell time),
so they check the single-aggregate Spark plans. DuckDB differs from Spark in a
few casts, handled here: a double is truncated before BIGINT, reaches DECIMAL
through its text form, and sums and counts are cast back to BIGINT.
"""

from __future__ import annotations

DIRECT = "'직접유입'"

EVENT_COLS = ("id, user_id, session_id, ip, event_type, uri, target_id, amount, "
              "utm_medium, duration_seconds, occurred_at")

def clean_events_cte(source: str = "web_events") -> str:
    """Timed events of a relation with their day, the bot table in join form, and clean events."""
    return CLEAN_EVENTS_CTE_TEMPLATE.replace("__SOURCE__", source)


CLEAN_EVENTS_CTE_TEMPLATE = f"""
timed AS (
  SELECT {EVENT_COLS}, CAST(occurred_at AS DATE) AS agg_date
  FROM __SOURCE__ WHERE occurred_at IS NOT NULL
),
heavy_viewers AS (
  SELECT agg_date, ip, count(*) AS page_view_count FROM timed
  WHERE event_type = 'PAGE_VIEW' AND ip IS NOT NULL GROUP BY agg_date, ip
  HAVING count(*) >= 1000
),
heavy_buyers AS (
  SELECT agg_date, ip, count(*) AS purchase_count FROM timed
  WHERE event_type = 'PURCHASE' AND ip IS NOT NULL GROUP BY agg_date, ip
  HAVING count(*) >= 50
),
bots AS (
  SELECT v.agg_date, v.ip, v.page_view_count, b.purchase_count
  FROM heavy_viewers v JOIN heavy_buyers b ON v.agg_date = b.agg_date AND v.ip = b.ip
),
clean AS (
  SELECT id, user_id, session_id, ip, event_type, uri, target_id, amount,
         coalesce(utm_medium, {DIRECT}) AS utm_medium, duration_seconds, occurred_at, agg_date
  FROM timed t
  WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.agg_date = t.agg_date AND b.ip = t.ip)
    AND NOT (t.ip IS NULL AND EXISTS (SELECT 1 FROM bots b WHERE b.agg_date = t.agg_date))
)"""

CLEAN_EVENTS_CTE = clean_events_cte("web_events")

DETECT_BOTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, ip, CAST(page_view_count AS BIGINT) AS page_view_count,
       CAST(purchase_count AS BIGINT) AS purchase_count FROM bots"""

EXCLUDE_BOTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT * FROM clean"""

HEAVY_VIEWER_IPS_SQL = """
SELECT CAST(occurred_at AS DATE) AS agg_date, ip, CAST(count(*) AS BIGINT) AS page_view_count
FROM web_events WHERE occurred_at IS NOT NULL AND event_type = 'PAGE_VIEW'
GROUP BY 1, 2 HAVING count(*) >= 1000"""

HEAVY_BUYER_IPS_SQL = """
SELECT CAST(occurred_at AS DATE) AS agg_date, ip, CAST(count(*) AS BIGINT) AS purchase_count
FROM web_events WHERE occurred_at IS NOT NULL AND event_type = 'PURCHASE'
GROUP BY 1, 2 HAVING count(*) >= 50"""


def summary_sql(source: str) -> str:
    """Channel summary over a relation of defaulted events, in its three-way join form."""
    return f"""
traffic AS (SELECT agg_date, utm_medium, count(*) AS total FROM {source} GROUP BY 1, 2),
purchases AS (
  SELECT agg_date, utm_medium, count(*) AS pc, sum(amount) AS ta, avg(amount) AS aa
  FROM {source} WHERE event_type = 'PURCHASE' GROUP BY 1, 2),
dwell AS (
  SELECT agg_date, utm_medium, avg(duration_seconds) AS ad,
         count(*) FILTER (WHERE duration_seconds < 10) AS bc
  FROM {source} WHERE event_type = 'PAGE_LEAVE' GROUP BY 1, 2),
summary AS (
  SELECT t.agg_date, t.utm_medium,
         CAST(t.total AS BIGINT) AS total_count,
         CAST(coalesce(p.pc, 0) AS BIGINT) AS purchase_count,
         CAST(CAST(coalesce(round(CAST(coalesce(p.pc, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) * 100, 2), 0)
              AS VARCHAR) AS DECIMAL(5,2)) AS conversion_rate,
         CAST(coalesce(p.ta, 0) AS BIGINT) AS total_amount,
         coalesce(CAST(CAST(p.aa AS VARCHAR) AS DECIMAL(10,2)), CAST(0 AS DECIMAL(10,2))) AS avg_amount,
         CAST(coalesce(trunc(d.ad), 0) AS BIGINT) AS avg_duration_seconds,
         CAST(coalesce(d.bc, 0) AS BIGINT) AS bounce_count
  FROM traffic t
  LEFT JOIN purchases p ON p.agg_date = t.agg_date AND p.utm_medium = t.utm_medium
  LEFT JOIN dwell d ON d.agg_date = t.agg_date AND d.utm_medium = t.utm_medium)"""


CHANNEL_SUMMARY_SQL = f"""WITH {CLEAN_EVENTS_CTE},
{summary_sql("clean")}
SELECT * FROM summary"""

CHANNEL_SUMMARY_WITH_BOTS_SQL = f"""WITH
defaulted AS (
  SELECT {EVENT_COLS.replace("utm_medium", f"coalesce(utm_medium, {DIRECT}) AS utm_medium")},
         CAST(occurred_at AS DATE) AS agg_date
  FROM web_events WHERE occurred_at IS NOT NULL),
{summary_sql("defaulted")}
SELECT * FROM summary"""

CHANNEL_TRAFFIC_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, utm_medium, CAST(count(*) AS BIGINT) AS total_count FROM clean GROUP BY 1, 2"""

CHANNEL_PURCHASES_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, utm_medium, CAST(count(*) AS BIGINT) AS purchase_count,
       CAST(sum(amount) AS BIGINT) AS total_amount, avg(amount) AS avg_amount
FROM clean WHERE event_type = 'PURCHASE' GROUP BY 1, 2"""

CHANNEL_ENGAGEMENT_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, utm_medium, avg(duration_seconds) AS avg_duration_seconds,
       CAST(count(*) FILTER (WHERE duration_seconds < 10) AS BIGINT) AS bounce_count
FROM clean WHERE event_type = 'PAGE_LEAVE' GROUP BY 1, 2"""

HOURLY_TRAFFIC_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total_count
FROM clean GROUP BY 1, 2"""

CLICK_COUNTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, utm_medium, target_id, CAST(count(*) AS BIGINT) AS click_count
FROM clean WHERE event_type = 'CLICK' GROUP BY 1, 2, 3"""

BOT_TRAFFIC_SHARE_SQL = f"""WITH {CLEAN_EVENTS_CTE},
per_day AS (SELECT agg_date, count(*) AS raw_count FROM timed GROUP BY 1),
bot_rows AS (SELECT t.agg_date, count(*) AS n FROM timed t JOIN bots b ON b.agg_date = t.agg_date AND b.ip = t.ip GROUP BY 1),
null_rows AS (SELECT t.agg_date, count(*) AS n FROM timed t WHERE t.ip IS NULL
              AND EXISTS (SELECT 1 FROM bots b WHERE b.agg_date = t.agg_date) GROUP BY 1),
clean_rows AS (SELECT agg_date, count(*) AS n FROM clean GROUP BY 1)
SELECT d.agg_date, CAST(d.raw_count AS BIGINT) AS raw_count, CAST(coalesce(b.n, 0) AS BIGINT) AS bot_rows,
       CAST(coalesce(n.n, 0) AS BIGINT) AS null_ip_dropped, CAST(coalesce(c.n, 0) AS BIGINT) AS clean_count,
       CAST(d.raw_count - coalesce(c.n, 0) AS DOUBLE) / CAST(d.raw_count AS DOUBLE) AS removed_share
FROM per_day d LEFT JOIN bot_rows b USING (agg_date) LEFT JOIN null_rows n USING (agg_date)
LEFT JOIN clean_rows c USING (agg_date)"""

BOT_THRESHOLD_SWEEP_SQL = """WITH
per_ip AS (
  SELECT CAST(occurred_at AS DATE) AS agg_date, ip,
         count(*) FILTER (WHERE event_type = 'PAGE_VIEW') AS pv,
         count(*) FILTER (WHERE event_type = 'PURCHASE') AS pc, count(*) AS n
  FROM web_events WHERE occurred_at IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT CAST(p AS INTEGER) AS min_page_views, CAST(q AS INTEGER) AS min_purchases
         FROM (VALUES (250), (500), (1000), (2000)) a(p), (VALUES (10), (25), (50), (100)) b(q))
SELECT g.min_page_views, g.min_purchases,
       CAST(count(i.ip) AS BIGINT) AS bot_ip_days, CAST(coalesce(sum(i.n), 0) AS BIGINT) AS bot_rows
FROM grid g LEFT JOIN per_ip i ON i.pv >= g.min_page_views AND i.pc >= g.min_purchases
GROUP BY 1, 2"""

WEBLOG_VIEW_SQL = f"""
SELECT {EVENT_COLS.replace("utm_medium", f"coalesce(utm_medium, {DIRECT}) AS utm_medium")},
       CAST(occurred_at AS DATE) AS agg_date FROM web_events"""

EVENTS_OF_TYPE_SQL = f"""
SELECT {EVENT_COLS}, CAST(occurred_at AS DATE) AS agg_date FROM web_events
WHERE event_type IN ('PURCHASE', 'PAGE_LEAVE')"""

SCAN_EVENTS_SQL = f"""
SELECT {EVENT_COLS}, CAST(occurred_at AS DATE) AS agg_date FROM web_events
WHERE occurred_at >= TIMESTAMP '2026-02-10 00:00:00' AND occurred_at < TIMESTAMP '2026-02-17 00:00:00'"""

SUMMARY_COLS = ("agg_date, utm_medium, total_count, purchase_count, conversion_rate, total_amount, "
                "avg_amount, avg_duration_seconds, bounce_count")


def kpis_sql(source: str) -> str:
    """Daily KPIs over a channel summary relation: sums and the unweighted mean rate."""
    return f"""
SELECT agg_date, CAST(sum(total_count) AS BIGINT) AS total_count,
       CAST(sum(purchase_count) AS BIGINT) AS purchase_count,
       CAST(round(avg(CAST(coalesce(conversion_rate, 0) AS DECIMAL(18,6))), 2) AS DECIMAL(5,2)) AS avg_conversion_rate,
       CAST(sum(total_amount) AS BIGINT) AS total_amount
FROM {source} GROUP BY agg_date"""


DAILY_KPIS_SQL = kpis_sql("saved_channel_summary")

FRESH_DAILY_KPIS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
{summary_sql("clean")}
{kpis_sql("summary")}"""

DENSE_HOURLY_TRAFFIC_SQL = """WITH
days AS (SELECT DISTINCT agg_date FROM saved_hourly_traffic),
grid AS (SELECT agg_date, CAST(h AS INTEGER) AS hour FROM days, range(24) r(h)),
latest AS (SELECT agg_date, hour, arg_max(total_count, id) AS total_count
           FROM saved_hourly_traffic GROUP BY 1, 2)
SELECT g.agg_date, g.hour, CAST(coalesce(l.total_count, 0) AS BIGINT) AS total_count
FROM grid g LEFT JOIN latest l ON l.agg_date = g.agg_date AND l.hour = g.hour"""


def top_clicks_sql(source: str) -> str:
    """Top ten (channel, target) pairs per day over a click relation, labelled."""
    return f"""
SELECT agg_date, CAST(rnk AS INTEGER) AS rank,
       CASE WHEN utm_medium IS NULL OR utm_medium = '' THEN '직접' ELSE utm_medium END
         || ' / ' || coalesce(target_id, 'null') AS label,
       utm_medium, target_id, CAST(click_count AS BIGINT) AS click_count
FROM (SELECT *, row_number() OVER (PARTITION BY agg_date
        ORDER BY click_count DESC, utm_medium ASC NULLS LAST, target_id ASC NULLS LAST) AS rnk
      FROM {source}) WHERE rnk <= 10"""


TOP_CLICKS_SQL = top_clicks_sql("saved_click_counts")

TOP_CLICKS_FROM_EVENTS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
clicks AS (SELECT agg_date, utm_medium, target_id, count(*) AS click_count
           FROM clean WHERE event_type = 'CLICK' GROUP BY 1, 2, 3)
{top_clicks_sql("clicks")}"""

CHANNEL_SERIES_SQL = """
SELECT agg_date, CASE WHEN utm_medium IS NULL OR utm_medium = '' THEN '직접유입' ELSE utm_medium END AS label,
       utm_medium, total_count, coalesce(conversion_rate, CAST(0 AS DECIMAL(5,2))) AS conversion_rate,
       total_amount, coalesce(avg_duration_seconds, 0) AS avg_duration_seconds
FROM saved_channel_summary"""

AVAILABLE_DATES_SQL = """
SELECT strftime(agg_date, '%Y-%m-%d') AS agg_date FROM (
  SELECT DISTINCT agg_date FROM saved_channel_summary WHERE agg_date IS NOT NULL
  ORDER BY agg_date DESC LIMIT 30) ORDER BY agg_date DESC"""

SUMMARY_FOR_DAY_SQL = f"""
SELECT {SUMMARY_COLS}, created_at, updated_at FROM saved_channel_summary
WHERE agg_date = DATE '2026-02-14'"""

TRAFFIC_FOR_DAY_SQL = """
SELECT agg_date, hour, total_count FROM saved_hourly_traffic
WHERE agg_date = DATE '2026-02-10' ORDER BY hour"""

CLICKS_FOR_DAY_SQL = """
SELECT agg_date, utm_medium, target_id, click_count FROM saved_click_counts
WHERE agg_date = DATE '2026-02-14'
ORDER BY click_count DESC, utm_medium ASC NULLS LAST, target_id ASC NULLS LAST"""

PAGE_DWELL_BY_URI_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, uri, CAST(count(*) AS BIGINT) AS leave_count,
       CAST(coalesce(trunc(avg(duration_seconds)), 0) AS BIGINT) AS avg_duration_seconds,
       CAST(count(*) FILTER (WHERE duration_seconds < 10) AS BIGINT) AS bounce_count
FROM clean WHERE event_type = 'PAGE_LEAVE' GROUP BY 1, 2"""

PAGE_FLOW_TRANSITIONS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
views AS (SELECT DISTINCT ON (id) id, session_id, uri, occurred_at, agg_date FROM clean
          WHERE event_type = 'PAGE_VIEW' AND session_id IS NOT NULL),
moves AS (SELECT agg_date, uri AS from_uri,
                 lead(uri) OVER (PARTITION BY session_id ORDER BY occurred_at, id) AS to_uri,
                 lead(id) OVER (PARTITION BY session_id ORDER BY occurred_at, id) AS nxt
          FROM views)
SELECT agg_date, from_uri, to_uri, CAST(count(*) AS BIGINT) AS move_count
FROM moves WHERE nxt IS NOT NULL GROUP BY 1, 2, 3"""

PURCHASING_USERS_BY_CHANNEL_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, utm_medium, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(count(*) AS BIGINT) AS purchase_count
FROM clean WHERE event_type = 'PURCHASE' GROUP BY 1, 2"""

SESSION_FUNNEL_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, utm_medium, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'PAGE_VIEW') AS BIGINT) AS viewed,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'CLICK') AS BIGINT) AS clicked,
       CAST(count(DISTINCT session_id) FILTER (WHERE event_type = 'PURCHASE') AS BIGINT) AS purchased
FROM clean WHERE session_id IS NOT NULL GROUP BY 1, 2"""

PRODUCT_SALES_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, target_id, CAST(count(*) AS BIGINT) AS purchase_count,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount, CAST(count(amount) AS BIGINT) AS priced_count
FROM clean WHERE event_type = 'PURCHASE' GROUP BY 1, 2"""

SESSION_STATS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
docs AS (SELECT DISTINCT ON (id) * FROM clean WHERE session_id IS NOT NULL)
SELECT session_id, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(*) FILTER (WHERE event_type = 'PAGE_VIEW') AS BIGINT) AS page_views,
       bool_or(coalesce(event_type = 'PURCHASE', false)) AS purchased,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'PURCHASE'), 0) AS BIGINT) AS revenue,
       CAST(date_diff('second', min(occurred_at), max(occurred_at)) AS BIGINT) AS span_seconds
FROM docs GROUP BY session_id"""

DEDUPE_EVENTS_SQL = f"""SELECT DISTINCT ON (id) {EVENT_COLS} FROM web_events"""

EVENT_QUALITY_REPORT_SQL = """
SELECT CAST(occurred_at AS DATE) AS agg_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ip IS NULL) AS BIGINT) AS null_ip,
       CAST(count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN
            ('PAGE_VIEW', 'PAGE_LEAVE', 'CLICK', 'PURCHASE', 'LOGIN', 'SIGN_UP')) AS BIGINT) AS unknown_type,
       CAST(count(*) FILTER (WHERE utm_medium IS NULL) AS BIGINT) AS direct,
       CAST(count(*) FILTER (WHERE event_type = 'PURCHASE' AND amount IS NULL) AS BIGINT) AS purchase_no_amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amount,
       CAST(count(*) FILTER (WHERE event_type = 'PAGE_LEAVE' AND duration_seconds IS NULL) AS BIGINT) AS leave_no_duration,
       CAST(count(*) - count(DISTINCT id) AS BIGINT) AS repeated_id
FROM web_events GROUP BY 1"""

RESULT_DRIFT_SQL = f"""WITH {CLEAN_EVENTS_CTE},
{summary_sql("clean")},
stored AS (SELECT agg_date, utm_medium, total_count FROM saved_channel_summary WHERE utm_medium IS NOT NULL),
common AS (SELECT DISTINCT agg_date FROM saved_channel_summary
           INTERSECT SELECT DISTINCT agg_date FROM summary)
SELECT coalesce(s.agg_date, f.agg_date) AS agg_date, coalesce(s.utm_medium, f.utm_medium) AS utm_medium,
       CAST(s.total_count AS BIGINT) AS stored_total, CAST(f.total_count AS BIGINT) AS fresh_total,
       CAST(coalesce(f.total_count, 0) - coalesce(s.total_count, 0) AS BIGINT) AS diff
FROM stored s FULL OUTER JOIN summary f ON s.agg_date = f.agg_date AND s.utm_medium = f.utm_medium
WHERE coalesce(s.agg_date, f.agg_date) IN (SELECT agg_date FROM common)"""

LABEL_CONSENSUS_SQL = """
SELECT agg_date, ip, CAST(count(*) FILTER (WHERE is_bot) AS BIGINT) AS votes_bot,
       CAST(count(*) FILTER (WHERE NOT is_bot) AS BIGINT) AS votes_human,
       CAST(count(*) FILTER (WHERE is_bot IS NULL) AS BIGINT) AS undecided,
       CASE WHEN count(*) FILTER (WHERE is_bot) > count(*) FILTER (WHERE NOT is_bot) THEN true
            WHEN count(*) FILTER (WHERE is_bot) < count(*) FILTER (WHERE NOT is_bot) THEN false END AS verdict
FROM bot_labels GROUP BY 1, 2"""

BOT_RULE_VS_LABELS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
consensus AS ({LABEL_CONSENSUS_SQL}),
judged AS (SELECT c.agg_date, c.verdict, b.ip IS NOT NULL AS flagged FROM consensus c
           LEFT JOIN bots b ON b.agg_date = c.agg_date AND b.ip = c.ip WHERE c.verdict IS NOT NULL)
SELECT agg_date, CAST(count(*) FILTER (WHERE verdict AND flagged) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE NOT verdict AND flagged) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE verdict AND NOT flagged) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE NOT verdict AND NOT flagged) AS BIGINT) AS tn
FROM judged GROUP BY 1"""

AGGREGATE_EVENTS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
{summary_sql("clean")},
raw AS (SELECT agg_date, count(*) AS raw_count FROM timed GROUP BY 1),
nb AS (SELECT agg_date, count(*) AS n FROM bots GROUP BY 1),
cl AS (SELECT agg_date, count(*) AS n FROM clean GROUP BY 1),
ch AS (SELECT agg_date, count(*) AS n FROM summary GROUP BY 1),
hr AS (SELECT agg_date, count(DISTINCT hour(occurred_at)) AS n FROM clean GROUP BY 1),
ck AS (SELECT agg_date, count(*) AS n, sum(c) AS total FROM (
         SELECT agg_date, utm_medium, target_id, count(*) AS c FROM clean WHERE event_type = 'CLICK'
         GROUP BY 1, 2, 3) GROUP BY 1)
SELECT r.agg_date, CAST(r.raw_count AS BIGINT) AS raw_count, CAST(coalesce(nb.n, 0) AS BIGINT) AS bot_ip_count,
       CAST(coalesce(cl.n, 0) AS BIGINT) AS clean_count, CAST(coalesce(ch.n, 0) AS BIGINT) AS channel_rows,
       CAST(coalesce(hr.n, 0) AS BIGINT) AS hour_rows, CAST(coalesce(ck.n, 0) AS BIGINT) AS click_rows,
       CAST(coalesce(ck.total, 0) AS BIGINT) AS click_total
FROM raw r LEFT JOIN nb USING (agg_date) LEFT JOIN cl USING (agg_date) LEFT JOIN ch USING (agg_date)
LEFT JOIN hr USING (agg_date) LEFT JOIN ck USING (agg_date)"""


def _replaced_hourly(days_sql: str) -> str:
    """Stored hourly table after replacing the days listed by a query returning column d."""
    return f"""WITH {CLEAN_EVENTS_CTE},
days AS ({days_sql})
SELECT agg_date, hour, total_count FROM saved_hourly_traffic WHERE agg_date NOT IN (SELECT d FROM days)
UNION ALL
SELECT agg_date, CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total_count
FROM clean WHERE agg_date IN (SELECT d FROM days) GROUP BY 1, 2"""


REPLACE_HOURLY_DAYS_SQL = _replaced_hourly(
    "SELECT d FROM (VALUES (DATE '2026-02-10'), (DATE '2026-02-14')) v(d)")

WEEKLY_REFRESH_TRAFFIC_TABLE_SQL = _replaced_hourly(
    "SELECT DISTINCT CAST(occurred_at AS DATE) AS d FROM web_events "
    "WHERE occurred_at >= TIMESTAMP '2026-02-13 00:00:00' AND occurred_at < TIMESTAMP '2026-02-20 00:00:00'")


# Stored tables after replacing days, without the write-time stamps (which
# only the writing run knows). Each takes a query returning the days as d.
LISTED_DAYS = "SELECT d FROM (VALUES (DATE '2026-01-12'), (DATE '2026-02-14'), (DATE '2026-02-15')) v(d)"
WINDOW_DAYS = ("SELECT DISTINCT CAST(occurred_at AS DATE) AS d FROM web_events "
               "WHERE occurred_at >= TIMESTAMP '2026-02-13 00:00:00' AND occurred_at < TIMESTAMP '2026-02-20 00:00:00'")
ALL_DAYS = "SELECT DISTINCT CAST(occurred_at AS DATE) AS d FROM web_events WHERE occurred_at IS NOT NULL"


def replaced_summary_sql(days_sql: str) -> str:
    return f"""WITH {CLEAN_EVENTS_CTE},
{summary_sql("clean")},
days AS ({days_sql})
SELECT {SUMMARY_COLS} FROM saved_channel_summary WHERE agg_date NOT IN (SELECT d FROM days)
UNION ALL
SELECT {SUMMARY_COLS} FROM summary WHERE agg_date IN (SELECT d FROM days)"""


def replaced_clicks_sql(days_sql: str) -> str:
    return f"""WITH {CLEAN_EVENTS_CTE},
days AS ({days_sql})
SELECT agg_date, utm_medium, target_id, click_count FROM saved_click_counts
WHERE agg_date NOT IN (SELECT d FROM days)
UNION ALL
SELECT agg_date, utm_medium, target_id, CAST(count(*) AS BIGINT) FROM clean
WHERE event_type = 'CLICK' AND agg_date IN (SELECT d FROM days) GROUP BY 1, 2, 3"""


REPLACE_SUMMARY_DAYS_UNSTAMPED_SQL = replaced_summary_sql(LISTED_DAYS)
REPLACE_CLICK_DAYS_UNSTAMPED_SQL = replaced_clicks_sql(LISTED_DAYS)
WEEKLY_REFRESH_UNSTAMPED_SQL = replaced_summary_sql(WINDOW_DAYS)
WEEKLY_REFRESH_CLICK_TABLE_UNSTAMPED_SQL = replaced_clicks_sql(WINDOW_DAYS)
BACKFILL_ALL_DAYS_UNSTAMPED_SQL = replaced_summary_sql(ALL_DAYS)


# Strict decoding of raw_event_docs: reason NULL for an accepted document.
_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_STRING_FIELDS = ["id", "userId", "sessionId", "ip", "eventType", "uri", "targetId", "utmMedium"]
_INT_FIELDS = ["amount", "durationSeconds"]


def _given(field: str) -> str:
    return f"coalesce(json_type(doc, '$.{field}') <> 'NULL', false)"


_TIME_TEXT = "json_extract_string(doc, '$.occurredAt')"
_WALL = (f"TRY_CAST(regexp_extract({_TIME_TEXT}, '{_ISO}', 1) || "
         f"coalesce(nullif(substr(regexp_extract({_TIME_TEXT}, '{_ISO}', 2), 1, 3), ''), ':00') || "
         f"substr(regexp_extract({_TIME_TEXT}, '{_ISO}', 3), 1, 7) AS TIMESTAMP)")
_TIME_OK = f"(json_type(doc, '$.occurredAt') = 'VARCHAR' AND regexp_matches({_TIME_TEXT}, '{_ISO}') AND {_WALL} IS NOT NULL)"
_TYPE_BAD = " OR ".join(
    [f"({_given(f)} AND json_type(doc, '$.{f}') <> 'VARCHAR')" for f in _STRING_FIELDS]
    + [f"({_given(f)} AND NOT (json_type(doc, '$.{f}') IN ('BIGINT', 'UBIGINT') "
       f"AND TRY_CAST(json_extract(doc, '$.{f}') AS BIGINT) IS NOT NULL))" for f in _INT_FIELDS])

DECODED_DOCS_CTE = f"""
parsed AS (
  SELECT doc_seq, batch_id, ingested_at, body, doc,
         coalesce(json_type(doc) = 'OBJECT', false) AS is_object
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM raw_event_docs)),
decoded AS (
  SELECT doc_seq, batch_id, ingested_at, body,
         CASE WHEN NOT is_object THEN 'not_json'
              WHEN {_given("occurredAt")} AND NOT {_TIME_OK} THEN 'bad_time'
              WHEN {_TYPE_BAD} THEN 'bad_type' END AS reason,
         CASE WHEN is_object THEN json_extract_string(doc, '$.id') END AS id,
         CASE WHEN is_object THEN json_extract_string(doc, '$.userId') END AS user_id,
         CASE WHEN is_object THEN json_extract_string(doc, '$.sessionId') END AS session_id,
         CASE WHEN is_object THEN json_extract_string(doc, '$.ip') END AS ip,
         CASE WHEN is_object THEN json_extract_string(doc, '$.eventType') END AS event_type,
         CASE WHEN is_object THEN json_extract_string(doc, '$.uri') END AS uri,
         CASE WHEN is_object THEN json_extract_string(doc, '$.targetId') END AS target_id,
         CASE WHEN is_object THEN TRY_CAST(json_extract(doc, '$.amount') AS BIGINT) END AS amount,
         CASE WHEN is_object THEN json_extract_string(doc, '$.utmMedium') END AS utm_medium,
         CASE WHEN is_object THEN TRY_CAST(json_extract(doc, '$.durationSeconds') AS BIGINT) END
           AS duration_seconds,
         CASE WHEN is_object AND {_TIME_OK} THEN {_WALL} END AS occurred_at
  FROM parsed),
accepted AS (SELECT * FROM decoded WHERE reason IS NULL),
ingested AS (
  SELECT id, user_id, session_id, ip, event_type, uri, target_id, amount, utm_medium, duration_seconds,
         date_trunc('second', occurred_at) AS occurred_at, ingested_at
  FROM accepted)"""

DECODE_EVENT_DOCS_SQL = f"""WITH {DECODED_DOCS_CTE}
SELECT doc_seq, id, user_id, session_id, ip, event_type, uri, target_id, amount, utm_medium, duration_seconds,
       occurred_at, CAST(occurred_at AS DATE) AS agg_date
FROM accepted"""

QUARANTINE_BAD_DOCS_SQL = f"""WITH {DECODED_DOCS_CTE}
SELECT doc_seq, batch_id, ingested_at, body, reason FROM decoded WHERE reason IS NOT NULL"""

LATE_ARRIVAL_STATS_SQL = f"""WITH {DECODED_DOCS_CTE}
SELECT CAST(occurred_at AS DATE) AS agg_date, CAST(count(*) AS BIGINT) AS docs,
       CAST(count(*) FILTER (WHERE CAST(ingested_at AS DATE) > CAST(occurred_at AS DATE)) AS BIGINT) AS late_docs,
       CAST(max(date_diff('second', date_trunc('second', occurred_at), ingested_at)) AS BIGINT) AS max_delay_seconds,
       CAST(count(*) FILTER (WHERE ingested_at > CAST(CAST(occurred_at AS DATE) AS TIMESTAMP) + INTERVAL 7 DAY)
            AS BIGINT) AS beyond_week
FROM accepted WHERE occurred_at IS NOT NULL GROUP BY 1"""

STREAM_CHANNEL_SUMMARY_SQL = f"""WITH {DECODED_DOCS_CTE}, {clean_events_cte("ingested")},
{summary_sql("clean")}
SELECT * FROM summary"""

# Documents that arrive at most seven days after their date.
WITHIN_WEEK_CTE = """within_week AS (SELECT * FROM ingested
                WHERE CAST(ingested_at AS DATE) <= CAST(occurred_at AS DATE) + INTERVAL 7 DAY)"""

STREAM_BOT_DETECTION_SQL = f"""WITH {DECODED_DOCS_CTE}, {WITHIN_WEEK_CTE}, {clean_events_cte("within_week")}
SELECT agg_date, ip, CAST(page_view_count AS BIGINT) AS page_view_count,
       CAST(purchase_count AS BIGINT) AS purchase_count FROM bots"""

STREAM_CLICK_COUNTS_SQL = f"""WITH {DECODED_DOCS_CTE}, {clean_events_cte("ingested")}
SELECT agg_date, utm_medium, target_id, CAST(count(*) AS BIGINT) AS click_count
FROM clean WHERE event_type = 'CLICK' GROUP BY 1, 2, 3"""

STREAM_HOURLY_TRAFFIC_SQL = f"""WITH {DECODED_DOCS_CTE}, {WITHIN_WEEK_CTE},
{clean_events_cte("within_week")}
SELECT agg_date, CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total_count
FROM clean GROUP BY 1, 2"""

INCREMENTAL_REFRESH_LATE_DOCS_SQL = f"""WITH {DECODED_DOCS_CTE},
combined AS (SELECT {EVENT_COLS} FROM web_events
             UNION ALL SELECT {EVENT_COLS} FROM ingested),
{clean_events_cte("combined")},
{summary_sql("clean")},
touched AS (SELECT DISTINCT CAST(occurred_at AS DATE) AS d FROM ingested WHERE occurred_at IS NOT NULL)
SELECT * FROM summary WHERE agg_date IN (SELECT d FROM touched)"""

HOURLY_CONVERSION_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, CAST(hour(occurred_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total_count,
       CAST(count(*) FILTER (WHERE event_type = 'PURCHASE') AS BIGINT) AS purchase_count,
       CAST(CAST(round(CAST(count(*) FILTER (WHERE event_type = 'PURCHASE') AS DOUBLE)
                       / CAST(count(*) AS DOUBLE) * 100, 2) AS VARCHAR) AS DECIMAL(5,2)) AS conversion_rate
FROM clean GROUP BY 1, 2"""

BOT_IP_HISTORY_SQL = f"""WITH {CLEAN_EVENTS_CTE},
removed AS (SELECT t.agg_date, t.ip, count(*) AS n FROM timed t
            JOIN bots b ON b.agg_date = t.agg_date AND b.ip = t.ip GROUP BY 1, 2)
SELECT b.ip, CAST(count(*) AS BIGINT) AS flagged_days, min(b.agg_date) AS first_day, max(b.agg_date) AS last_day,
       CAST(sum(r.n) AS BIGINT) AS removed_rows, CAST(sum(b.page_view_count) AS BIGINT) AS page_views,
       CAST(sum(b.purchase_count) AS BIGINT) AS purchases
FROM bots b JOIN removed r ON r.agg_date = b.agg_date AND r.ip = b.ip GROUP BY b.ip"""

CHANNEL_WEEK_OVER_WEEK_SQL = """WITH
weekly AS (SELECT CAST(date_trunc('week', agg_date) AS DATE) AS week_start, utm_medium,
                  CAST(sum(total_count) AS BIGINT) AS total_count, CAST(sum(purchase_count) AS BIGINT) AS purchase_count,
                  CAST(sum(total_amount) AS BIGINT) AS total_amount
           FROM saved_channel_summary WHERE utm_medium IS NOT NULL GROUP BY 1, 2)
SELECT w.week_start, w.utm_medium, w.total_count, w.purchase_count, w.total_amount,
       p.total_count AS prev_total_count, p.purchase_count AS prev_purchase_count,
       p.total_amount AS prev_total_amount,
       CAST(w.total_count - p.total_count AS DOUBLE) / CAST(p.total_count AS DOUBLE) AS traffic_change
FROM weekly w LEFT JOIN weekly p ON p.utm_medium = w.utm_medium AND p.week_start = w.week_start - INTERVAL 7 DAY"""

SESSION_ENTRY_EXIT_PAGES_SQL = f"""WITH {CLEAN_EVENTS_CTE},
views AS (SELECT session_id, occurred_at, id, uri, agg_date FROM clean
          WHERE event_type = 'PAGE_VIEW' AND session_id IS NOT NULL),
firsts AS (SELECT * FROM views QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY occurred_at, id) = 1),
lasts AS (SELECT * FROM views
          QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY occurred_at DESC, id DESC) = 1),
e AS (SELECT agg_date, uri, count(*) AS n FROM firsts GROUP BY 1, 2),
x AS (SELECT agg_date, uri, count(*) AS n FROM lasts GROUP BY 1, 2)
SELECT coalesce(e.agg_date, x.agg_date) AS agg_date, CASE WHEN e.agg_date IS NOT NULL THEN e.uri ELSE x.uri END AS uri,
       CAST(coalesce(e.n, 0) AS BIGINT) AS entries, CAST(coalesce(x.n, 0) AS BIGINT) AS exits
FROM e FULL OUTER JOIN x ON e.agg_date = x.agg_date AND e.uri IS NOT DISTINCT FROM x.uri"""

CHANNEL_REVENUE_PER_VISITOR_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT agg_date, utm_medium,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'PURCHASE'), 0) AS BIGINT) AS revenue,
       CAST(count(DISTINCT user_id) AS BIGINT) AS visitors,
       CASE WHEN count(DISTINCT user_id) > 0 THEN
         CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'PURCHASE'), 0) AS DOUBLE)
         / CAST(count(DISTINCT user_id) AS DOUBLE) END AS revenue_per_visitor
FROM clean GROUP BY 1, 2"""


def _turn_sql(as_of: str) -> str:
    """Summary rows of the week before as_of, over the events and the documents that arrived before it."""
    return f"""SELECT {SUMMARY_COLS} FROM (WITH {DECODED_DOCS_CTE},
combined AS (SELECT {EVENT_COLS} FROM web_events
             UNION ALL SELECT {EVENT_COLS} FROM ingested WHERE ingested_at < TIMESTAMP '{as_of} 00:00:00'),
{clean_events_cte("combined")},
{summary_sql("clean")}
SELECT * FROM summary WHERE agg_date >= DATE '{as_of}' - INTERVAL 7 DAY AND agg_date < DATE '{as_of}')"""


def _turn_days_sql(as_of: str) -> str:
    """Days of the week before as_of that have an event by then."""
    return f"""SELECT CAST(occurred_at AS DATE) AS d FROM (WITH {DECODED_DOCS_CTE}
SELECT occurred_at FROM web_events
UNION ALL SELECT occurred_at FROM ingested WHERE ingested_at < TIMESTAMP '{as_of} 00:00:00')
WHERE occurred_at >= DATE '{as_of}' - INTERVAL 7 DAY AND occurred_at < DATE '{as_of}'"""


_TURNS = ("2026-02-26", "2026-03-05", "2026-03-12")
SUCCESSIVE_WEEKLY_REFRESHES_UNSTAMPED_SQL = f"""
SELECT {SUMMARY_COLS} FROM saved_channel_summary
WHERE agg_date NOT IN ({" UNION ALL ".join(map(_turn_days_sql, _TURNS))})
UNION ALL {" UNION ALL ".join(map(_turn_sql, _TURNS))}"""

BURST_IPS_SQL = """WITH loads AS (
  SELECT CAST(occurred_at AS DATE) AS agg_date, ip, occurred_at, count(*) OVER (
           PARTITION BY ip ORDER BY occurred_at RANGE BETWEEN INTERVAL 59999999 MICROSECOND PRECEDING AND CURRENT ROW) AS load
  FROM web_events WHERE event_type = 'PAGE_VIEW' AND ip IS NOT NULL AND occurred_at IS NOT NULL)
SELECT agg_date, ip, CAST(max(load) AS BIGINT) AS peak_views, first(occurred_at ORDER BY load DESC, occurred_at) AS peak_at,
       CAST(count(*) AS BIGINT) AS burst_views
FROM loads WHERE load >= 30 GROUP BY 1, 2"""

PURCHASE_ATTRIBUTION_SQL = f"""WITH {CLEAN_EVENTS_CTE},
bought AS (SELECT *, row_number() OVER () AS k FROM clean WHERE event_type = 'PURCHASE'),
found AS (SELECT b.k, first(c.utm_medium ORDER BY c.occurred_at DESC, c.utm_medium) AS channel
          FROM bought b JOIN clean c ON c.user_id = b.user_id AND c.utm_medium <> '직접유입'
            AND c.occurred_at BETWEEN b.occurred_at - INTERVAL 7 DAY AND b.occurred_at
          WHERE b.utm_medium = '직접유입' GROUP BY b.k)
SELECT b.agg_date, coalesce(f.channel, b.utm_medium) AS utm_medium, CAST(count(*) AS BIGINT) AS purchase_count,
       CAST(coalesce(sum(b.amount), 0) AS BIGINT) AS total_amount, CAST(count(f.channel) AS BIGINT) AS recovered_count
FROM bought b LEFT JOIN found f ON f.k = b.k GROUP BY 1, 2"""

CHANNEL_RETENTION_SQL = f"""WITH {CLEAN_EVENTS_CTE},
seen AS (SELECT DISTINCT agg_date, utm_medium, user_id FROM clean WHERE user_id IS NOT NULL),
back AS (SELECT DISTINCT s.agg_date, s.user_id FROM seen s JOIN seen l ON l.user_id = s.user_id
         AND l.agg_date > s.agg_date AND l.agg_date <= s.agg_date + INTERVAL 7 DAY)
SELECT s.agg_date, s.utm_medium, CAST(count(*) AS BIGINT) AS visitors, CAST(count(b.user_id) AS BIGINT) AS returned,
       CAST(count(b.user_id) AS DOUBLE) / count(*) AS return_rate
FROM seen s LEFT JOIN back b ON b.agg_date = s.agg_date AND b.user_id = s.user_id GROUP BY 1, 2"""

PRODUCT_INTEREST_SQL = f"""WITH {CLEAN_EVENTS_CTE},
viewed AS (SELECT DISTINCT session_id, substr(split_part(uri, '?', 1), 7) AS product FROM clean
           WHERE event_type = 'PAGE_VIEW' AND session_id IS NOT NULL AND split_part(uri, '?', 1) LIKE '/item/_%'),
bought AS (SELECT DISTINCT session_id, target_id AS product FROM clean
           WHERE event_type = 'PURCHASE' AND session_id IS NOT NULL AND target_id IS NOT NULL)
SELECT coalesce(v.product, b.product) AS product, CAST(count(v.session_id) AS BIGINT) AS viewing_sessions,
       CAST(count(b.session_id) AS BIGINT) AS buying_sessions,
       CAST(count(*) FILTER (WHERE v.session_id = b.session_id) AS BIGINT) AS converted_sessions,
       CAST(count(*) FILTER (WHERE v.session_id = b.session_id) AS DOUBLE) / nullif(count(v.session_id), 0) AS conversion_share
FROM viewed v FULL JOIN bought b ON b.session_id = v.session_id AND b.product = v.product GROUP BY 1"""

REFRESH_AUDIT_SQL = """WITH
written AS (SELECT agg_date, 'channel_summary' AS result_table, max(updated_at) AS at FROM saved_channel_summary GROUP BY 1
            UNION ALL SELECT agg_date, 'click_counts', max(created_at) FROM saved_click_counts GROUP BY 1)
SELECT w.agg_date, w.result_table, w.at AS last_written_at,
       (SELECT first(refresh_id ORDER BY started_at DESC, refresh_id DESC) FROM refresh_runs r
        WHERE list_contains(r.days, w.agg_date) AND w.at BETWEEN r.started_at AND r.ended_at) AS refresh_id
FROM written w
UNION ALL
SELECT h.agg_date, 'hourly_traffic', max(r.hourly_written_at), first(r.refresh_id ORDER BY r.hourly_written_at DESC, r.refresh_id DESC)
FROM (SELECT DISTINCT agg_date FROM saved_hourly_traffic) h
LEFT JOIN refresh_runs r ON list_contains(r.days, h.agg_date) AND r.hourly_written_at IS NOT NULL GROUP BY 1"""

DASHBOARD_PAGES_SQL = f"""WITH kpis AS ({DAILY_KPIS_SQL}), hours AS ({DENSE_HOURLY_TRAFFIC_SQL}), top AS ({TOP_CLICKS_SQL}),
traffic AS (SELECT agg_date, list(total_count ORDER BY hour) AS traffic FROM hours GROUP BY 1),
clicked AS (SELECT agg_date, list(struct_pack(label, click_count) ORDER BY rank) AS top_clicks FROM top GROUP BY 1),
channels AS (SELECT agg_date, list(struct_pack(
    label := CASE WHEN coalesce(utm_medium, '') = '' THEN '직접유입' ELSE utm_medium END, total_count := total_count,
    conversion_rate := coalesce(conversion_rate, 0), total_amount := total_amount,
    avg_duration_seconds := coalesce(avg_duration_seconds, 0)) ORDER BY id) AS channels FROM saved_channel_summary GROUP BY 1)
SELECT k.*, coalesce(t.traffic, []) AS traffic, c.channels, coalesce(p.top_clicks, []) AS top_clicks
FROM kpis k JOIN channels c USING (agg_date) LEFT JOIN traffic t USING (agg_date) LEFT JOIN clicked p USING (agg_date)"""
