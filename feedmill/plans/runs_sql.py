"""The write-and-read-back jobs restated as DuckDB SQL over the input tables.

Each constant states what the job's read-back result holds, over views
named ``text_lines``, ``status_feed`` and ``keyed_cells``; the tests run
the job and compare.  Times are handled as epoch values so the answers do
not depend on the connection's time zone.
"""

from __future__ import annotations

from feedmill.plans.reports_sql import _MESSAGES, _TOKENS, WORD_COUNT_SQL

_COUNT_CELLS = rf"""
WITH counts AS (
    SELECT word, count(*)::BIGINT AS count
    FROM (SELECT unnest(regexp_extract_all(value, {_TOKENS})) AS word FROM text_lines)
    GROUP BY word
), cells AS (
    SELECT DISTINCT row_key, family, qualifier, value FROM keyed_cells
)
"""

WORD_COUNT_TABLE_UPSERT_SQL = _COUNT_CELLS + """
SELECT coalesce(c.row_key, n.word) AS row_key,
       coalesce(c.family, 'cf') AS family,
       coalesce(c.qualifier, 'count') AS qualifier,
       CASE WHEN n.word IS NOT NULL THEN CAST(n.count AS VARCHAR) ELSE c.value END AS value
FROM cells c
FULL OUTER JOIN counts n ON c.row_key = n.word AND c.family = 'cf' AND c.qualifier = 'count'
"""

KEYED_TABLE_DIFF_SQL = _COUNT_CELLS + """
SELECT n.word, c.value AS old_value, CAST(n.count AS VARCHAR) AS new_value,
       CASE WHEN c.value IS NULL THEN 'insert'
            WHEN c.value = CAST(n.count AS VARCHAR) THEN 'same'
            ELSE 'replace' END AS change
FROM counts n
LEFT JOIN (SELECT row_key, value FROM cells WHERE family = 'cf' AND qualifier = 'count') c
       ON c.row_key = n.word
"""

KEYED_COUNTS_EXPORT_SQL = r"""
SELECT DISTINCT row_key AS word, TRY_CAST(value AS BIGINT) AS count
FROM keyed_cells
WHERE family = 'cf' AND qualifier = 'count'
  AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
"""

INFLUENTIAL_USERS_TSV_SQL = _MESSAGES + """
SELECT screen_name, coalesce(sum(retweet_count), 0)::BIGINT AS retweets FROM st GROUP BY screen_name
"""

# 1709251200 is 2024-03-01T00:00:00Z; 1712707200 is 2024-04-10T00:00:00Z.
SCHEDULED_WORD_COUNT_SQL = rf"""
SELECT to_timestamp(1709251200 + floor((epoch_us(landed_at) / 1000000 - 1709251200) / 3600) * 3600) AS slot,
       word, count(*)::BIGINT AS count
FROM (
    SELECT landed_at, unnest(regexp_extract_all(value, {_TOKENS})) AS word
    FROM text_lines
    WHERE epoch_us(landed_at) >= 1709251200000000 AND epoch_us(landed_at) < 1712707200000000
)
GROUP BY ALL
"""

_ARCHIVE = _MESSAGES + """
, arch AS (
    SELECT value,
           year(make_timestamp(epoch_us(event_time)))::INTEGER AS year,
           month(make_timestamp(epoch_us(event_time)))::INTEGER AS month,
           day(make_timestamp(epoch_us(event_time)))::INTEGER AS day,
           hour(make_timestamp(epoch_us(event_time)))::INTEGER AS hour,
           epoch_us(event_time) AS event_us
    FROM st
)
"""

ARCHIVE_BACKFILL_SQL = _ARCHIVE + """
SELECT value, year, month, day, hour FROM arch
"""

ARCHIVE_HOURLY_COUNTS_SQL = _ARCHIVE + """
SELECT year, month, day, hour, count(*)::BIGINT AS messages FROM arch GROUP BY year, month, day, hour
"""

# 1710028800 is 2024-03-10T00:00:00Z; 1710201600 is 2024-03-12T00:00:00Z.
ARCHIVE_RANGE_READ_SQL = _ARCHIVE + """
SELECT value, to_timestamp(floor(event_us / 3600000000) * 3600) AS hour
FROM arch
WHERE event_us >= 1710028800000000 AND event_us < 1710201600000000
"""

_BOTH_FEEDS = """(
    SELECT msg_id, received_at, value, 1 AS tracked FROM tracked_feed
    UNION ALL SELECT msg_id, received_at, value, 0 FROM status_feed
)"""

STATUS_TABLE_MERGE_SQL = _MESSAGES.replace("SELECT msg_id, received_at, value", "SELECT tracked, msg_id, received_at, value").replace(
    "FROM status_feed", f"FROM {_BOTH_FEEDS}"
) + """
SELECT id, screen_name, event_time AS created_at, text, retweet_count, hashtags,
       count(*) OVER (PARTITION BY id) AS deliveries,
       (max(tracked) OVER (PARTITION BY id) - min(tracked) OVER (PARTITION BY id) + 1)::INTEGER AS feeds
FROM st WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, tracked DESC, msg_id DESC NULLS LAST) = 1
"""

ARCHIVE_PURGE_DELETED_SQL = _ARCHIVE.replace("SELECT value,", "SELECT value, id,", 1) + """
SELECT value, year, month, day, hour FROM arch
WHERE id IS NULL OR id NOT IN (
    SELECT TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) FROM msgs
    WHERE is_object AND json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
)
"""

DELETED_VERSION_SQL = _MESSAGES.replace("SELECT msg_id, received_at, value", "SELECT tracked, msg_id, received_at, value").replace(
    "FROM status_feed", f"FROM {_BOTH_FEEDS}"
) + """
, gone AS (
    SELECT TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) AS id, min(received_at) AS deleted_at
    FROM msgs WHERE is_object AND json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL HAVING id IS NOT NULL
), version AS (
    SELECT st.* FROM st JOIN gone USING (id) WHERE received_at <= deleted_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, tracked DESC, msg_id DESC) = 1
)
SELECT gone.id, deleted_at, CASE tracked WHEN 1 THEN 'tracked_feed' WHEN 0 THEN 'status_feed' END AS feed,
       msg_id, received_at, value,
       (SELECT count(*) FROM st WHERE st.id = gone.id AND st.received_at > deleted_at)::BIGINT AS later
FROM gone LEFT JOIN version ON gone.id = version.id
"""

ORDER_TABLE_LOAD_SQL = r"""
WITH newest AS (
    SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM order_files QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY line_id DESC) = 1
)
SELECT file_name, line_no, f[1] AS customer_id, f[2] AS item_id,
       CAST(trim(f[3], ' ') AS DOUBLE) AS quantity, CAST(trim(f[4], ' ') AS DOUBLE) AS price_per_item
FROM newest
WHERE len(f) = 4 AND f[1] <> '' AND f[2] <> ''
  AND regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
  AND regexp_full_match(trim(f[4], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
"""

WORD_INDEX_SQL = rf"""
SELECT word, file_name, count(*)::BIGINT AS count, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT file_name, line_no, unnest(regexp_extract_all(value, {_TOKENS})) AS word FROM text_lines)
GROUP BY word, file_name
"""

ORACLES: dict[str, str] = {
    "word_count_files": WORD_COUNT_SQL,
}
