"""Final results of the streaming jobs restated as DuckDB SQL over the input tables.

Once a stream has consumed every landed row, its result equals a batch
computation over the same rows; these constants state that result over
views named ``text_lines``, ``order_files``, ``status_feed`` and
``keyed_cells``.
"""

from __future__ import annotations

from feedmill.plans.reports_sql import (
    INFLUENTIAL_USERS_SQL,
    ITEM_QUANTITY_SQL,
    WORD_COUNT_SQL,
    _MESSAGES,
)
from feedmill.plans.runs_sql import ARCHIVE_BACKFILL_SQL, WORD_COUNT_TABLE_UPSERT_SQL

STREAMING_STATUSES_PER_HOUR_SQL = _MESSAGES + """
SELECT hour, count(*)::BIGINT AS statuses FROM st WHERE hour IS NOT NULL GROUP BY hour
"""

STREAMING_HASHTAG_HOUR_COUNTS_SQL = _MESSAGES + """
SELECT hour, hashtag, count(*)::BIGINT AS uses
FROM (SELECT hour, unnest(hashtags) AS hashtag FROM st WHERE hour IS NOT NULL)
WHERE hashtag IS NOT NULL
GROUP BY hour, hashtag
"""

STREAMING_DEDUP_STATUSES_SQL = _MESSAGES + """
SELECT id, msg_id, value FROM (
    SELECT id, msg_id, value, row_number() OVER (PARTITION BY id ORDER BY msg_id) AS rn
    FROM st WHERE id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT id, msg_id, value FROM st WHERE id IS NULL
"""

STREAMING_KEYWORD_ARCHIVE_SQL = _MESSAGES + r"""
SELECT value,
       year(make_timestamp(epoch_us(event_time)))::INTEGER AS year,
       month(make_timestamp(epoch_us(event_time)))::INTEGER AS month,
       day(make_timestamp(epoch_us(event_time)))::INTEGER AS day,
       hour(make_timestamp(epoch_us(event_time)))::INTEGER AS hour
FROM st
WHERE len(list_intersect(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{Nd}_]+'), ['ka', 'lo'])) > 0
"""

STREAMING_SAMPLE_ARCHIVE_SQL = _MESSAGES + """
SELECT value,
       year(make_timestamp(epoch_us(event_time)))::INTEGER AS year,
       month(make_timestamp(epoch_us(event_time)))::INTEGER AS month,
       day(make_timestamp(epoch_us(event_time)))::INTEGER AS day,
       hour(make_timestamp(epoch_us(event_time)))::INTEGER AS hour
FROM st
WHERE id IS NOT NULL
  AND ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT < 0.1 * 4294967296
"""

ORACLES: dict[str, str] = {
    "status_hourly_archive": ARCHIVE_BACKFILL_SQL,
    "streaming_word_count": WORD_COUNT_SQL,
    "streaming_influential_users": INFLUENTIAL_USERS_SQL,
    "streaming_item_quantity": ITEM_QUANTITY_SQL,
    "streaming_hashtag_hour_counts": STREAMING_HASHTAG_HOUR_COUNTS_SQL,
    "streaming_dedup_statuses": STREAMING_DEDUP_STATUSES_SQL,
    "streaming_word_count_upsert": WORD_COUNT_TABLE_UPSERT_SQL,
    "streaming_keyword_archive": STREAMING_KEYWORD_ARCHIVE_SQL,
    "streaming_sample_archive": STREAMING_SAMPLE_ARCHIVE_SQL,
    "streaming_statuses_per_hour": STREAMING_STATUSES_PER_HOUR_SQL,
}
