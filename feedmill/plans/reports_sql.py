"""The batch reports restated as DuckDB SQL over the same four tables.

Each constant is one self-contained query over views named ``text_lines``,
``order_files``, ``status_feed`` and ``keyed_cells``.  They are written
independently of the Spark code (DuckDB's own JSON and regex functions,
no shared helpers) so that the tests can compare the two results row for
row.  ``ORACLES`` maps each report name to its query.
"""

from __future__ import annotations

# Every message with a flag for valid JSON objects and the typed status
# fields, following the feed rules: a status is a JSON object whose
# user.screen_name is not null; retweet_count is a JSON integer or a string
# of digits; created_at is read as "%a %b %d %H:%M:%S %z %Y".
_MESSAGES = r"""
WITH raw AS (
    SELECT msg_id, received_at, value,
           CASE WHEN json_valid(value) THEN value END AS j
    FROM status_feed
), msgs AS (
    SELECT msg_id, received_at, value, j,
           coalesce(json_type(j) = 'OBJECT', false) AS is_object,
           coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.user.screen_name') <> 'NULL', false)
               AS is_status
    FROM raw
), parsed AS (
    SELECT msg_id, received_at, value, is_object, is_status, j,
        CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
        CASE WHEN json_type(j, '$.user.screen_name') = 'VARCHAR'
             THEN json_extract_string(j, '$.user.screen_name') END AS screen_name,
        CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
        CASE WHEN json_type(j, '$.in_reply_to_screen_name') = 'VARCHAR'
             THEN json_extract_string(j, '$.in_reply_to_screen_name') END AS in_reply_to_screen_name,
        CASE WHEN json_type(j, '$.retweet_count') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(j, '$.retweet_count') AS BIGINT)
             WHEN json_type(j, '$.retweet_count') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(j, '$.retweet_count'), '[0-9]+')
                  THEN TRY_CAST(json_extract_string(j, '$.retweet_count') AS BIGINT) END AS retweet_count,
        CASE WHEN json_type(j, '$.created_at') = 'VARCHAR'
             THEN try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END
             AS event_time,
        coalesce(list_transform(json_transform(json_extract(j, '$.entities.hashtags'), '[{"text":"JSON"}]'),
                                lambda x: CASE WHEN json_type(x.text) = 'VARCHAR'
                                               THEN json_extract_string(x.text, '$') END), []) AS hashtags,
        coalesce(list_transform(json_transform(json_extract(j, '$.entities.urls'), '[{"expanded_url":"VARCHAR"}]'),
                                lambda x: x.expanded_url), []) AS urls,
        coalesce(list_transform(json_transform(json_extract(j, '$.entities.user_mentions'),
                                               '[{"screen_name":"VARCHAR"}]'),
                                lambda x: x.screen_name), []) AS mentions
    FROM msgs
), st AS (
    SELECT *, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour
    FROM parsed WHERE is_status
)
"""

_TOKENS = r"'[^ \t\n\r\f]+'"

WORD_COUNT_SQL = rf"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(value, {_TOKENS})) AS word FROM text_lines)
GROUP BY word
"""

MERGE_PARTIAL_COUNTS_SQL = WORD_COUNT_SQL

WORD_FILE_FREQUENCY_SQL = rf"""
SELECT word, count(*)::BIGINT AS count, count(DISTINCT file_name)::BIGINT AS files
FROM (SELECT file_name, unnest(regexp_extract_all(value, {_TOKENS})) AS word FROM text_lines)
GROUP BY word
"""

WORDS_PER_FILE_SQL = rf"""
WITH l AS (
    SELECT file_name, landed_at, regexp_extract_all(value, {_TOKENS}) AS toks FROM text_lines
), d AS (
    SELECT file_name, count(DISTINCT w)::BIGINT AS distinct_words
    FROM (SELECT file_name, unnest(toks) AS w FROM l) GROUP BY file_name
)
SELECT l.file_name, count(*)::BIGINT AS lines,
       sum(CASE WHEN len(toks) = 0 THEN 1 ELSE 0 END)::BIGINT AS blank_lines,
       sum(len(toks))::BIGINT AS tokens,
       coalesce(any_value(d.distinct_words), 0)::BIGINT AS distinct_words,
       min(landed_at) AS landed_at
FROM l LEFT JOIN d USING (file_name)
GROUP BY l.file_name
"""

TOP_WORDS_SQL = rf"""
SELECT word, count, rank FROM (
    SELECT word, count, (rank() OVER (ORDER BY count DESC))::INTEGER AS rank
    FROM ({WORD_COUNT_SQL})
) WHERE rank <= 100
"""

# Order lines: one trailing CR removed, empty lines skipped, split at commas.
_ORDERS = r"""
WITH o0 AS (
    SELECT line_id, file_name,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l
    FROM order_files
), o AS (
    SELECT line_id, file_name, l, string_split(l, ',') AS f,
           nullif(string_split(l, ',')[1], '') AS customer_id,
           nullif(string_split(l, ',')[2], '') AS item_id,
           nullif(string_split(l, ',')[3], '') AS quantity,
           nullif(string_split(l, ',')[4], '') AS price_per_item
    FROM o0 WHERE l <> ''
), q AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN CAST(trim(quantity, ' ') AS DOUBLE) END AS qty,
        CASE WHEN regexp_full_match(trim(price_per_item, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
             THEN CAST(trim(price_per_item, ' ') AS DOUBLE) END AS price
    FROM o
)
"""

PARSE_ORDER_LINES_SQL = _ORDERS + """
SELECT line_id, customer_id, item_id, quantity, price_per_item FROM o
"""

ITEM_QUANTITY_SQL = _ORDERS + """
SELECT item_id, sum(qty) AS total_quantity FROM q GROUP BY item_id
"""

CUSTOMER_QUANTITY_SQL = _ORDERS + """
SELECT customer_id, count(*)::BIGINT AS lines, sum(qty) AS total_quantity FROM q GROUP BY customer_id
"""

ITEM_REVENUE_SQL = _ORDERS + """
SELECT item_id,
       count(qty * price)::BIGINT AS priced_lines,
       sum(qty * price) AS revenue
FROM q GROUP BY item_id
"""

TOP_ITEMS_SQL = _ORDERS + """
SELECT item_id, total_quantity, rank FROM (
    SELECT item_id, total_quantity, (rank() OVER (ORDER BY total_quantity DESC))::INTEGER AS rank
    FROM (SELECT item_id, sum(qty) AS total_quantity FROM q WHERE item_id IS NOT NULL GROUP BY item_id)
    WHERE total_quantity IS NOT NULL
) WHERE rank <= 10
"""

CUSTOMER_ITEMS_SQL = _ORDERS + """
SELECT customer_id, list_sort(list(DISTINCT item_id)) AS items, count(DISTINCT item_id)::BIGINT AS item_count
FROM q WHERE customer_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY customer_id
"""

ORDER_FILE_CHECKS_SQL = r"""
WITH o AS (
    SELECT file_name,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS l
    FROM order_files
)
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE l = '')::BIGINT AS blank,
       count(*) FILTER (WHERE l <> '' AND len(string_split(l, ',')) <> 4)::BIGINT AS wrong_fields,
       count(*) FILTER (WHERE l <> '' AND NOT coalesce(
           regexp_full_match(trim(string_split(l, ',')[3], ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), false)
       )::BIGINT AS bad_quantity
FROM o GROUP BY file_name
"""

PARSE_STATUSES_SQL = _MESSAGES + """
SELECT msg_id, id, event_time AS created_at, text, retweet_count, in_reply_to_screen_name,
       screen_name, hashtags, urls, mentions
FROM st
"""

FEED_MESSAGE_KINDS_SQL = _MESSAGES + """
SELECT kind, count(*)::BIGINT AS messages FROM (
    SELECT CASE WHEN NOT is_object THEN 'malformed'
                WHEN is_status THEN 'status'
                WHEN json_exists(j, '$.delete') THEN 'delete'
                WHEN json_exists(j, '$.limit') THEN 'limit'
                WHEN json_exists(j, '$.scrub_geo') THEN 'scrub_geo'
                WHEN json_exists(j, '$.warning') THEN 'warning'
                ELSE 'other' END AS kind
    FROM msgs
) GROUP BY kind
"""

INFLUENTIAL_USERS_SQL = _MESSAGES + """
SELECT screen_name, coalesce(sum(retweet_count), 0)::BIGINT AS retweets FROM st GROUP BY screen_name
"""

INFLUENTIAL_USERS_TOP_K_SQL = _MESSAGES + """
SELECT screen_name, retweets, rank FROM (
    SELECT screen_name, retweets, (rank() OVER (ORDER BY retweets DESC))::INTEGER AS rank
    FROM (SELECT screen_name, coalesce(sum(retweet_count), 0)::BIGINT AS retweets FROM st GROUP BY screen_name)
) WHERE rank <= 100
"""

INFLUENTIAL_USERS_BY_HOUR_SQL = _MESSAGES + """
SELECT hour, screen_name, count(*)::BIGINT AS statuses, coalesce(sum(retweet_count), 0)::BIGINT AS retweets
FROM st GROUP BY hour, screen_name
"""

INFLUENTIAL_USERS_DISTINCT_SQL = _MESSAGES + """
, counted AS (
    SELECT screen_name, retweet_count FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_id) AS rn FROM st WHERE id IS NOT NULL
    ) WHERE rn = 1
    UNION ALL
    SELECT screen_name, retweet_count FROM st WHERE id IS NULL
)
SELECT screen_name, count(*)::BIGINT AS statuses, coalesce(sum(retweet_count), 0)::BIGINT AS retweets
FROM counted GROUP BY screen_name
"""

RETWEETED_AUTHORS_SQL = _MESSAGES + """
SELECT original AS screen_name, count(*)::BIGINT AS retweets, count(DISTINCT screen_name)::BIGINT AS retweeters
FROM (
    SELECT screen_name,
           CASE WHEN json_type(j, '$.retweeted_status.user.screen_name') = 'VARCHAR'
                THEN json_extract_string(j, '$.retweeted_status.user.screen_name') END AS original
    FROM st
) WHERE original IS NOT NULL
GROUP BY original
"""

AUTHOR_ACTIVITY_SQL = _MESSAGES + """
SELECT screen_name, count(*)::BIGINT AS statuses, count(DISTINCT id)::BIGINT AS distinct_ids,
       min(event_time) AS first_created, max(event_time) AS last_created,
       count(in_reply_to_screen_name)::BIGINT AS replies
FROM st GROUP BY screen_name
"""

STATUSES_PER_HOUR_SQL = _MESSAGES + """
SELECT hour, count(*)::BIGINT AS statuses, count(DISTINCT id)::BIGINT AS distinct_ids FROM st GROUP BY hour
"""

LATE_ARRIVALS_SQL = _MESSAGES + """
SELECT hour, count(*)::BIGINT AS statuses,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000)::BIGINT AS late,
       floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000)::BIGINT AS max_delay_seconds
FROM st WHERE event_time IS NOT NULL GROUP BY hour
"""

DUPLICATE_DELIVERIES_SQL = _MESSAGES + """
SELECT id, count(*)::BIGINT AS deliveries, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id,
       count(DISTINCT value) = 1 AS identical
FROM st WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

DELETED_STATUSES_SQL = _MESSAGES + """
, notices AS (
    SELECT CASE WHEN json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) END AS id,
           received_at
    FROM msgs WHERE is_object
), n AS (
    SELECT id, min(received_at) AS deleted_at, count(*)::BIGINT AS notices
    FROM notices WHERE id IS NOT NULL GROUP BY id
)
SELECT n.id, arg_min(st.screen_name, st.msg_id) AS screen_name, any_value(n.deleted_at) AS deleted_at,
       any_value(n.notices) AS notices
FROM n JOIN st ON st.id = n.id
GROUP BY n.id
"""

FEED_SAMPLE_SQL = _MESSAGES + """
SELECT msg_id, value FROM st
WHERE id IS NOT NULL
  AND ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT < 0.1 * 4294967296
"""

FEED_KEYWORD_FILTER_SQL = _MESSAGES + r"""
SELECT msg_id, value FROM st
WHERE len(list_intersect(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{Nd}_]+'), ['ka', 'lo'])) > 0
"""

KEYWORD_HOUR_COUNTS_SQL = _MESSAGES + r"""
SELECT hour, keyword, count(*)::BIGINT AS statuses FROM (
    SELECT hour, unnest(list_distinct(list_intersect(
        regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{Nd}_]+'), ['ka', 'lo', 'sol']))) AS keyword
    FROM st
) GROUP BY hour, keyword
"""

STATUS_WORD_COUNT_SQL = _MESSAGES + rf"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(text, {_TOKENS})) AS word FROM st WHERE text IS NOT NULL)
GROUP BY word
"""

_KEPT_URLS = r"list_filter(urls, lambda u: u IS NOT NULL AND regexp_matches(u, '[^\x00-\x20]'))"

STATUS_URLS_SQL = _MESSAGES + f"""
SELECT id, screen_name, (generate_subscripts(k, 1) - 1)::INTEGER AS pos, unnest(k) AS url
FROM (SELECT id, screen_name, {_KEPT_URLS} AS k FROM st)
"""

TEXT_WITH_URLS_SQL = _MESSAGES + f"""
SELECT id, coalesce(text, 'null') || '    ' || array_to_string(list_transform(k, lambda u: u || ' '), '')
       AS text_with_urls
FROM (SELECT id, text, {_KEPT_URLS} AS k FROM st) WHERE len(k) > 0
"""

STATUS_HASHTAGS_SQL = _MESSAGES + """
SELECT id, screen_name, (generate_subscripts(hashtags, 1) - 1)::INTEGER AS pos,
       '#' || unnest(hashtags) AS hashtag
FROM st
"""

STATUS_MENTIONS_SQL = _MESSAGES + """
SELECT id, screen_name, (generate_subscripts(mentions, 1) - 1)::INTEGER AS pos, unnest(mentions) AS mention
FROM st
"""

STATUS_DIGEST_SQL = _MESSAGES + """
SELECT id, screen_name, mentions, in_reply_to_screen_name AS reply_to, text,
       screen_name || ' >>>>> '
       || array_to_string(list_transform(mentions, lambda m: coalesce(m, 'null') || ' '), '')
       || ' ' || coalesce(in_reply_to_screen_name, 'null') || ' --------------- ' || coalesce(text, 'null')
       AS line
FROM st
"""

HASHTAG_COUNTS_SQL = _MESSAGES + """
SELECT hashtag, count(*)::BIGINT AS uses, count(DISTINCT screen_name)::BIGINT AS authors
FROM (SELECT screen_name, unnest(hashtags) AS hashtag FROM st) WHERE hashtag IS NOT NULL
GROUP BY hashtag
"""

HASHTAG_REACH_SQL = _MESSAGES + """
SELECT hashtag, count(*)::BIGINT AS statuses, coalesce(sum(retweet_count), 0)::BIGINT AS retweets,
       count(DISTINCT screen_name)::BIGINT AS authors
FROM (SELECT screen_name, retweet_count, unnest(list_distinct(hashtags)) AS hashtag FROM st)
WHERE hashtag IS NOT NULL
GROUP BY hashtag
"""

TOP_HASHTAGS_PER_HOUR_SQL = _MESSAGES + """
SELECT hour, hashtag, uses, rank FROM (
    SELECT hour, hashtag, uses, (rank() OVER (PARTITION BY hour ORDER BY uses DESC))::INTEGER AS rank
    FROM (
        SELECT hour, hashtag, count(*)::BIGINT AS uses
        FROM (SELECT hour, unnest(hashtags) AS hashtag FROM st WHERE hour IS NOT NULL)
        WHERE hashtag IS NOT NULL GROUP BY hour, hashtag
    )
) WHERE rank <= 10
"""

HASHTAG_PAIRS_SQL = _MESSAGES + """
, tags AS (
    SELECT msg_id, unnest(list_distinct(list_filter(hashtags, lambda h: h IS NOT NULL))) AS tag FROM st
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS statuses
FROM tags a JOIN tags b ON a.msg_id = b.msg_id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

MENTION_COUNTS_SQL = _MESSAGES + """
SELECT mention AS screen_name, count(*)::BIGINT AS mentions, count(DISTINCT screen_name)::BIGINT AS authors
FROM (SELECT screen_name, unnest(mentions) AS mention FROM st) WHERE mention IS NOT NULL
GROUP BY mention
"""

URL_COUNTS_SQL = _MESSAGES + f"""
SELECT url, count(*)::BIGINT AS shares, count(DISTINCT screen_name)::BIGINT AS authors
FROM (SELECT screen_name, unnest({_KEPT_URLS}) AS url FROM st)
GROUP BY url
"""

URL_DOMAINS_SQL = _MESSAGES + f"""
SELECT host, count(*)::BIGINT AS shares FROM (
    SELECT lower(regexp_extract(trim(url, ' '), '^.*?://([^/?#:]*)', 1)) AS host, trim(url, ' ') AS t
    FROM (SELECT unnest({_KEPT_URLS}) AS url FROM st)
) WHERE contains(t, '://') AND host <> ''
GROUP BY host
"""

URL_USERS_SQL = _MESSAGES + f"""
SELECT url, screen_name, count(*)::BIGINT AS statuses
FROM (SELECT screen_name, unnest(list_distinct({_KEPT_URLS})) AS url FROM st)
GROUP BY url, screen_name
"""

MENTION_EDGES_SQL = _MESSAGES + """
SELECT screen_name AS author, mention AS mentioned, count(*)::BIGINT AS mentions
FROM (SELECT screen_name, unnest(mentions) AS mention FROM st) WHERE mention IS NOT NULL
GROUP BY screen_name, mention
"""

REPLY_EDGES_SQL = _MESSAGES + """
SELECT screen_name AS author, in_reply_to_screen_name AS reply_to, count(*)::BIGINT AS replies
FROM st WHERE in_reply_to_screen_name IS NOT NULL
GROUP BY screen_name, in_reply_to_screen_name
"""

MUTUAL_MENTIONS_SQL = _MESSAGES + """
, e AS (
    SELECT screen_name AS a, mention AS b, count(*)::BIGINT AS n
    FROM (SELECT screen_name, unnest(mentions) AS mention FROM st) WHERE mention IS NOT NULL
    GROUP BY screen_name, mention
)
SELECT x.a AS user_a, x.b AS user_b, x.n AS a_to_b, y.n AS b_to_a
FROM e x JOIN e y ON x.a = y.b AND x.b = y.a
WHERE x.a < x.b
"""

MENTION_REACH_TWO_HOPS_SQL = _MESSAGES + """
, e AS (
    SELECT DISTINCT screen_name AS a, mention AS b
    FROM (SELECT screen_name, unnest(mentions) AS mention FROM st)
    WHERE mention IS NOT NULL AND mention <> screen_name
), reach AS (
    SELECT a, b AS c FROM e
    UNION
    SELECT e1.a, e2.b FROM e e1 JOIN e e2 ON e1.b = e2.a WHERE e2.b <> e1.a
), authors AS (SELECT DISTINCT screen_name FROM st)
SELECT au.screen_name,
       (SELECT count(*) FROM e WHERE e.a = au.screen_name)::BIGINT AS direct,
       (SELECT count(*) FROM reach r WHERE r.a = au.screen_name)::BIGINT AS two_hop
FROM authors au
"""

APPROX_DISTINCT_WORDS_SQL = rf"""
SELECT count(*)::BIGINT AS tokens, count(DISTINCT word)::BIGINT AS distinct_words
FROM (SELECT unnest(regexp_extract_all(value, {_TOKENS})) AS word FROM text_lines)
"""

FILE_KEYWORDS_SQL = rf"""
WITH per_file AS (
    SELECT file_name, word, count(*)::BIGINT AS count
    FROM (SELECT file_name, unnest(regexp_extract_all(value, {_TOKENS})) AS word FROM text_lines)
    GROUP BY file_name, word
), scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS files,
           count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / files) AS score
    FROM per_file
), ranked AS (
    SELECT *, (1 + count(*) OVER (PARTITION BY file_name ORDER BY ln(score) DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 PRECEDING))::INTEGER AS rank
    FROM scored WHERE score > 0
)
SELECT file_name, word, count, files, score, rank FROM ranked WHERE rank <= 10
"""

REPLY_THREADS_SQL = _MESSAGES.replace("WITH raw", "WITH RECURSIVE raw", 1) + """
, rows AS (
    SELECT id, screen_name, event_time,
           CASE WHEN json_type(j, '$.in_reply_to_status_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT) END AS parent
    FROM st WHERE id IS NOT NULL
), links AS MATERIALIZED (
    SELECT id AS a, parent AS b FROM rows WHERE parent IS NOT NULL
    UNION SELECT parent, id FROM rows WHERE parent IS NOT NULL
), reach AS (
    SELECT a AS id, b AS other FROM links
    UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other
), named AS (
    SELECT id, least(id, min(other)) AS thread FROM reach GROUP BY id
)
SELECT coalesce(thread, rows.id) AS thread, count(DISTINCT rows.id)::BIGINT AS statuses,
       count(DISTINCT screen_name)::BIGINT AS authors, min(event_time) AS first_created, max(event_time) AS last_created
FROM rows LEFT JOIN named ON rows.id = named.id
GROUP BY ALL HAVING count(DISTINCT rows.id) >= 2
"""

_CONTACTS = _MESSAGES + """
, c AS MATERIALIZED (
    SELECT DISTINCT unnest([screen_name, mention]) AS u, unnest([mention, screen_name]) AS v
    FROM (SELECT screen_name, unnest(mentions) AS mention FROM st) WHERE mention <> screen_name
)
"""

MENTION_TRIANGLES_SQL = _CONTACTS + """
, d AS (SELECT u, count(*)::BIGINT AS contacts FROM c GROUP BY u
), t AS (
    SELECT x.u, count(*)::BIGINT AS n
    FROM c x JOIN c y ON x.u = y.u AND x.v < y.v JOIN c z ON z.u = x.v AND z.v = y.v
    GROUP BY x.u
)
SELECT d.u AS screen_name, contacts, coalesce(n, 0)::BIGINT AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(n, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM d LEFT JOIN t ON d.u = t.u
"""

REPLY_DEPTH_SQL = _MESSAGES.replace("WITH raw", "WITH RECURSIVE raw", 1) + """
, parents AS MATERIALIZED (
    SELECT id, CASE WHEN json_type(j, '$.in_reply_to_status_id') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT) END AS parent
    FROM st WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_id DESC) = 1
), replies AS MATERIALIZED (SELECT id, parent FROM parents WHERE parent <> id
), below AS (
    SELECT parent AS root, id, parent, 1 AS steps FROM replies WHERE parent NOT IN (SELECT id FROM replies)
    UNION ALL
    SELECT b.root, r.id, r.parent, b.steps + 1 FROM below b JOIN replies r ON r.parent = b.id
), widths AS (SELECT root, parent, count(*) AS n, max(steps) AS steps FROM below GROUP BY root, parent)
SELECT root, sum(n)::BIGINT AS replies, max(steps)::INTEGER AS depth, max(n)::BIGINT AS widest FROM widths GROUP BY root
"""

ORACLES: dict[str, str] = {
    "word_count_files": WORD_COUNT_SQL,
    "merge_partial_counts": MERGE_PARTIAL_COUNTS_SQL,
    "word_file_frequency": WORD_FILE_FREQUENCY_SQL,
    "words_per_file": WORDS_PER_FILE_SQL,
    "top_words": TOP_WORDS_SQL,
    "parse_order_lines": PARSE_ORDER_LINES_SQL,
    "item_quantity": ITEM_QUANTITY_SQL,
    "customer_quantity": CUSTOMER_QUANTITY_SQL,
    "item_revenue": ITEM_REVENUE_SQL,
    "top_items": TOP_ITEMS_SQL,
    "customer_items": CUSTOMER_ITEMS_SQL,
    "order_file_checks": ORDER_FILE_CHECKS_SQL,
    "parse_statuses": PARSE_STATUSES_SQL,
    "feed_message_kinds": FEED_MESSAGE_KINDS_SQL,
    "influential_users_top_k": INFLUENTIAL_USERS_TOP_K_SQL,
    "influential_users_by_hour": INFLUENTIAL_USERS_BY_HOUR_SQL,
    "influential_users_distinct": INFLUENTIAL_USERS_DISTINCT_SQL,
    "retweeted_authors": RETWEETED_AUTHORS_SQL,
    "author_activity": AUTHOR_ACTIVITY_SQL,
    "statuses_per_hour": STATUSES_PER_HOUR_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "deleted_statuses": DELETED_STATUSES_SQL,
    "feed_sample": FEED_SAMPLE_SQL,
    "feed_keyword_filter": FEED_KEYWORD_FILTER_SQL,
    "keyword_hour_counts": KEYWORD_HOUR_COUNTS_SQL,
    "status_word_count": STATUS_WORD_COUNT_SQL,
    "status_urls": STATUS_URLS_SQL,
    "text_with_urls": TEXT_WITH_URLS_SQL,
    "status_hashtags": STATUS_HASHTAGS_SQL,
    "status_mentions": STATUS_MENTIONS_SQL,
    "status_digest": STATUS_DIGEST_SQL,
    "hashtag_counts": HASHTAG_COUNTS_SQL,
    "hashtag_reach": HASHTAG_REACH_SQL,
    "top_hashtags_per_hour": TOP_HASHTAGS_PER_HOUR_SQL,
    "hashtag_pairs": HASHTAG_PAIRS_SQL,
    "mention_counts": MENTION_COUNTS_SQL,
    "url_counts": URL_COUNTS_SQL,
    "url_domains": URL_DOMAINS_SQL,
    "url_users": URL_USERS_SQL,
    "mention_edges": MENTION_EDGES_SQL,
    "reply_edges": REPLY_EDGES_SQL,
    "mutual_mentions": MUTUAL_MENTIONS_SQL,
    "mention_reach_two_hops": MENTION_REACH_TWO_HOPS_SQL,
    "file_keywords": FILE_KEYWORDS_SQL,
    "reply_threads": REPLY_THREADS_SQL,
    "mention_triangles": MENTION_TRIANGLES_SQL,
    "reply_depth": REPLY_DEPTH_SQL,
}
