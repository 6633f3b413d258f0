"""Feed parsing and per-status reports on a small made-up feed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedmill.operators import entities, feed_stats
from feedmill.sources.feed import drop_malformed, parse_feed, statuses, tweet_scan

# Made-up feed messages: five statuses, two notices, a cut-off line, a blank
# line and plain text.
MESSAGES = [
    '{"id":1,"created_at":"Mon Jan 01 05:59:59 +0000 2024","text":"Hello #London","retweet_count":3,'
    '"in_reply_to_screen_name":"bo","user":{"screen_name":"al"},"entities":{"urls":[{"expanded_url":" "},'
    '{"expanded_url":"https://example.com/a"},{"expanded_url":null}],"hashtags":[{"text":"London"}],'
    '"user_mentions":[{"screen_name":"bo"},{"screen_name":"cy"}]}}',
    '{"id":2,"created_at":"Mon Jan 01 06:00:00 +0000 2024","text":"Londonderry","retweet_count":2147483647,'
    '"user":{"screen_name":"al"},"entities":{"urls":[],"hashtags":[],"user_mentions":[]}}',
    '{"id":3,"created_at":"Mon Jan 01 23:30:00 -0100 2024","text":"caf\\u00e9 in paris","retweet_count":0,'
    '"user":{"screen_name":"Al"},"lang":"fr"}',
    '{"id":4,"created_at":"Mon Jan 01 05:10:00 +0000 2024","text":"late","retweet_count":"100+",'
    '"user":{"screen_name":"bo"}}',
    '{"id":5,"created_at":"unknown","text":"no time","retweet_count":"7","user":{"screen_name":"cy"}}',
    '{"delete":{"status":{"id":1}}}',
    '{"limit":{"track":12}}',
    '{"id":6,"user":{"screen_name":"al"},"retweet_count":9,"text":"cut',
    "",
    "not json",
]


def feed_df(spark):
    base = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(i + 1, base + dt.timedelta(minutes=i), v) for i, v in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "msg_id long, received_at timestamp, value string")


def test_status_rows(spark):
    st = statuses(feed_df(spark))
    assert sorted(r.id for r in st.collect()) == [1, 2, 3, 4, 5]
    assert parse_feed(feed_df(spark)).where(F.col("is_object")).count() == 7


def test_retweet_totals_do_not_wrap(spark):
    got = {r.screen_name: r.retweets for r in feed_stats.influential_users(statuses(feed_df(spark))).collect()}
    assert got == {"al": 2147483650, "Al": 0, "bo": 0, "cy": 7}


def test_event_hours_use_the_offset(spark):
    rows = {r.id: r for r in statuses(feed_df(spark)).collect()}
    assert rows[1].hour == dt.datetime(2024, 1, 1, 5)
    assert rows[2].hour == dt.datetime(2024, 1, 1, 6)
    assert rows[3].event_time == dt.datetime(2024, 1, 2, 0, 30)
    assert rows[5].event_time is None


def test_entities(spark):
    st = statuses(feed_df(spark))
    assert [tuple(r) for r in entities.status_urls(st).select("id", "pos", "url").collect()] == [
        (1, 0, "https://example.com/a")
    ]
    assert [tuple(r) for r in entities.text_with_urls(st).collect()] == [
        (1, "Hello #London    https://example.com/a ")
    ]
    assert [tuple(r) for r in entities.status_hashtags(st).select("id", "pos", "hashtag").collect()] == [
        (1, 0, "#London")
    ]
    assert sorted(tuple(r) for r in entities.status_mentions(st).select("id", "pos", "mention").collect()) == [
        (1, 0, "bo"),
        (1, 1, "cy"),
    ]


def test_digest_lines(spark):
    lines = {r.id: r.line for r in entities.status_digest(statuses(feed_df(spark))).collect()}
    assert lines[1] == "al >>>>> bo cy  bo --------------- Hello #London"
    assert lines[2] == "al >>>>>  null --------------- Londonderry"
    assert lines[3] == "Al >>>>>  null --------------- café in paris"


def test_keyword_filter_matches_whole_words_ignoring_case(spark):
    kept = feed_stats.feed_keyword_filter(statuses(feed_df(spark)), "london, Paris")
    assert sorted(r.msg_id for r in kept.collect()) == [1, 3]
    everything = feed_stats.feed_keyword_filter(statuses(feed_df(spark)), " , ")
    assert everything.count() == 5


def test_message_kinds(spark):
    got = {r.kind: r.messages for r in feed_stats.feed_message_kinds(parse_feed(feed_df(spark))).collect()}
    assert got == {"status": 5, "delete": 1, "limit": 1, "malformed": 3}


def test_deleted_statuses(spark):
    got = [tuple(r) for r in feed_stats.deleted_statuses(parse_feed(feed_df(spark))).select("id", "screen_name", "notices").collect()]
    assert got == [(1, "al", 1)]


def test_sample_is_repeatable_and_by_id(spark):
    st = statuses(feed_df(spark))
    a = {r.msg_id for r in feed_stats.feed_sample(st, 0.5, 7).collect()}
    b = {r.msg_id for r in feed_stats.feed_sample(st, 0.5, 7).collect()}
    assert a == b
    assert feed_stats.feed_sample(st, 1.0, 7).count() == 5
    assert feed_stats.feed_sample(st, 0.0, 7).count() == 0


def test_trailing_content_and_bare_values_are_not_statuses(spark):
    # Made-up messages that a lenient parser would accept.
    odd = [
        '{"id":7,"user":{"screen_name":"x"}} trailing',
        "null",
        '[{"id":8,"user":{"screen_name":"y"}}]',
        "{'id':9,'user':{'screen_name':'z'}}",
        '{"id":"10","user":{"screen_name":"w"}}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(odd)], "msg_id long, value string")
    got = [(r.msg_id, r.id) for r in statuses(df).collect()]
    assert got == [(4, None)]


def test_narrow_parse_gives_the_same_rows(spark):
    full = statuses(feed_df(spark)).select("msg_id", "screen_name", "retweet_count").collect()
    narrow = statuses(feed_df(spark), columns=["screen_name", "retweet_count"]).select(
        "msg_id", "screen_name", "retweet_count"
    ).collect()
    assert sorted(full) == sorted(narrow)


def test_drop_malformed_and_tweet_scan(spark, scratch):
    kept = drop_malformed(feed_df(spark))
    assert kept.count() == 7
    path = os.path.join(scratch, "feed.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(MESSAGES) + "\n")
    assert sorted(r.id for r in tweet_scan(spark, path, ["id"]).collect()) == [1, 2, 3, 4, 5]


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = {r.id: r.hour for r in statuses(feed_df(spark), columns=["id", "hour"]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = {
        1: dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc),
        3: dt.datetime(2024, 1, 2, 0, tzinfo=dt.timezone.utc),
    }
    for key, hour in expected.items():
        assert rows[key].replace(tzinfo=dt.timezone.utc) == hour


def test_url_host_rules(spark):
    urls = [
        "HTTP://A.Example:8080/x",
        "https://b.test?q=1",
        "ftp://c.example#frag",
        "https://",
        "no-scheme.example/path",
        "x://d.test/a://e.test",
        "https://f.example",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.h for r in df.select(feed_stats.url_host(F.col("url")).alias("h")).collect()]
    assert got == ["a.example", "b.test", "c.example", None, None, "d.test", "f.example"]
