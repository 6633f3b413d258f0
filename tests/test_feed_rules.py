"""Feed rules on messages made up for the test, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from feedmill.functions.numbers import digits_or_null
from feedmill.operators import feed_stats
from feedmill.plans import jobs
from feedmill.sources.feed import message_kind, parse_feed, statuses


def _feed(spark, *values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")


def test_one_object_per_message(spark):
    status = '{"id":1,"text":"a } b","user":{"screen_name":"x"}}'
    lists = '{"user":{"screen_name":"x"},"entities":{"hashtags":[{"text":"a"} , {"text":"b"}],"urls":[{}]},"x":[[{}],{}]}'
    messages = [status, f' {status} \n', lists, f'{status} {{"x":1}}', f"{status}{status}", f"{status} more }}"]
    messages += [f"{status},{status}", f"{lists} , {status}", f"{status}],[{status}", f"{status}],{lists}", f"{status},7,{status}"]
    assert [r.msg_id for r in statuses(_feed(spark, *messages)).collect()] == [0, 1, 2]


def test_names_of_any_type_make_a_status(spark):
    names = ["42", "true", '{"a":1}', "[]", '""', '"42"', "null"]
    parsed = parse_feed(_feed(spark, *[f'{{"id":{i},"user":{{"screen_name":{n}}}}}' for i, n in enumerate(names)]))
    got = parsed.orderBy("msg_id").select(message_kind().alias("kind"), "screen_name").collect()
    assert [r.kind for r in got] == ["status"] * 6 + ["other"]
    assert [r.screen_name for r in got] == [None, None, None, None, "", "42", None]


def test_notices_are_told_by_their_key(spark):
    messages = ['{"delete":null}', '{"delete":7}', '{"warning":null}', '{"limit":{"track":1}}', '{"a":"\\"delete\\""}']
    kinds = parse_feed(_feed(spark, *messages)).orderBy("msg_id").select(message_kind()).collect()
    assert [r[0] for r in kinds] == ["delete", "delete", "warning", "limit", "other"]


def test_list_elements_of_another_type_are_null(spark):
    entities = (
        '{"hashtags":[{"text":7},{"text":"7"},{"text":"b"},{"text":null}],'
        '"user_mentions":[{"screen_name":true},{"screen_name":"true"}],"urls":[{"expanded_url":[1]},{}]}'
    )
    row = statuses(_feed(spark, f'{{"user":{{"screen_name":"x"}},"entities":{entities}}}')).first()
    assert (row.hashtags, row.mentions, row.urls) == ([None, "7", "b", None], [None, "true"], [None, None])


def test_digits_end_at_the_end(spark):
    texts = spark.createDataFrame([("42",), ("42\n",)], "t string")
    assert [r[0] for r in texts.select(digits_or_null("t")).collect()] == [42, None]


def test_trending_hashtags_and_languages(spark):
    day = lambda d: dt.datetime(2024, 3, d, 12)
    rows = [(day(1), ["a", "a", "b", None]), (day(2), ["a", "b", "b"]), (day(10), ["a"]), (None, ["c"])]
    tagged = spark.createDataFrame(rows, "event_time timestamp, hashtags array<string>")
    got = {(r.day.day, r.hashtag): (r.uses, r.week_uses, r.growth, r["rank"]) for r in feed_stats.trending_hashtags(tagged, 1).collect()}
    assert got == {(1, "a"): (2, 0, 14, 1), (2, "b"): (2, 1, 13, 1), (10, "a"): (1, 0, 7, 1)}
    spoken = spark.createDataFrame([(day(1), "en", "x"), (day(1), "en", "x"), (None, None, "y")], "hour timestamp, lang string, screen_name string")
    assert sorted((r.lang or "", r.statuses, r.authors) for r in feed_stats.status_languages_per_hour(spoken).collect()) == [
        ("", 1, 1), ("en", 2, 1)
    ]


def test_an_extra_closing_brace_is_not_a_status(spark):
    status = '{"id":1,"text":"a } b","user":{"screen_name":"a"}}'
    rows = spark.createDataFrame([(status,), (status + "}",), (status + " }",)], "value string")
    assert [r.value for r in statuses(rows, columns=["id"]).collect()] == [status]


def test_merged_feeds_keep_the_newest_version_and_set_unusable_messages_apart(spark, tmp_path):
    at = [dt.datetime(2024, 1, day) for day in (1, 2, 3)]
    status = '{"id":%s,"text":"%s","user":{"screen_name":"a"}}'
    schema = "msg_id bigint, received_at timestamp, value string"
    followed = spark.createDataFrame([(1, at[1], status % (7, "tie")), (2, at[0], "junk"), (3, at[0], None)], schema)
    whole = spark.createDataFrame(
        [(1, at[0], status % (7, "old")), (2, at[1], status % (7, "same time")), (3, at[2], status % ('"8"', "text id")),
         (4, at[2], '{"limit":{"track":1}}')],
        schema,
    )
    merged = jobs.merge_status_feeds(spark, [("followed", followed), ("whole", whole)], f"{tmp_path}/out").collect()
    assert [(r.id, r.text, r.deliveries, r.feeds) for r in merged] == [(7, "tie", 3, 2)]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected").collect()
    assert sorted((r.feed, r.msg_id) for r in rejected) == [("followed", 2), ("followed", 3), ("whole", 3)]
