"""Streaming jobs driven to completion with available-now triggers."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os


from feedmill.plans import jobs
from feedmill.streaming import jobs as sjobs
from feedmill.streaming.sources import FEED_SCHEMA
from test_feed import MESSAGES

UTC = dt.timezone.utc


def land(spark, rows, landing):
    spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(landing)


def feed_rows(messages, start_id=1, start=dt.datetime(2024, 1, 2, tzinfo=UTC)):
    return [(start_id + i, start + dt.timedelta(minutes=i), v) for i, v in enumerate(messages)]


def test_archive_survives_restart_and_files_late_status_in_its_hour(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "archive", "ck"))
    rows = feed_rows(MESSAGES)
    land(spark, rows[:3], landing)
    sjobs.status_hourly_archive(spark, landing, out, ck, available_now=True).awaitTermination()
    land(spark, rows[3:], landing)
    sjobs.status_hourly_archive(spark, landing, out, ck, available_now=True).awaitTermination()
    # A third run with nothing new must not duplicate anything.
    sjobs.status_hourly_archive(spark, landing, out, ck, available_now=True).awaitTermination()
    archived = sjobs.final_archive(spark, out).collect()
    assert sorted(r.value for r in archived) == sorted(MESSAGES[:5])
    hours = {json.loads(r.value)["id"]: (r.year, r.month, r.day, r.hour) for r in archived}
    assert hours == {
        1: (2024, 1, 1, 5),
        2: (2024, 1, 1, 6),
        3: (2024, 1, 2, 0),
        4: (2024, 1, 1, 5),
        5: (None, None, None, None),
    }


def test_archive_rolls_files_after_max_records(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "archive", "ck"))
    status = '{"id":%d,"created_at":"Mon Jan 01 05:00:00 +0000 2024","user":{"screen_name":"a"}}'
    spark.createDataFrame(feed_rows([status % i for i in range(25)]), FEED_SCHEMA).coalesce(1).write.parquet(landing)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        sjobs.status_hourly_archive(
            spark, landing, out, ck, available_now=True, max_records_per_file=10
        ).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    sizes = sorted(
        sum(1 for _ in open(f)) for f in glob.glob(f"{out}/year=2024/month=01/day=01/hour=05/load=*/part-*")
    )
    assert sizes == [5, 10, 10]


def test_stream_and_backfill_share_an_archive(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "archive", "ck"))
    rows = feed_rows(MESSAGES)
    land(spark, rows[:3], landing)
    sjobs.status_hourly_archive(spark, landing, out, ck, available_now=True).awaitTermination()
    so_far = spark.createDataFrame(rows[:3], FEED_SCHEMA)
    hours = {"start": dt.datetime(2024, 1, 1, 5), "end": dt.datetime(2024, 1, 1, 6)}
    for _ in range(2):
        rebuilt = jobs.archive_backfill(spark, so_far, out, **hours)
        assert sorted(r.value for r in rebuilt.collect()) == sorted(MESSAGES[:3])
    assert len(glob.glob(f"{out}/year=2024/month=01/day=01/hour=05/*")) == 1
    land(spark, rows[3:], landing)
    sjobs.status_hourly_archive(spark, landing, out, ck, available_now=True).awaitTermination()
    assert sorted(r.value for r in sjobs.final_archive(spark, out).collect()) == sorted(MESSAGES[:5])
    report = jobs.archive_influential_users(spark, out, os.path.join(scratch, "report"))
    assert sum(r.statuses for r in report.collect()) == 5


def test_archive_survives_a_crash_before_the_commit(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "archive", "ck"))
    land(spark, feed_rows(MESSAGES), landing)
    for _ in range(2):
        sjobs.status_hourly_archive(spark, landing, out, ck, available_now=True).awaitTermination()
        _forget_last_commit(ck)
    assert sorted(r.value for r in sjobs.final_archive(spark, out).collect()) == sorted(MESSAGES[:5])


def test_archive_without_statuses_is_empty(spark, scratch):
    assert sjobs.final_archive(spark, os.path.join(scratch, "none")).count() == 0


def test_dedup_passes_first_delivery_once_across_restarts(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    a = '{"id":1,"user":{"screen_name":"a"}}'
    b = '{"id":2,"user":{"screen_name":"b"}}'
    no_id = '{"user":{"screen_name":"c"}}'
    land(spark, feed_rows([a, b, a, no_id]), landing)
    sjobs.dedup_statuses(spark, landing, out, ck, available_now=True).awaitTermination()
    land(spark, feed_rows([b, no_id], start_id=5, start=dt.datetime(2024, 1, 2, 0, 4, tzinfo=UTC)), landing)
    sjobs.dedup_statuses(spark, landing, out, ck, available_now=True).awaitTermination()
    got = sorted((r.msg_id, r.id) for r in sjobs.final_first_deliveries(spark, out).collect())
    assert got == [(1, 1), (2, 2), (4, None), (6, None)]


def test_hourly_counts_emit_closed_hours_and_keep_open_ones(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    status = '{"id":%d,"created_at":"%s","user":{"screen_name":"a"}}'
    early = [status % (i, "Mon Jan 01 05:00:00 +0000 2024") for i in range(3)]
    later = [status % (10 + i, "Mon Jan 08 05:00:00 +0000 2024") for i in range(2)]
    land(spark, feed_rows(early), landing)
    sjobs.statuses_per_hour(spark, landing, out, ck, available_now=True).awaitTermination()
    land(spark, feed_rows(later, start_id=10), landing)
    sjobs.statuses_per_hour(spark, landing, out, ck, available_now=True).awaitTermination()
    emitted = {(r.hour, r.statuses) for r in spark.read.parquet(out).collect()}
    assert emitted == {(dt.datetime(2024, 1, 1, 5), 3)}
    final = {(r.hour, r.statuses) for r in sjobs.final_hourly(spark, out, ck).collect()}
    assert final == {(dt.datetime(2024, 1, 1, 5), 3), (dt.datetime(2024, 1, 8, 5), 2)}


def test_running_word_count_and_upsert_match_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame([("a b a",)], "value string").write.text(landing)
    table_root, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    sjobs.word_count(spark, landing, table_root, ck, available_now=True).awaitTermination()
    spark.createDataFrame([("b c",)], "value string").write.mode("append").text(landing)
    sjobs.word_count(spark, landing, table_root, ck, available_now=True).awaitTermination()
    got = {r.word: r["count"] for r in sjobs.final_totals(spark, table_root, "word string, count bigint").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}

    keyed_root, ck2 = os.path.join(scratch, "keyed"), os.path.join(scratch, "ck2")
    seed = spark.createDataFrame(
        [("a", "cf", "count", "9", None), ("z", "cf", "count", "4", None)],
        "row_key string, family string, qualifier string, value string, written_at timestamp",
    )
    jobs.import_cells(spark, seed, keyed_root, buckets=8)
    sjobs.word_count_upsert(spark, landing, keyed_root, ck2, available_now=True).awaitTermination()
    cells = {r.row_key: r.value for r in jobs.read_cells(spark, keyed_root).collect()}
    assert cells == {"a": "2", "b": "2", "c": "1", "z": "4"}


def test_late_status_is_counted_in_its_own_hour(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    status = '{"id":%d,"created_at":"%s","user":{"screen_name":"a"},"entities":{"hashtags":[{"text":"t"}]}}'
    first = [status % (1, "Mon Jan 01 05:00:00 +0000 2024"), status % (2, "Tue Jan 02 07:00:00 +0000 2024")]
    land(spark, feed_rows(first), landing)
    sjobs.hashtag_hour_counts(spark, landing, out, ck, available_now=True).awaitTermination()
    # Arrives two days after its creation hour, inside the four-day allowance.
    late = [status % (3, "Mon Jan 01 05:30:00 +0000 2024")]
    land(spark, feed_rows(late, start_id=3, start=dt.datetime(2024, 1, 3, tzinfo=UTC)), landing)
    sjobs.hashtag_hour_counts(spark, landing, out, ck, available_now=True).awaitTermination()
    final = {(r.hour, r.hashtag): r.uses for r in sjobs.final_hourly(spark, out, ck).collect()}
    assert final == {(dt.datetime(2024, 1, 1, 5), "t"): 2, (dt.datetime(2024, 1, 2, 7), "t"): 1}


def test_a_status_just_within_the_allowance_still_counts(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    status = '{"id":%d,"created_at":"%s","user":{"screen_name":"a"},"entities":{"hashtags":[{"text":"t"}]}}'
    # 3 days, 23 hours and 41 minutes before the newest status
    for i, created in enumerate(["Fri Jan 05 05:31:00 +0000 2024", "Fri Jan 05 05:32:00 +0000 2024", "Mon Jan 01 05:50:00 +0000 2024"]):
        land(spark, feed_rows([status % (i, created)], start_id=i), landing)
        sjobs.statuses_per_hour(spark, landing, out, ck, available_now=True).awaitTermination()
        sjobs.hashtag_hour_counts(spark, landing, f"{out}2", f"{ck}2", available_now=True).awaitTermination()
    final = {r.hour: r.statuses for r in sjobs.final_hourly(spark, out, ck).collect()}
    assert final == {dt.datetime(2024, 1, 1, 5): 1, dt.datetime(2024, 1, 5, 5): 2}
    tagged = {r.hour: r.uses for r in sjobs.final_hourly(spark, f"{out}2", f"{ck}2").collect()}
    assert tagged == final


def test_feed_without_statuses_gives_empty_results(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    land(spark, feed_rows(['{"limit":{"track":1}}', "junk"]), landing)
    sjobs.dedup_statuses(spark, landing, f"{out}1", f"{ck}1", available_now=True).awaitTermination()
    assert sjobs.final_first_deliveries(spark, f"{out}1").collect() == []
    sjobs.influential_users(spark, landing, f"{out}2", f"{ck}2", available_now=True).awaitTermination()
    assert sjobs.final_totals(spark, f"{out}2", "screen_name string, retweets bigint").collect() == []
    sjobs.statuses_per_hour(spark, landing, f"{out}3", f"{ck}3", available_now=True).awaitTermination()
    assert sjobs.final_hourly(spark, f"{out}3", f"{ck}3").collect() == []


def test_backlog_is_split_into_bounded_micro_batches(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "archive", "ck"))
    rows = feed_rows(MESSAGES)
    for part in (rows[:4], rows[4:7], rows[7:]):
        land(spark, part, landing)
    query = sjobs.status_hourly_archive(spark, landing, out, ck, available_now=True, max_files_per_trigger=1)
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) >= 3
    assert sorted(r.value for r in sjobs.final_archive(spark, out).collect()) == sorted(MESSAGES[:5])


def test_keyword_and_sample_archives(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, feed_rows(MESSAGES), landing)
    kw_out, kw_ck = os.path.join(scratch, "kw"), os.path.join(scratch, "kw_ck")
    sjobs.keyword_archive(spark, landing, kw_out, kw_ck, "london, Paris", available_now=True).awaitTermination()
    kept = sorted(json.loads(r.value)["id"] for r in sjobs.final_archive(spark, kw_out).collect())
    assert kept == [1, 3]
    all_out, all_ck = os.path.join(scratch, "all"), os.path.join(scratch, "all_ck")
    sjobs.sample_archive(spark, landing, all_out, all_ck, 1.0, 7, available_now=True).awaitTermination()
    assert sjobs.final_archive(spark, all_out).count() == 5


def _forget_last_commit(checkpoint):
    """Leave a checkpoint as a crash does between the write of a batch and its commit."""
    last = max(int(os.path.basename(f)) for f in glob.glob(f"{checkpoint}/commits/[0-9]*"))
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


def test_word_counts_survive_a_crash_before_the_commit(spark, scratch):
    landing, table, ck = (os.path.join(scratch, d) for d in ("landing", "table", "ck"))
    spark.createDataFrame([("a b a",)], "value string").write.mode("append").text(landing)
    for text in (None, "b c"):
        sjobs.word_count(spark, landing, table, ck, available_now=True).awaitTermination()
        _forget_last_commit(ck)
        if text:
            spark.createDataFrame([(text,)], "value string").write.mode("append").text(landing)
    sjobs.word_count(spark, landing, table, ck, available_now=True).awaitTermination()
    sjobs.word_count(spark, landing, table, ck, available_now=True).awaitTermination()
    assert {r.word: r["count"] for r in sjobs.final_totals(spark, table, "word string, count bigint").collect()} == {"a": 2, "b": 2, "c": 1}


def test_new_checkpoint_over_existing_deliveries_loses_nothing(spark, scratch):
    landing, out = (os.path.join(scratch, d) for d in ("landing", "out"))
    status = '{"id":%d,"user":{"screen_name":"a"}}'
    for i in (1, 2):
        land(spark, feed_rows([status % i], i), f"{landing}{i}")
        sjobs.dedup_statuses(spark, f"{landing}{i}", out, f"{scratch}/ck{i}", available_now=True).awaitTermination()
    assert sorted(r.id for r in sjobs.final_first_deliveries(spark, out).collect()) == [1, 2]
