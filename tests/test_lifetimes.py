"""Lifetimes of deleted statuses and author sessions on made-up streams with restarts."""

from __future__ import annotations

import datetime as dt
import os

from feedmill.streaming import jobs as sjobs
from feedmill.streaming.lifetimes import read_lifetimes
from test_streaming import _forget_last_commit, feed_rows, land


def _status(i: int, created: str, name: str = "a") -> str:
    return f'{{"id":{i},"created_at":"{created}","user":{{"screen_name":"{name}"}}}}'


def _notice(i: int) -> str:
    return f'{{"delete":{{"status":{{"id":{i}}}}}}}'


def test_deletion_delay_in_any_order_and_across_a_crash(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    first = [_status(1, "Tue Jan 02 00:00:00 +0000 2024"), _notice(2), _status(3, "unknown"), _notice(4), _notice(9)]
    second = [
        _notice(1),
        _status(2, "Mon Jan 01 23:00:30 +0000 2024", "b"),
        _notice(3),
        _status(3, "Mon Jan 01 00:00:00 +0000 2024"),  # the first delivery counts, and it has no time
        _status(4, "Tue Jan 02 00:07:00 +0000 2024"),  # its first notice came before it was created
        _notice(1),
    ]
    third = [_notice(4), _status(2, "Mon Jan 01 10:00:00 +0000 2024", "late")]
    for start, messages in ((1, first), (6, second), (12, third)):
        land(spark, feed_rows(messages, start, dt.datetime(2024, 1, 2, 0, start, tzinfo=dt.timezone.utc)), landing)
        sjobs.deletion_delay(spark, landing, out, ck, available_now=True).awaitTermination()
        _forget_last_commit(ck)
    sjobs.deletion_delay(spark, landing, out, ck, available_now=True).awaitTermination()
    got = {(r.id, r.screen_name, r.deleted_at.minute, r.delay_seconds) for r in read_lifetimes(spark, out).collect()}
    assert got == {(1, "a", 6, 360), (2, "b", 2, 3690), (4, "a", 12, 300)}


def test_sessions_join_and_split(spark, scratch):
    landing, once, out = (os.path.join(scratch, d) for d in ("landing", "once", "out"))

    def run(messages, start):
        land(spark, feed_rows(messages, start), landing)
        sjobs.dedup_statuses(spark, landing, once, f"{scratch}/ck1", available_now=True).awaitTermination()
        sjobs.author_sessions(spark, once, out, f"{scratch}/ck2", available_now=True).awaitTermination()

    day = "Tue Jan 02 %s +0000 2024"
    run(['{"limit":{}}'], 1)
    run([_status(1, day % "10:00:00"), _status(2, day % "10:30:00"), _status(3, day % "10:59:59"), _status(1, day % "10:00:00")], 2)
    run([_status(4, day % "12:00:00", "b"), _status(5, day % "12:40:00", "b")], 6)
    run([_status(6, day % "12:20:00", "b"), _status(7, "Fri Jan 12 00:00:00 +0000 2024", "c")], 8)
    run([_status(8, "Fri Jan 12 00:01:00 +0000 2024", "c")], 10)
    assert {r.screen_name for r in spark.read.parquet(out).collect()} == {"a", "b"}
    got = {(r.screen_name, r.started.strftime("%H:%M"), r.ended.strftime("%H:%M"), r.statuses) for r in sjobs.final_sessions(spark, out, f"{scratch}/ck2").collect()}
    assert got == {("a", "10:00", "10:00", 1), ("a", "10:30", "10:59", 2), ("b", "12:00", "12:40", 3), ("c", "00:00", "00:01", 2)}
