"""Cores, conversations, item sets and quantiles against slow versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from feedmill.operators import contacts, quantiles, threads
from feedmill.plans import jobs


def _mentions(seed: int, users: int, links: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(f"u{rng.randrange(users)}", [f"u{int(users * rng.random() ** 2)}", None]) for _ in range(links)]
    return [*rows, ("alone", []), ("self", ["self"]), (None, ["u1"]), *(("hub", [f"u{i}"]) for i in range(users))]


def _neighbours(rows: list[tuple]) -> dict[str, set[str]]:
    found: dict[str, set[str]] = {}
    for name, mentions in rows:
        for other in mentions:
            if name is not None and other not in (None, name):
                found.setdefault(name, set()).add(other)
                found.setdefault(other, set()).add(name)
    return found


@pytest.mark.parametrize(("users", "links"), [(40, 150), (90, 120)])
def test_cores_and_triangles(spark, users, links):
    rows = _mentions(users, users, links)
    graph = _neighbours(rows)
    cores, left, k = {}, {u: set(v) for u, v in graph.items()}, 0
    while left:
        k += 1
        while low := [u for u, v in left.items() if len(v) < k]:
            for user in low:
                cores[user] = k - 1
                for other in left.pop(user):
                    left.get(other, set()).discard(user)
    statuses = spark.createDataFrame(rows, "screen_name string, mentions array<string>")
    got = contacts.mention_cores(statuses).collect()
    assert {r.screen_name: (r.contacts, r.core) for r in got} == {u: (len(v), cores[u]) for u, v in graph.items()}
    assert len(got) == len(graph) and max(cores.values()) > 2
    triangles = {u: sum(b in graph[a] for a, b in combinations(v, 2)) for u, v in graph.items()}
    assert {r.screen_name: r.triangles for r in contacts.mention_triangles(statuses).collect()} == triangles


def test_reply_depth_with_long_chains_and_loops(spark):
    # a chain of 70, a wide status, a loop with a tail, a reply to itself, and a redelivery that moves a reply
    rows = [(i, i - 1) for i in range(1, 71)] + [(200 + i, 200) for i in range(1, 9)] + [(301, 302), (302, 303), (303, 301), (304, 301)]
    rows += [(400, 400), (401, 400), (500, None), (501, 999), (501, 500), (None, 500)]
    statuses = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "msg_id bigint, id bigint, in_reply_to_status_id bigint")
    got = {tuple(r) for r in threads.reply_depth(statuses).collect()}
    assert got == {(0, 70, 70, 1), (200, 8, 1, 8), (400, 1, 1, 1), (500, 1, 1, 1)}
    assert threads.reply_depth(statuses.limit(0)).collect() == []


def test_quantiles_from_hourly_summaries(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    days = [0] * 4000 + [1] * 30 + [5] * 9000 + [8] * 2000 + [20]
    rows = [(start + dt.timedelta(days=d, hours=rng.randrange(24)), int(rng.paretovariate(0.6))) for d in days]
    statuses = spark.createDataFrame([*rows, (None, 5), (start, None)], "hour timestamp, retweet_count bigint")
    got = quantiles.quantiles_up_to_each_day(quantiles.hourly_retweet_summaries(statuses)).collect()
    assert sorted(r.day.day - 1 for r in got) == [0, 1, 5, 8, 20]
    for r in got:
        counts = [n for hour, n in rows if 0 <= (r.day - hour.date()).days < 7]
        assert r.n == len(counts)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in counts
            assert sum(n <= value for n in counts) >= (q - 0.01) * r.n
            assert sum(n < value for n in counts) <= (q + 0.01) * r.n


def test_order_table_takes_a_file_again_without_doubling_it(spark, scratch):
    schema = "line_id bigint, file_name string, line_no int, line string"
    first = [(1, "a", 1, "c,Pen,2,1.5\r"), (2, "a", 2, "bad"), (3, "a", 3, ""), (4, "a", 1, "c,Pen,3,1.5"), (5, "b", 1, "c,Ink, -4 ,.5")]
    for rows in (first, first, [(9, "a", 2, "d,Pad,1,1"), (10, "b", 1, "c,Ink,many,1")]):
        table = jobs.load_order_table(spark, spark.createDataFrame(rows, schema), scratch)
        if rows is first:
            got = sorted((r.file_name, r.line_no, r.item_id, r.quantity) for r in table.collect())
            assert got == [("a", 1, "Pen", 3.0), ("b", 1, "Ink", -4.0)]
    assert sorted((r.file_name, r.line_no) for r in table.collect()) == [("a", 1), ("a", 2)]
    unusable = jobs.SnapshotTable(spark, f"{scratch}/unusable", jobs.UNUSABLE_SCHEMA, ["file_name", "line_no"]).read()
    assert [tuple(r) for r in unusable.collect()] == [("b", 1, "c,Ink,many,1")]


def test_looking_up_a_word_opens_one_folder(spark, scratch):
    lines = spark.createDataFrame([("f", i, f"w{i} the the") for i in range(50)], "file_name string, line_no int, value string")
    jobs.write_word_index(spark, lines, f"{scratch}/index", parts=8)
    found = jobs.look_up_word(spark, f"{scratch}/index", "the", parts=8)
    assert [tuple(r) for r in found.collect()] == [("f", 100, list(range(50)))]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numFiles").value() == 1
    assert jobs.look_up_word(spark, f"{scratch}/index", "absent", parts=8).collect() == []
