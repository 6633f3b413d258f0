"""Write jobs: TSV results, keyed-table upserts, time slots and the hourly archive."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from feedmill.operators import entities, feed_stats, keyed
from feedmill.plans import jobs, reports
from feedmill.sources.snapshots import SnapshotTable
from feedmill.sources.tables import STATUS_FEED, read_table
from test_feed import feed_df

UTC = dt.timezone.utc


def _lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def _cells(table):
    return {(r.row_key, r.family, r.qualifier): r.value for r in table.collect()}


def test_keyed_upsert_replaces_and_keeps(spark, scratch):
    root = os.path.join(scratch, "table")
    seed = spark.createDataFrame(
        [("a", "meta", "updated_by", "x", dt.datetime(2024, 1, 1))],
        "row_key string, family string, qualifier string, value string, written_at timestamp",
    )
    jobs.import_cells(spark, seed, root)
    first = _cells(jobs.word_count_table_upsert(spark, _lines(spark, "a a b"), root))
    assert first == {("a", "cf", "count"): "2", ("b", "cf", "count"): "1", ("a", "meta", "updated_by"): "x"}
    second = _cells(jobs.word_count_table_upsert(spark, _lines(spark, "a c"), root))
    assert second[("a", "cf", "count")] == "1"
    assert second[("b", "cf", "count")] == "1"
    assert second[("c", "cf", "count")] == "1"
    before = sorted(jobs.read_cells(spark, root).collect())
    jobs.word_count_table_upsert(spark, _lines(spark, "a c"), root)
    assert sorted(jobs.read_cells(spark, root).collect()) == before


def test_keyed_upsert_rejects_bad_updates(spark, scratch):
    root = os.path.join(scratch, "table")
    seed = spark.createDataFrame([], "row_key string, family string, qualifier string, value string, written_at timestamp")
    jobs.import_cells(spark, seed, root)
    dup = spark.createDataFrame([("a", "cf", "count", "1"), ("a", "cf", "count", "2")], "row_key string, family string, qualifier string, value string")
    with pytest.raises(keyed.InvalidUpdate):
        jobs.upsert_into(spark, dup, root)
    null_key = spark.createDataFrame([(None, "cf", "count", "1")], "row_key string, family string, qualifier string, value string")
    with pytest.raises(keyed.InvalidUpdate):
        jobs.upsert_into(spark, null_key, root)


def test_keyed_diff_and_export(spark):
    cells = spark.createDataFrame(
        [("a", "cf", "count", "007"), ("b", "cf", "count", "1"), ("c", "cf", "count", "n/a"),
         ("d", "cf", "count", " 5"), ("e", "cf", "count", "99999999999999999999"), ("a", "meta", "x", "3")],
        "row_key string, family string, qualifier string, value string",
    )
    counts = spark.createDataFrame([("a", 7), ("b", 1), ("z", 2)], "word string, count long")
    diff = {r.word: (r.old_value, r.new_value, r.change) for r in keyed.keyed_table_diff(counts, cells).collect()}
    assert diff == {"a": ("007", "7", "replace"), "b": ("1", "1", "same"), "z": (None, "2", "insert")}
    export = {r.word: r["count"] for r in keyed.stored_counts(cells).collect()}
    assert export == {"a": 7, "b": 1}


def t(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, minute, tzinfo=UTC)


def test_scheduled_rerun_replaces_only_its_slots(spark, scratch):
    rows = [(t(5, 10), "a b"), (t(6, 0), "a"), (t(6, 59), "c"), (t(7, 30), "a"), (t(8, 0), "late")]
    lines = spark.createDataFrame(rows, "landed_at timestamp, value string")
    out = os.path.join(scratch, "slots")
    first = jobs.scheduled_word_count(spark, lines, t(5), t(8), out)
    assert {(r.slot.hour, r.word, r["count"]) for r in first.collect()} == {
        (5, "a", 1), (5, "b", 1), (6, "a", 1), (6, "c", 1), (7, "a", 1)
    }
    changed = spark.createDataFrame([(t(6, 5), "z z")], "landed_at timestamp, value string")
    jobs.scheduled_word_count(spark, changed, t(6), t(7), out)
    after = jobs.read_slots(spark, out, t(5), t(8))
    assert {(r.slot.hour, r.word, r["count"]) for r in after.collect()} == {
        (5, "a", 1), (5, "b", 1), (6, "z", 2), (7, "a", 1)
    }


def test_archive_backfill_rerun_is_idempotent_and_range_read_prunes(spark, scratch):
    out = os.path.join(scratch, "archive")
    feed = feed_df(spark)
    first = sorted(jobs.archive_backfill(spark, feed, out).collect())
    again = sorted(jobs.archive_backfill(spark, feed, out).collect())
    assert first == again and len(first) == 5
    by_id = {r.value.split(",")[0]: (r.year, r.month, r.day, r.hour) for r in first}
    assert by_id['{"id":1'] == (2024, 1, 1, 5)
    assert by_id['{"id":3'] == (2024, 1, 2, 0)
    assert by_id['{"id":5'] == (None, None, None, None)
    ranged = jobs.archive_range(jobs.read_archive(spark, out), dt.datetime(2024, 1, 1, 5, tzinfo=UTC), dt.datetime(2024, 1, 1, 6, tzinfo=UTC))
    assert sorted(r.value.split(",")[0] for r in ranged.collect()) == ['{"id":1', '{"id":4']
    scan = ranged._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numFiles").value() == len(os.listdir(f"{out}/year=2024/month=01/day=01/hour=05")) // 2
    counts = {(r.hour,): r.messages for r in jobs.archive_hourly_counts(jobs.read_archive(spark, out)).collect()}
    assert sum(counts.values()) == 5


def test_generic_keyed_upsert(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    updates = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v long")
    got = sorted(tuple(r) for r in keyed.keyed_upsert(current, updates, ["k"]).collect())
    assert got == [("a", 1), ("b", 5), ("c", 7)]


def test_reports_over_the_typed_status_table_equal_reports_over_the_raw_feed(spark, scratch, sf001):
    table = jobs.write_status_table(spark, read_table(spark, sf001, STATUS_FEED), os.path.join(scratch, "statuses"))
    raw = reports.feed_statuses(spark, sf001)
    for op in (feed_stats.influential_users, feed_stats.hashtag_counts, feed_stats.statuses_per_hour,
               entities.status_digest, feed_stats.retweeted_authors):
        assert sorted(op(table).collect(), key=str) == sorted(op(raw).collect(), key=str)


SCHEMA = "k string, n long"


def _newest(stored, changes):
    return keyed.newest_totals(stored, changes, ["k"])


def _versions(root):
    """The versions of each bucket folder."""
    found = {}
    for path in glob.glob(f"{root}/buckets=*/bucket=*/version=*"):
        found.setdefault(os.path.basename(os.path.dirname(path)), []).append(int(path.rsplit("=", 1)[1]))
    return found


def test_merge_writes_only_the_touched_buckets(spark, scratch):
    root = os.path.join(scratch, "t")
    table = SnapshotTable(spark, root, SCHEMA, ["k"], buckets=8)
    table.merge(spark.createDataFrame([(None, 0), *((f"w{i}", i) for i in range(100))], SCHEMA), _newest)
    assert list(_versions(root).values()) == [[1]] * 8
    before = table.read()
    table.merge(spark.createDataFrame([("w5", 500)], SCHEMA), _newest)
    other = SnapshotTable(spark, root, SCHEMA, ["k"])  # an existing table keeps its number of buckets
    other.merge(spark.createDataFrame([(None, 7), ("new", 1)], SCHEMA), _newest)
    written = [v for versions in _versions(root).values() for v in versions]
    assert written.count(2) == 1 and written.count(3) <= 2
    expected = {None: 7, "new": 1, **{f"w{i}": i for i in range(100)}, "w5": 500}
    rows = table.read().collect()
    assert {r.k: r.n for r in rows} == expected and len(rows) == len(expected)
    assert {r.k: r.n for r in before.collect()}["w5"] == 5


@pytest.mark.parametrize("buckets", [1, 8])
def test_merge_into_an_empty_table(spark, scratch, buckets):
    table = SnapshotTable(spark, os.path.join(scratch, "t"), SCHEMA, ["k"], buckets)
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a", 1)], SCHEMA)
    assert table.read().collect() == []
    for changes, size in ((none, 0), (one, 1), (none, 1), (one, 1)):
        table.merge(changes, _newest)
        assert [tuple(r) for r in table.read().collect()] == [("a", 1)][:size]


@pytest.mark.parametrize("buckets", [1, 8])
def test_failed_merge_leaves_the_table_readable(spark, scratch, buckets):
    root = os.path.join(scratch, "t")
    table = SnapshotTable(spark, root, SCHEMA, ["k"], buckets)
    table.merge(spark.createDataFrame([(f"w{i}", 1) for i in range(20)], SCHEMA), _newest)
    before = sorted(table.read().collect())
    changes = spark.createDataFrame([(f"w{i}", 2) for i in range(20)], SCHEMA)
    broken = F.when(F.col("k") == "w7", F.raise_error(F.lit("on purpose")).cast("long")).otherwise(F.col("n"))
    with pytest.raises(Exception, match="on purpose"):
        table.merge(changes, lambda stored, new: new.withColumn("n", broken))
    assert {v for versions in _versions(root).values() for v in versions} == {1}
    assert sorted(table.read().collect()) == before
    table.merge(changes, lambda stored, new: new)
    assert {r.n for r in table.read().collect()} == {2}


def test_keyed_table_versions_are_complete(spark, scratch):
    root = os.path.join(scratch, "t")
    jobs.import_cells(spark, spark.createDataFrame([("z", "cf", "count", "4", None)], keyed.CELL_SCHEMA), root)
    jobs.word_count_table_upsert(spark, _lines(spark, "a a b"), root)
    assert _versions(root) == {"bucket=0": [2, 1]} or _versions(root) == {"bucket=0": [1, 2]}
    stored = spark.read.parquet(f"{root}/buckets=1/bucket=0/version=2").where("present").collect()
    assert sorted((r.row_key, r.value) for r in stored) == [("a", "2"), ("b", "1"), ("z", "4")]


def test_purge_is_completed_after_a_failure(spark, scratch, monkeypatch):
    archive, work = f"{scratch}/archive", f"{scratch}/work"
    feed = feed_df(spark)
    before = sorted(jobs.archive_backfill(spark, feed, archive).collect())
    other_hour = glob.glob(f"{archive}/year=2024/month=01/day=02/hour=00/part-*")
    deleted = spark.createDataFrame([(1,), (2,), (77,)], "id bigint")
    # ids 1 and 4 share an hour, 2 has one of its own, and 5 has no readable time
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "write_archive", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.purge_archive(spark, archive, deleted, work)
    assert sorted(jobs.read_archive(spark, archive).collect()) == before
    left = [r for r in before if not r.value.startswith(('{"id":1,', '{"id":2,'))]
    assert sorted(jobs.purge_archive(spark, archive, deleted, work).collect()) == left and len(left) == 3
    assert glob.glob(f"{archive}/year=2024/month=01/day=02/hour=00/part-*") == other_hour
    assert sorted(jobs.purge_archive(spark, archive, deleted, f"{work}2").collect()) == left
    only_untimed = spark.createDataFrame([(5,)], "id bigint")
    assert len(jobs.purge_archive(spark, archive, only_untimed, f"{work}3").collect()) == 2
