"""Stored-table reader, snapshot listing and scratch folders."""

from __future__ import annotations

import os

from feedmill.operators import feed_stats
from feedmill.plans import reports
from feedmill.plans.workspace import new_run_dir, shared_root
from feedmill.sources.feed import statuses
from feedmill.sources.snapshots import SnapshotTable, path_exists
from feedmill.sources.tables import STATUS_FEED, read_table


def test_narrow_scan_is_spread_over_the_cores(spark, sf001):
    spread = read_table(spark, sf001, STATUS_FEED, ["value"])
    plain = read_table(spark, sf001, STATUS_FEED, ["value"], spread_scan=False)
    assert plain.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread.count() == plain.count()


def test_spreading_changes_no_result(spark, sf001):
    spread = feed_stats.influential_users(statuses(read_table(spark, sf001, STATUS_FEED)))
    plain = feed_stats.influential_users(statuses(read_table(spark, sf001, STATUS_FEED, spread_scan=False)))
    assert sorted(spread.collect()) == sorted(plain.collect())
    assert sorted(reports.influential_users(spark, sf001).collect()) == sorted(plain.collect())


def test_run_dirs_live_under_the_checkpoint_folder(spark, scratch):
    root = shared_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    table = SnapshotTable(spark, os.path.join(scratch, "t"), "k string", ["k"])
    assert table.read().collect() == []
    assert not path_exists(spark, os.path.join(scratch, "t"))
