"""The shuffle is a permutation and its shards are even."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedmill.llm.shards import permuted, shuffled_shards


def test_every_size_is_permuted(spark):
    for total in (1, 2, 3, 7, 13, 50, 97, 1000, 10007):
        got = [r[0] for r in spark.range(total).select(permuted(F.col("id"), total)).collect()]
        assert sorted(got) == list(range(total))
        assert total < 50 or got != sorted(got)


def test_even_gapless_and_repeatable(spark):
    rows = [(i if i % 9 else None, i % 5, "x") for i in range(203)] + [(1, 1, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, size int, shard string")
    got = shuffled_shards(docs, "doc_id", ["size"], 8).collect()
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {25, 26} and len(got) == 206
    again = shuffled_shards(docs.repartition(7), "doc_id", ["size"], 8).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert shuffled_shards(docs.limit(0), "doc_id", ["size"], 8).collect() == []


def test_runs_without_python(spark):
    plan = shuffled_shards(spark.range(10), "id", [], 2)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
