"""Approximate reports checked against exact answers within their stated error."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from feedmill.operators import words
from feedmill.plans import reports


def test_distinct_words_within_two_percent(spark, sf001):
    r = reports.approx_distinct_words(spark, sf001).first()
    lines = reports.text_lines(spark, sf001)
    exact_tokens = words.tokenize(lines).count()
    exact_words = words.tokenize(lines).select("word").distinct().count()
    assert r.tokens == exact_tokens
    assert abs(r.distinct_words - exact_words) <= 0.02 * exact_words


def test_distinct_authors_per_hour(spark, sf001):
    st = reports.feed_statuses(spark, sf001, "hour", "screen_name").where(F.col("hour").isNotNull())
    exact = {r.hour: r.n for r in st.groupBy("hour").agg(F.count_distinct("screen_name").alias("n")).collect()}
    got = {r.hour: r.authors for r in reports.approx_distinct_authors_per_hour(spark, sf001).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        allowed = 1 if n < 10 else 0.05 * n
        assert abs(got[h] - n) <= allowed


def test_retweet_quantiles_within_rank_error(spark, sf001):
    st = reports.feed_statuses(spark, sf001, "hour", "retweet_count").where(
        F.col("hour").isNotNull() & F.col("retweet_count").isNotNull()
    )
    values: dict = {}
    for r in st.select("hour", "retweet_count").collect():
        values.setdefault(r.hour, []).append(r.retweet_count)
    for r in reports.approx_retweet_quantiles(spark, sf001).collect():
        xs = values[r.hour]
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in xs) >= (q - 0.01) * n
            assert sum(x < v for x in xs) <= (q + 0.01) * n


def test_top_hashtags_meet_support_bounds(spark, sf001):
    st = reports.feed_statuses(spark, sf001, "hashtags").collect()
    uses = Counter(h for r in st for h in r.hashtags if h is not None)
    total = sum(uses.values())
    got = {r.hashtag: r.uses for r in reports.approx_top_hashtags(spark, sf001).collect()}
    for tag, n in uses.items():
        if n >= 0.01 * total:
            assert tag in got
        if n < 0.005 * total:
            assert tag not in got
    for tag, n in got.items():
        assert abs(n - uses[tag]) <= 0.001 * total
