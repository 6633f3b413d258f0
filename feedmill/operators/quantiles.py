"""Quantiles over any period from small hourly summaries.

A summary is a sketch of an hour's counts.  Sketches of many hours merge into one as
if it had seen all their counts, so a week's quantiles need 168 small rows and not
the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.times import utc_day

#: Size of a sketch: ranks are off by less than 0.4% of all counts with 99% certainty.
SKETCH_SIZE = 1000


def hourly_retweet_summaries(statuses: DataFrame) -> DataFrame:
    """``(hour, n, sketch)``: retweet counts of each event hour; unknown hours and counts are left out."""
    known = statuses.where(F.col("hour").isNotNull() & F.col("retweet_count").isNotNull())
    return known.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("retweet_count", SKETCH_SIZE).alias("sketch")
    )


def quantiles_up_to_each_day(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``(day, n, p50, p90, p99)`` over the ``days`` days that end with each UTC day that has a count."""
    hours = summaries.withColumn("own", utc_day("hour"))
    per_day = hours.groupBy("own").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    # a day counts towards itself and the days after it; those without counts of their own drop out
    ahead = F.sequence(F.lit(0), F.lit(days - 1))
    spread = per_day.select("n", "sketch", F.explode(F.transform(ahead, lambda i: F.date_add("own", i))).alias("day"), "own")
    merged = spread.groupBy("day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch").alias("sketch"), F.max(F.col("own") == F.col("day")).alias("real")
    )
    points = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return merged.where("real").select(
        "day", "n", *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in points.items())
    )
