"""Reproducible shuffle of a table into shards, computed row by row.

Rows get gapless global numbers, a keyed permutation of the numbers gives
every row its place in the shuffled order, and place modulo the number of
shards is its shard.  Shard sizes differ by at most one row, the shuffle can
be repeated from its seed, and any number can be located without a lookup.

The permutation is a Feistel network over two digits whose radices multiply
to the row count or slightly more.  A number that leaves the range is put
through the network again until it returns.  It can meet each number outside
the range once at most, so their count bounds the walk.

Everything is made of column functions.  Rows are numbered inside hashed
buckets of bounded size, with one small table of bucket offsets, so no task
sorts or counts the whole table.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _radices(total: int) -> tuple[int, int]:
    """Two digits of similar size that cover ``total`` numbers with the fewest to spare."""
    root = isqrt(max(total - 1, 0)) + 1
    high = min(range(root, root + min(root // 8, 4096) + 1), key=lambda a: a * -(-total // a) - total)
    return high, max(1, -(-total // high))


def permuted(number: Column, total: int, seed: int = 42, rounds: int = 4) -> Column:
    """The place of ``number`` in a keyed permutation of 0 to ``total`` - 1."""
    high, low = _radices(total)

    def network(value: Column) -> Column:
        digits = F.struct(
            F.floor(value / F.lit(low)).cast("bigint").alias("a"), F.pmod(value, F.lit(low)).cast("bigint").alias("b")
        )

        def one_round(pair: Column, key: Column) -> Column:
            a = F.pmod(pair["a"] + F.pmod(F.xxhash64(pair["b"], key, F.lit(0)), F.lit(high)), F.lit(high))
            b = F.pmod(pair["b"] + F.pmod(F.xxhash64(a, key, F.lit(1)), F.lit(low)), F.lit(low))
            return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))

        keys = F.array(*(F.lit(seed * 1_000 + i) for i in range(rounds)))
        return F.aggregate(keys, digits, one_round, lambda pair: pair["a"] * F.lit(low) + pair["b"])

    first = network(number)
    spare = high * low - total
    if not spare:
        return first
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(spare)), first, lambda v, _: F.when(v < total, v).otherwise(network(v))
    )
    return F.when(first < total, first).otherwise(walk)


def numbered(df: DataFrame, key: str, tie_breaks: list[str], total: int, bucket_rows: int = 200_000) -> DataFrame:
    """Add ``row_number``, gapless from 0 and the same for every partitioning of the input."""
    buckets = max(1, -(-total // bucket_rows))
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    sizes = df.select(bucket.alias("_bucket")).groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_bucket").orderBy(key, *tie_breaks)
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(inside))
        .join(starts, "_bucket")
        .withColumn("row_number", F.col("_start") + F.col("_rank") - 1)
        .drop("_bucket", "_rank", "_start")
    )


def shuffled_shards(df: DataFrame, key: str, tie_breaks: list[str], shards: int, seed: int = 42) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (bigint, gapless from 0 in each shard) to every row.

    ``key`` should be nearly unique; rows with equal keys are ordered by
    ``tie_breaks``, and rows equal in all of these are interchangeable.  Null
    keys are numbered like any other value.  An empty table stays empty.
    Columns named ``row_number``, ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("row_number", "shard", "slot")
    total = df.count()
    place = permuted(F.col("row_number"), total, seed)
    return (
        numbered(df, key, tie_breaks, total)
        .withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("bigint"))
        .drop("_place", "row_number")
    )
