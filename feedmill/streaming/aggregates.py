"""Stateful streaming jobs: running totals, hourly counts and deduplication.

Running totals
    ``groupBy`` aggregations in update mode; every micro-batch hands the
    totals that changed to ``foreachBatch``, which merges them into a keyed
    table.  It always holds the complete result, but only buckets with
    changed totals are written.  A batch replayed after a failure merges the
    same totals once more.

Hourly counts (``append`` results)
    Grouped by the event hour with a watermark on the event time, so each hour
    is emitted once, when its end is the lateness allowance ago, and its state
    is dropped then.  At the end of a bounded input the hours still inside
    the allowance sit in the state store; ``open_groups`` reads them from
    the checkpoint so a final result can include them without emitting
    anything twice.

Deduplication
    Each micro-batch is reduced to its first delivery per status id and
    anti-joined with a day-partitioned table of ids already passed on, read
    only for the days reaching into the redelivery window; all of it runs
    in the JVM.

Keyed-table upsert
    Running word counts in update mode; each batch's changed counts are
    upserted into the keyed table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.text import tokens
from feedmill.operators import feed_stats, keyed, orders
from feedmill.plans.jobs import upsert_into
from feedmill.sources.orders import parse_order_lines
from feedmill.sources.snapshots import SnapshotTable, path_exists
from feedmill.streaming.batches import batch_name


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# ------------------------------------------------------------ running totals


def running_word_count(lines: DataFrame) -> DataFrame:
    """Streaming ``(word, count)`` over the ``value`` lines."""
    return (
        lines.select(F.explode(tokens("value")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def running_influential_users(status_rows: DataFrame) -> DataFrame:
    """Streaming ``(screen_name, retweets)``."""
    return feed_stats.influential_users(status_rows)


def running_item_quantity(lines: DataFrame) -> DataFrame:
    """Streaming ``(item_id, total_quantity)`` over raw order ``value`` lines."""
    return orders.item_quantity(parse_order_lines(lines, "value"))


#: Parts of the result that a micro-batch can replace on their own.
BUCKETS = 16


def totals_to_snapshots(
    result: DataFrame,
    key: str,
    table_root: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Keep the complete result of a streaming aggregation by ``key`` as a keyed table.

    A batch replayed after a crash runs in full again, which its state needs,
    and merges the same totals once more.
    """
    spark = result.sparkSession
    table = SnapshotTable(spark, table_root, result.schema, [key], BUCKETS)

    def store(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.merge(changed, lambda stored, new: keyed.newest_totals(stored, new, [key]))
        finally:
            changed.unpersist()

    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(store)
    )
    return _trigger(writer, available_now, interval).start()


# ------------------------------------------------------------ hourly counts


def _event_hour() -> Column:
    """The event hour as a window, which closes an allowance after its end and not after its start."""
    return F.window("event_time", "1 hour")


def hourly_status_counts(status_rows: DataFrame, allowance: str = "4 days") -> DataFrame:
    """Streaming ``(hour, statuses)``, each hour final once the allowance has passed."""
    counts = (
        status_rows.where(F.col("event_time").isNotNull())
        .select("event_time")
        .withWatermark("event_time", allowance)
        .groupBy(_event_hour())
        .agg(F.count(F.lit(1)).alias("statuses"))
    )
    return counts.select(F.col("window.start").alias("hour"), "statuses")


def hourly_hashtag_counts(status_rows: DataFrame, allowance: str = "4 days") -> DataFrame:
    """Streaming ``(hour, hashtag, uses)``; late statuses still count in their own hour."""
    counts = (
        status_rows.where(F.col("event_time").isNotNull())
        .select("event_time", F.explode(F.filter("hashtags", lambda h: h.isNotNull())).alias("hashtag"))
        .withWatermark("event_time", allowance)
        .groupBy(_event_hour(), "hashtag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    return counts.select(F.col("window.start").alias("hour"), "hashtag", "uses")


def append_to_parquet(
    result: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Append finished groups to a Parquet folder with exactly-once file commits."""
    writer = (
        result.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, available_now, interval).start()


def open_groups(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Groups of an hourly count still held in state, as flat columns.

    This yields the hour, any other grouping columns and the count of every
    group not emitted yet.  Meant for the end of a bounded input, when the
    query has stopped.
    """
    state = spark.read.format("statestore").load(checkpoint_path).select("key.*", "value.*")
    return state.select(F.col(f"`{state.columns[0]}`.start"), *(F.col(f"`{c}`") for c in state.columns[1:]))


# ------------------------------------------------------------ deduplication

SECONDS_PER_DAY = 86400


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def first_deliveries_to_folder(
    status_rows: DataFrame,
    output_path: str,
    seen_path: str,
    checkpoint_path: str,
    redelivery_window_seconds: int = 3600,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Pass each status id on once, at its first delivery (smallest ``msg_id``).

    Every micro-batch, as a plain DataFrame job:

    1. reduce the batch to its first delivery per id (``min_by`` on
       ``msg_id``, combined map side);
    2. drop ids already passed on, found in the seen-id table; redeliveries
       arrive within ``redelivery_window_seconds`` of the first copy, so only
       the day folders of the seen table reaching into that window are read,
       which bounds the working state however long the stream runs;
    3. append the survivors, plus every status without an integer id, to
       ``output_path/batch=<stream>-<id>``, then record the survivors' ids in
       ``seen_path/day=<first arrival day>``.

    The output write is skipped when its batch folder is already committed,
    so a batch replayed after a failure emits nothing twice; files of a
    failed attempt never leave the committer's temporary folder, so the
    retry appends next to nothing.  A replay may record seen ids twice,
    which the anti join ignores.
    """
    spark = status_rows.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        out_dir = f"{output_path}/batch={batch_name(batch, batch_id)}"
        rows = batch.select("id", "msg_id", "value", "received_at").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            earliest = rows.agg(F.min("received_at")).first()[0]
            if earliest is None:
                return
            cutoff = int(earliest.timestamp()) - redelivery_window_seconds
            firsts = (
                rows.where(F.col("id").isNotNull())
                .groupBy("id")
                .agg(F.min_by(F.struct("msg_id", "value", "received_at"), F.col("msg_id")).alias("f"))
                .select("id", "f.*")
            )
            if path_exists(spark, seen_path):
                seen = (
                    spark.read.schema("id bigint, day bigint")
                    .parquet(seen_path)
                    .where(F.col("day") >= cutoff - cutoff % SECONDS_PER_DAY)
                    .select("id")
                )
                firsts = firsts.join(seen, "id", "left_anti")
            firsts = firsts.persist(StorageLevel.MEMORY_AND_DISK)
            if not _committed(spark, out_dir):
                passed = firsts.select("id", "msg_id", "value").unionByName(
                    rows.where(F.col("id").isNull()).select("id", "msg_id", "value")
                )
                passed.write.mode("append").parquet(out_dir)
            secs = F.unix_seconds("received_at")
            (
                firsts.select("id", (secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))).alias("day"))
                .write.mode("append")
                .partitionBy("day")
                .parquet(seen_path)
            )
            firsts.unpersist()
        finally:
            rows.unpersist()

    writer = status_rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(store)
    return _trigger(writer, available_now, interval).start()


def read_first_deliveries(spark: SparkSession, output_path: str) -> DataFrame:
    """``(id, msg_id, value)`` passed on so far by ``first_deliveries_to_folder``; maybe nothing yet."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], "id bigint, msg_id bigint, value string")
    return spark.read.parquet(output_path).select(
        F.col("id").cast("bigint"), F.col("msg_id").cast("bigint"), F.col("value").cast("string")
    )


# ------------------------------------------------------------ keyed-table upsert


def word_count_upserts(
    lines: DataFrame,
    table_root: str,
    checkpoint_path: str,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Keep ``cf:count`` cells of the keyed table equal to running word counts.

    Update mode hands each batch only the words whose counts changed, with
    their new totals; they replace the stored cells.  A replayed batch runs in
    full again and replaces them with the same totals.
    """
    spark = lines.sparkSession
    counts = running_word_count(lines)

    def store(batch: DataFrame, batch_id: int) -> None:
        upsert_into(spark, keyed.count_cells(batch), table_root)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(store)
    )
    return _trigger(writer, available_now, interval).start()
