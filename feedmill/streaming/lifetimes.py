"""Statuses and authors followed over time in the live feed.

Lifetimes of deleted statuses
    Statuses and deletion notices are two streams, joined by status id.  Either may
    come first, up to ``span`` apart, so each side is kept that long and no longer.
    Every pair found is merged into a keyed table, which keeps what counts for a
    status: its first delivery and the first notice after its creation.  A replayed
    batch merges the same pairs once more.

Sessions of authors
    Runs of an author's statuses without a long break, as session windows over their
    creation times.  A session is emitted once, when the lateness allowance has
    passed; a late status may join two sessions until then.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.sources.feed import parse_feed
from feedmill.sources.snapshots import SnapshotTable
from feedmill.streaming.aggregates import BUCKETS

LIFETIME_SCHEMA = (
    "id bigint, arrived timestamp, msg_id bigint, screen_name string, created_at timestamp, deleted_at timestamp"
)


def status_and_notice_pairs(statuses: DataFrame, notices: DataFrame, span: str = "35 days", lateness: str = "1 hour") -> DataFrame:
    """Every delivery of a status with every notice for it, from two streams of raw feed messages.

    ``lateness`` is how far messages may come out of order of their arrival.  A
    notice from before the status was created doesn't count and gives a null.
    """
    delivered = (
        parse_feed(statuses, columns=["id", "screen_name", "event_time"])
        .where(F.col("is_status") & F.col("id").isNotNull())
        .select("id", F.col("received_at").alias("arrived"), "msg_id", "screen_name", F.col("event_time").alias("created_at"))
        .withWatermark("arrived", lateness)
    )
    noticed = (
        parse_feed(notices, columns=["deleted_id"])
        .where(F.col("is_object") & F.col("deleted_id").isNotNull())
        .select("deleted_id", F.col("received_at").alias("noticed"))
        .withWatermark("noticed", lateness)
    )
    near = F.expr(f"deleted_id = id AND noticed >= arrived - INTERVAL {span} AND noticed <= arrived + INTERVAL {span}")
    counted = F.when(F.col("noticed") >= F.col("created_at"), F.col("noticed"))
    return delivered.join(noticed, near).select("id", "arrived", "msg_id", "screen_name", "created_at", counted.alias("deleted_at"))


def _first_of_each(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per status its first delivery, with the first notice that counts."""
    both = stored.unionByName(new)
    row = F.struct("arrived", "msg_id", "screen_name", "created_at", "deleted_at")
    order = F.struct("arrived", "msg_id", F.col("deleted_at").isNull(), "deleted_at")
    return both.groupBy("id").agg(F.min_by(row, order).alias("first")).select("id", "first.*")


def _lifetimes(spark: SparkSession, table_root: str) -> SnapshotTable:
    return SnapshotTable(spark, table_root, LIFETIME_SCHEMA, ["id"], BUCKETS)


def lifetimes_to_table(pairs: DataFrame, table_root: str, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Keep the deleted statuses found so far in a keyed table."""
    table = _lifetimes(pairs.sparkSession, table_root)

    def store(batch: DataFrame, batch_id: int) -> None:
        found = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not found.isEmpty():
                table.merge(found, _first_of_each)
        finally:
            found.unpersist()

    writer = pairs.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_lifetimes(spark: SparkSession, table_root: str) -> DataFrame:
    """``(id, screen_name, created_at, deleted_at, delay_seconds)`` of the deleted statuses found so far."""
    seconds = F.floor((F.unix_micros("deleted_at") - F.unix_micros("created_at")) / 1_000_000).cast("bigint")
    found = _lifetimes(spark, table_root).read().where(F.col("deleted_at").isNotNull())
    return found.select("id", "screen_name", "created_at", "deleted_at", seconds.alias("delay_seconds"))


def author_sessions(statuses: DataFrame, gap_seconds: int = 1800, allowance: str = "4 days") -> DataFrame:
    """Streaming ``(screen_name, started, ended, statuses)`` of sessions with gaps under ``gap_seconds``."""
    # a window also takes in what starts right at its end, so it ends a moment earlier
    window = F.session_window("event_time", f"{gap_seconds * 1000 - 1} milliseconds").alias("session")
    return (
        statuses.where(F.col("event_time").isNotNull())
        .select("screen_name", "event_time")
        .withWatermark("event_time", allowance)
        .groupBy("screen_name", window)
        .agg(F.min("event_time").alias("started"), F.max("event_time").alias("ended"), F.count(F.lit(1)).alias("statuses"))
        .select("screen_name", "started", "ended", "statuses")
    )


def open_sessions(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Sessions still held in state, for a stopped job at the end of its input."""
    state = spark.read.format("statestore").load(checkpoint_path)
    return state.select("value.screen_name", "value.min", "value.max", "value.count").toDF("screen_name", "started", "ended", "statuses")
