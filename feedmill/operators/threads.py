"""The shape of conversations: how far replies are from the status that started them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.plans.workspace import RunFolder


def reply_depth(statuses: DataFrame) -> DataFrame:
    """``(root, replies, depth, widest)`` of every conversation with a reply.

    A status counts in its last delivery.  Every reply first knows the status that
    it answers, one step up.  In each round it takes over what that one knows, so
    the steps double and even a chain of a million replies needs some twenty rounds.
    Replies that are then still on their way run in a loop and have no root.
    """
    newest = statuses.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by("in_reply_to_status_id", "msg_id").alias("parent"))
    folder = RunFolder(statuses.sparkSession, "reply_depth")
    replies = folder.store(
        newest.where(F.col("parent") != F.col("id")).select("id", "parent", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("steps"))
    )
    longest, reach = replies.count(), 1
    while True:
        above = replies.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        if reach > longest or replies.join(above, "up", "left_semi").isEmpty():
            break
        replies = folder.replace(
            replies.join(above, "up", "left").select(
                "id", "parent", F.coalesce("next", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
            )
        )
        reach *= 2
    rooted = replies.join(above, "up", "left_anti")
    return (
        rooted.groupBy("up", "parent")
        .agg(F.count(F.lit(1)).alias("n"), F.max("steps").alias("steps"))
        .groupBy(F.col("up").alias("root"))
        .agg(F.sum("n").alias("replies"), F.max("steps").cast("int").alias("depth"), F.max("n").alias("widest"))
    )
