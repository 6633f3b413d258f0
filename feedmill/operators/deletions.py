"""What became of statuses that their service asked to delete."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.plans.workspace import RunFolder
from feedmill.sources.feed import parse_feed


def deleted_version(feeds: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(id, deleted_at, feed, msg_id, received_at, value, later)``: each deleted status as it was then.

    ``feeds`` names raw feeds of ``(msg_id, received_at, value)``.  The first notice
    for an id counts, and the version that had arrived last by then in any feed; of
    versions that arrived together, that of the feed named first, then the one with
    the greatest ``msg_id``.  ``later`` counts the versions that came afterwards.  An id
    without a version by then still has its row.

    Notices are rare, so they are stored first; only the statuses that they name are
    then moved, whole messages included.
    """
    messages = reduce(
        DataFrame.unionByName,
        [
            df.select("msg_id", "received_at", "value", F.lit(name).alias("feed"), F.lit(-i).alias("priority"))
            for i, (name, df) in enumerate(feeds)
        ],
    )
    notices = parse_feed(messages, columns=["deleted_id"]).where(F.col("is_object") & F.col("deleted_id").isNotNull())
    folder = RunFolder(messages.sparkSession, "deletions")
    deleted = folder.store(notices.groupBy(F.col("deleted_id").alias("id")).agg(F.min("received_at").alias("deleted_at")))

    versions = parse_feed(messages, columns=["id"]).where(F.col("is_status")).join(deleted, "id")
    in_time = F.col("received_at") <= F.col("deleted_at")
    version = F.struct("feed", "msg_id", "received_at", "value")
    order = F.when(in_time, F.struct("received_at", "priority", "msg_id"))
    known = versions.groupBy("id").agg(F.max_by(version, order).alias("version"), F.count_if(~in_time).alias("later"))
    return deleted.join(known, "id", "left").select("id", "deleted_at", "version.*", F.coalesce("later", F.lit(0)).alias("later"))
