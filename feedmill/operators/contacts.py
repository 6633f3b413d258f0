"""How tightly users are connected in the graph of who has to do with whom.

Two users are contacts if either mentions the other, however often and in
whichever direction.  Pairs of contacts are stored once per job, so the feed is
parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.operators.components import NotConverged
from feedmill.plans.workspace import RunFolder


def contact_pairs(statuses: DataFrame) -> DataFrame:
    """``(a, b)``: each pair of contacts once, with ``a < b``."""
    named = statuses.select("screen_name", F.explode("mentions").alias("mention")).where(
        F.col("screen_name") != F.col("mention")
    )
    return named.select(F.least("screen_name", "mention").alias("a"), F.greatest("screen_name", "mention").alias("b")).distinct()


def both_ways(pairs: DataFrame) -> DataFrame:
    """``(user, contact)``: every pair from both of its ends."""
    return pairs.select(F.inline(F.array(*(F.struct(F.col(x).alias("user"), F.col(y).alias("contact")) for x, y in ("ab", "ba")))))


def mention_triangles(statuses: DataFrame) -> DataFrame:
    """``(screen_name, contacts, triangles, clustering)`` of every user with a contact.

    Each pair points from the user with fewer contacts to the one with more.  A
    triangle then has one corner that points to both others, and no user points
    to more than about the square root of twice the number of pairs.  So hubs
    cost no more than others, although nearly everyone is their contact.
    """
    folder = RunFolder(statuses.sparkSession, "triangles")
    pairs = folder.store(contact_pairs(statuses))
    degrees = folder.store(both_ways(pairs).groupBy("user").agg(F.count(F.lit(1)).alias("contacts")))

    def ranked(end: str) -> DataFrame:
        return degrees.select(F.col("user").alias(end), F.struct("contacts", "user").alias(f"rank_{end}"))

    ends = pairs.join(ranked("a"), "a").join(ranked("b"), "b")
    arrows = folder.store(ends.select(F.least("rank_a", "rank_b").alias("low"), F.greatest("rank_a", "rank_b").alias("high")))
    corners = arrows.select("low", F.col("high").alias("near")).join(arrows.select("low", F.col("high").alias("far")), "low")
    closing = arrows.select(F.col("low").alias("near"), F.col("high").alias("far"))
    found = corners.where(F.col("near") < F.col("far")).join(closing, ["near", "far"])
    per_user = (
        found.select(F.explode(F.array("low.user", "near.user", "far.user")).alias("user"))
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    triangles = F.coalesce("triangles", F.lit(0))
    possible = F.col("contacts") * (F.col("contacts") - 1) / 2
    return degrees.join(per_user, "user", "left").select(
        F.col("user").alias("screen_name"),
        "contacts",
        triangles.alias("triangles"),
        F.when(F.col("contacts") > 1, triangles / possible).alias("clustering"),
    )


def mention_cores(statuses: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(screen_name, contacts, core)``: how deep each user sits in the graph's dense centre.

    ``core`` is the greatest k for which the user belongs to a set of users who
    each have k contacts within it.  Everyone starts with their number of contacts
    and takes, in every round, the greatest k for which k contacts have at least
    that value; what no longer changes is the core.  The contacts are counted by
    value first, so a hub is as small as the number of different values around it.
    """
    folder = RunFolder(statuses.sparkSession, "cores")
    links = folder.store(both_ways(contact_pairs(statuses)))
    degrees = folder.store(links.groupBy("user").agg(F.count(F.lit(1)).alias("contacts")))
    values = folder.store(degrees.select("user", F.col("contacts").alias("core"), F.lit(True).alias("changed")))
    downwards = Window.partitionBy("user").orderBy(F.desc("value"))
    for _ in range(max_rounds):
        around = (
            links.join(values.select(F.col("user").alias("contact"), F.col("core").alias("value")), "contact")
            .groupBy("user", "value")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        reached = around.select("user", F.least("value", F.sum("n").over(downwards)).alias("k"))
        lowered = reached.groupBy("user").agg(F.max("k").alias("k"))
        values = folder.replace(
            values.join(lowered, "user").select("user", F.col("k").alias("core"), (F.col("k") != F.col("core")).alias("changed"))
        )
        if values.where("changed").isEmpty():
            return degrees.join(values, "user").select(F.col("user").alias("screen_name"), "contacts", F.col("core").cast("int"))
    raise NotConverged(f"cores still change after {max_rounds} rounds")
