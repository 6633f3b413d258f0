"""Aggregates over the statuses of the feed.

Inputs are DataFrames from ``feedmill.sources.feed`` (``statuses`` or
``parse_feed``).  Every report is a ``groupBy`` with partial aggregation, so
the hot author who writes a tenth of all statuses costs one partial row per
map task in the shuffle.  Distinct counts use Spark's two-level distinct
aggregation, which first groups by the (key, distinct value) pair, so they
are skew-safe as well.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.sampling import in_sample
from feedmill.functions.text import keyword_list, tokens, word_runs
from feedmill.operators.entities import kept_urls
from feedmill.operators.ranking import top_k_with_ties
from feedmill.sources.feed import message_kind

MICROS_PER_SECOND = 1_000_000


def _total_retweets() -> Column:
    return F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- authors


def author_retweets(statuses: DataFrame) -> DataFrame:
    """``(screen_name, retweet_count)``: each status's own author and its own count."""
    return statuses.select("screen_name", "retweet_count")


def influential_users(statuses: DataFrame) -> DataFrame:
    """``(screen_name, retweets)``: total retweet count per author; all-null totals are 0."""
    return author_retweets(statuses).groupBy("screen_name").agg(_total_retweets().alias("retweets"))


def retweeted_authors(statuses: DataFrame) -> DataFrame:
    """``(screen_name, retweets, retweeters)``: how often each original author is retweeted.

    A retweet is a status carrying a nested original status; it is credited
    to the original author, with the number of distinct accounts that
    retweeted them.
    """
    return (
        statuses.where(F.col("retweeted_author").isNotNull())
        .groupBy(F.col("retweeted_author").alias("author"))
        .agg(F.count(F.lit(1)).alias("retweets"), F.count_distinct("screen_name").alias("retweeters"))
        .withColumnRenamed("author", "screen_name")
    )


def influential_users_top_k(statuses: DataFrame, k: int = 100) -> DataFrame:
    """``(screen_name, retweets, rank)`` for the ``k`` authors with the highest totals, ties kept."""
    return top_k_with_ties(influential_users(statuses), "retweets", k)


def influential_users_by_hour(statuses: DataFrame) -> DataFrame:
    """``(hour, screen_name, statuses, retweets)``; a null hour is its own group."""
    return statuses.groupBy("hour", "screen_name").agg(
        F.count(F.lit(1)).alias("statuses"), _total_retweets().alias("retweets")
    )


def author_totals(statuses: DataFrame) -> DataFrame:
    """``(screen_name, statuses, retweets)``: statuses and their retweets per author."""
    return statuses.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("statuses"), _total_retweets().alias("retweets")
    )


def first_deliveries(statuses: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per integer status id (the smallest ``msg_id``) plus every id-less row.

    A row without an id gets a number of its own as second grouping key, so
    one pass serves both kinds and such rows never pile up in one group.
    """
    cols = [c for c in columns if c not in ("id", "msg_id")]
    own = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
    return (
        statuses.select("id", "msg_id", *cols, own.alias("own"))
        .groupBy("id", "own")
        .agg(F.min(F.struct("msg_id", *cols)).alias("first"))
        .select("id", "first.*")
    )


def influential_users_distinct(statuses: DataFrame) -> DataFrame:
    """``(screen_name, statuses, retweets)`` counting each status id once."""
    return author_totals(first_deliveries(statuses, ["screen_name", "retweet_count"]))


def author_activity(statuses: DataFrame) -> DataFrame:
    """Per author: statuses, distinct ids, first and last creation time, replies."""
    return statuses.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("event_time").alias("first_created"),
        F.max("event_time").alias("last_created"),
        F.count("in_reply_to_screen_name").alias("replies"),
    )


# ---------------------------------------------------------------- time


def statuses_per_hour(statuses: DataFrame) -> DataFrame:
    """``(hour, statuses, distinct_ids)`` including the null-hour row."""
    return statuses.groupBy("hour").agg(
        F.count(F.lit(1)).alias("statuses"), F.count_distinct("id").alias("distinct_ids")
    )


def status_languages_per_hour(statuses: DataFrame) -> DataFrame:
    """``(hour, lang, statuses, authors)``; unreadable hours and missing languages are groups too."""
    return statuses.groupBy("hour", "lang").agg(
        F.count(F.lit(1)).alias("statuses"), F.count_distinct("screen_name").alias("authors")
    )


def trending_hashtags(statuses: DataFrame, k: int = 10) -> DataFrame:
    """``(day, hashtag, uses, week_uses, growth, rank)``: the ``k`` fastest growing hashtags of each day.

    Growth compares the uses of a day, times seven, with those of the seven
    days before.  Uses are summed per day first, so a popular hashtag has one
    row per day in the comparison.
    """
    day = F.floor(F.unix_seconds("event_time") / 86400).cast("int")
    used = F.explode(F.filter("hashtags", lambda h: h.isNotNull())).alias("hashtag")
    daily = (
        statuses.where(F.col("event_time").isNotNull())
        .select(day.alias("day"), used)
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    week = Window.partitionBy("hashtag").orderBy("day").rangeBetween(-7, -1)
    grown = daily.withColumn("week_uses", F.coalesce(F.sum("uses").over(week), F.lit(0))).withColumn(
        "growth", 7 * F.col("uses") - F.col("week_uses")
    )
    return top_k_with_ties(grown, "growth", k, ["day"]).withColumn("day", F.date_from_unix_date("day"))


def late_arrivals(statuses: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """``(hour, statuses, late, max_delay_seconds)`` of statuses with a readable time."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    timed = statuses.where(F.col("event_time").isNotNull()).select("hour", delay.alias("delay_us"))
    out = timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count(F.when(F.col("delay_us") > late_after_seconds * MICROS_PER_SECOND, 1)).alias("late"),
        F.max("delay_us").alias("max_us"),
    )
    whole_seconds = (F.col("max_us") - F.pmod("max_us", F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND
    return out.select("hour", "statuses", "late", whole_seconds.cast("bigint").alias("max_delay_seconds"))


def duplicate_deliveries(statuses: DataFrame) -> DataFrame:
    """``(id, deliveries, first_msg_id, last_msg_id, identical)`` for ids delivered twice or more.

    Nearly every id occurs once, so the shuffle carries a digest of each
    message instead of its text; all deliveries are identical exactly when the
    least and greatest digest are equal.
    """
    return (
        statuses.where(F.col("id").isNotNull())
        .select("id", "msg_id", F.unhex(F.sha2("value", 256)).alias("digest"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("msg_id").alias("first_msg_id"),
            F.max("msg_id").alias("last_msg_id"),
            (F.min("digest") == F.max("digest")).alias("identical"),
        )
        .where(F.col("deliveries") >= 2)
    )


def deleted_statuses(messages: DataFrame) -> DataFrame:
    """``(id, screen_name, deleted_at, notices)`` for statuses that also have a deletion notice.

    ``messages`` is the parsed feed with all message kinds.  Each message
    gives a narrow row for the status that it is and one for the status that
    it deletes; one aggregation per id then sees both.
    """
    as_status = F.when(
        F.col("is_status") & F.col("id").isNotNull(),
        F.struct(
            "id", F.struct("msg_id", "screen_name").alias("first"), F.lit(None).cast("timestamp").alias("deleted_at"),
            F.lit(0).alias("notice"),
        ),
    )
    as_notice = F.when(
        F.col("is_object") & F.col("deleted_id").isNotNull(),
        F.struct(
            F.col("deleted_id").alias("id"), F.lit(None).alias("first"), F.col("received_at").alias("deleted_at"),
            F.lit(1).alias("notice"),
        ),
    )
    return (
        messages.select(F.inline(F.array_compact(F.array(as_status, as_notice))))
        .groupBy("id")
        .agg(
            F.min("first").alias("first"),
            F.min("deleted_at").alias("deleted_at"),
            F.sum("notice").alias("notices"),
        )
        .where(F.col("first").isNotNull() & (F.col("notices") > 0))
        .select("id", "first.screen_name", "deleted_at", "notices")
    )


# ---------------------------------------------------------------- messages


def feed_message_kinds(messages: DataFrame) -> DataFrame:
    """``(kind, messages)``: raw messages counted by kind."""
    return messages.select(message_kind().alias("kind")).groupBy("kind").agg(
        F.count(F.lit(1)).alias("messages")
    )


def feed_sample(statuses: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """``(msg_id, value)`` of statuses whose id falls in the repeatable MD5 sample."""
    return statuses.where(in_sample("id", fraction, seed)).select("msg_id", "value")


def keyword_match(text: Column | str, keywords: str | Iterable[str]) -> Column:
    """True when a whole-word run of the lower-cased text equals a keyword."""
    words = keyword_list(keywords)
    if not words:
        return F.lit(True)
    return F.arrays_overlap(word_runs(text), F.array(*[F.lit(w) for w in words]))


def feed_keyword_filter(statuses: DataFrame, keywords: str | Iterable[str] = "Ka, lo ") -> DataFrame:
    """``(msg_id, value)`` of statuses whose text holds any keyword as a whole word."""
    return statuses.where(F.coalesce(keyword_match("text", keywords), F.lit(False))).select(
        "msg_id", "value"
    )


def keyword_hour_counts(statuses: DataFrame, keywords: str | Iterable[str] = "ka, lo, sol") -> DataFrame:
    """``(hour, keyword, statuses)``: matching statuses per hour and keyword."""
    words = keyword_list(keywords)
    hits = F.array_intersect(word_runs("text"), F.array(*[F.lit(w) for w in words]))
    return (
        statuses.select("hour", F.explode(hits).alias("keyword"))
        .groupBy("hour", "keyword")
        .agg(F.count(F.lit(1)).alias("statuses"))
    )


def status_word_count(statuses: DataFrame) -> DataFrame:
    """``(word, count)``: tokens of the status texts, redeliveries included."""
    return (
        statuses.select(F.explode(tokens("text")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


# ---------------------------------------------------------------- entities


def _non_null(arr: str) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def hashtag_counts(statuses: DataFrame) -> DataFrame:
    """``(hashtag, uses, authors)``: uses of each hashtag text and distinct authors using it."""
    return (
        statuses.select("screen_name", F.explode(_non_null("hashtags")).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("screen_name").alias("authors"))
    )


def hashtag_reach(statuses: DataFrame) -> DataFrame:
    """``(hashtag, statuses, retweets, authors)`` over the statuses carrying each hashtag once."""
    return (
        statuses.select(
            "screen_name",
            "retweet_count",
            F.explode(F.array_distinct(_non_null("hashtags"))).alias("hashtag"),
        )
        .groupBy("hashtag")
        .agg(
            F.count(F.lit(1)).alias("statuses"),
            _total_retweets().alias("retweets"),
            F.count_distinct("screen_name").alias("authors"),
        )
    )


def top_hashtags_per_hour(statuses: DataFrame, k: int = 10) -> DataFrame:
    """``(hour, hashtag, uses, rank)``: the ``k`` most used hashtags of each hour, ties kept."""
    uses = (
        statuses.where(F.col("hour").isNotNull())
        .select("hour", F.explode(_non_null("hashtags")).alias("hashtag"))
        .groupBy("hour", "hashtag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    return top_k_with_ties(uses, "uses", k, partition_by=["hour"])


def hashtag_pairs(statuses: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, statuses)``: statuses holding both of two different hashtags.

    Each status contributes the pairs of its own sorted distinct hashtags,
    so the work per status is bounded by the length of one status.
    """
    tags = F.array_sort(F.array_distinct(_non_null("hashtags")))
    pairs = F.flatten(
        F.transform(
            "_tags",
            lambda a, i: F.transform(
                F.filter("_tags", lambda b, j: j > i), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    return (
        statuses.select(tags.alias("_tags"))
        .where(F.size("_tags") >= 2)
        .select(F.inline(pairs))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("statuses"))
    )


def mention_counts(statuses: DataFrame) -> DataFrame:
    """``(screen_name, mentions, authors)`` for every mentioned name."""
    return (
        statuses.select(
            F.col("screen_name").alias("author"), F.explode(_non_null("mentions")).alias("screen_name")
        )
        .groupBy("screen_name")
        .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("author").alias("authors"))
    )


def url_counts(statuses: DataFrame) -> DataFrame:
    """``(url, shares, authors)`` for every kept expanded URL."""
    return (
        statuses.select("screen_name", F.explode(kept_urls()).alias("url"))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("shares"), F.count_distinct("screen_name").alias("authors"))
    )


# The host ends at the first of these characters after the "://".
_HOST_END = r"[/?#:]"


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL, or null when it has no ``://`` or an empty host.

    The host is the text after the first ``://`` up to the next ``/``,
    ``?``, ``#`` or ``:``.
    """
    after_scheme = F.element_at(F.split(url, "://", 2), 2)
    host = F.element_at(F.split(after_scheme, _HOST_END, 2), 1)
    return F.when(url.contains("://") & (host != ""), F.lower(host))


def url_domains(statuses: DataFrame) -> DataFrame:
    """``(host, shares)``: URL shares per host name."""
    return (
        statuses.select(F.explode(kept_urls()).alias("url"))
        .select(url_host(F.trim("url")).alias("host"))
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("shares"))
    )


def url_users(statuses: DataFrame) -> DataFrame:
    """``(url, screen_name, statuses)``: statuses by each author carrying each URL."""
    return (
        statuses.select("screen_name", F.explode(F.array_distinct(kept_urls())).alias("url"))
        .groupBy("url", "screen_name")
        .agg(F.count(F.lit(1)).alias("statuses"))
    )


# ---------------------------------------------------------------- approximate


def approx_distinct_authors_per_hour(statuses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(hour, authors)``: HyperLogLog++ estimate of distinct authors per hour."""
    return (
        statuses.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.approx_count_distinct("screen_name", rsd).alias("authors"))
    )


def approx_retweet_quantiles(statuses: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``(hour, n, p50, p90, p99)`` from a per-hour quantile sketch of retweet counts.

    ``percentile_approx`` keeps a bounded summary per hour whose rank error
    is at most ``1 / accuracy`` of the hour's count.
    """
    q = F.percentile_approx("retweet_count", [0.5, 0.9, 0.99], accuracy)
    return (
        statuses.where(F.col("hour").isNotNull() & F.col("retweet_count").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "hour",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_hashtags(statuses: DataFrame, support: float = 0.01) -> DataFrame:
    """``(hashtag, uses)`` for hashtags holding at least ``support`` of all hashtag uses.

    Counts are exact, taken with a map-side-combined aggregate whose memory
    per task is bounded by Spark's spilling hash aggregation; the total of
    all uses comes from a scalar subquery over the same counts.
    """
    counts = (
        statuses.select(F.explode(_non_null("hashtags")).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    total = counts.agg(F.sum("uses")).scalar()
    return counts.where(F.col("uses") >= total * F.lit(support))
