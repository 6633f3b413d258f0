"""Batch reports over the stored tables, one function per report.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing runs until the caller writes or collects
it.  They are thin compositions of a reader from ``feedmill.sources`` and
an operator from ``feedmill.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import utc_day
from feedmill.operators import contacts, feed_stats, graph, orders, threads, words
from feedmill.operators import entities as ent
from feedmill.operators.ranking import top_k_with_ties
from feedmill.plans.jobs import write_status_table
from feedmill.plans.workspace import new_run_dir
from feedmill.sources.feed import parse_feed, statuses
from feedmill.sources import orders as order_source
from feedmill.sources.tables import (
    KEYED_CELLS,
    ORDER_FILES,
    STATUS_FEED,
    TEXT_LINES,
    read_table,
)


def feed_statuses(spark: SparkSession, table_dir: str, *columns: str) -> DataFrame:
    """Status rows of the stored feed with the parsed ``columns`` (all when none are named)."""
    return statuses(read_table(spark, table_dir, STATUS_FEED), columns=columns or None)


def feed_messages(spark: SparkSession, table_dir: str, *columns: str) -> DataFrame:
    """Every message of the stored feed with the parsed ``columns`` (all when none are named)."""
    return parse_feed(read_table(spark, table_dir, STATUS_FEED), columns=columns or None)


def text_lines(spark: SparkSession, table_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, table_dir, TEXT_LINES, columns or ["value"])


def order_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parsed order lines with their ``line_id``.

    Splitting a line at commas is cheap, so a narrow scan is not spread
    first: the extra shuffle would cost more than it saves.
    """
    raw = read_table(spark, table_dir, ORDER_FILES, ["line_id", "line"], spread_scan=False)
    return order_source.parse_order_lines(raw, "line", keep=["line_id"])


def keyed_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, KEYED_CELLS, spread_scan=False)


# ------------------------------------------------------------ text lines


def word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return words.word_count(text_lines(spark, table_dir))


def merge_partial_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word counts per UTC landing day, merged into one total per word."""
    lines = text_lines(spark, table_dir, ["landed_at", "value"])
    partials = words.word_count_by(lines, utc_day("landed_at"), "day")
    return words.merge_partial_counts(partials)


def word_file_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    return words.word_file_frequency(text_lines(spark, table_dir, ["file_name", "value"]))


def words_per_file(spark: SparkSession, table_dir: str) -> DataFrame:
    return words.words_per_file(text_lines(spark, table_dir, ["file_name", "landed_at", "value"]))


def top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    return words.top_words(text_lines(spark, table_dir), 100)


def file_keywords(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most characteristic words of each file."""
    return words.file_keywords(text_lines(spark, table_dir, ["file_name", "value"]), 10)


def approx_distinct_words(spark: SparkSession, table_dir: str) -> DataFrame:
    return words.approx_distinct_words(text_lines(spark, table_dir))


# ------------------------------------------------------------ orders


def parse_order_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw order lines split into their four positional string fields."""
    return order_lines(spark, table_dir)


def item_quantity(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.item_quantity(order_lines(spark, table_dir))


def group_order_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.group_order_rows(order_lines(spark, table_dir))


def customer_quantity(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.customer_quantity(order_lines(spark, table_dir))


def item_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.item_revenue(order_lines(spark, table_dir))


def top_items(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.top_items(order_lines(spark, table_dir), 10)


def customer_items(spark: SparkSession, table_dir: str) -> DataFrame:
    return orders.customer_items(order_lines(spark, table_dir))


def order_file_checks(spark: SparkSession, table_dir: str) -> DataFrame:
    raw = read_table(spark, table_dir, ORDER_FILES, ["file_name", "line"], spread_scan=False)
    return orders.order_file_checks(raw)


# ------------------------------------------------------------ feed


def parse_statuses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the typed status table and return it as read back."""
    feed = read_table(spark, table_dir, STATUS_FEED)
    return write_status_table(spark, feed, new_run_dir(spark, "statuses")).select(
        "msg_id",
        "id",
        F.col("event_time").alias("created_at"),
        "text",
        "retweet_count",
        "in_reply_to_screen_name",
        "screen_name",
        "hashtags",
        "urls",
        "mentions",
    )


def feed_message_kinds(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_messages(spark, table_dir, "has_delete", "has_limit", "has_scrub_geo", "has_warning")
    return feed_stats.feed_message_kinds(rows)


def influential_users(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "screen_name", "retweet_count")
    return feed_stats.influential_users(rows)


def influential_users_top_k(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "screen_name", "retweet_count")
    return feed_stats.influential_users_top_k(rows, 100)


def influential_users_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "hour", "screen_name", "retweet_count")
    return feed_stats.influential_users_by_hour(rows)


def influential_users_distinct(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "id", "screen_name", "retweet_count")
    return feed_stats.influential_users_distinct(rows)


def retweeted_authors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Retweets in the feed credited to the original authors."""
    rows = feed_statuses(spark, table_dir, "screen_name", "retweeted_author")
    return feed_stats.retweeted_authors(rows)


def author_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "id", "screen_name", "event_time", "in_reply_to_screen_name")
    return feed_stats.author_activity(rows)


def statuses_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.statuses_per_hour(feed_statuses(spark, table_dir, "id", "hour"))


def status_languages_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Statuses and distinct authors per language tag and event hour."""
    return feed_stats.status_languages_per_hour(feed_statuses(spark, table_dir, "hour", "lang", "screen_name"))


def trending_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten hashtags of each day whose use grew most against the week before."""
    return feed_stats.trending_hashtags(feed_statuses(spark, table_dir, "event_time", "hashtags"))


def late_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.late_arrivals(feed_statuses(spark, table_dir, "event_time", "hour"))


def duplicate_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.duplicate_deliveries(feed_statuses(spark, table_dir, "id"))


def deleted_statuses(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_messages(spark, table_dir, "id", "screen_name", "deleted_id")
    return feed_stats.deleted_statuses(rows)


def feed_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.feed_sample(feed_statuses(spark, table_dir, "id"), 0.1, 42)


def feed_keyword_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.feed_keyword_filter(feed_statuses(spark, table_dir, "text"), "Ka, lo ")


def keyword_hour_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "hour", "text")
    return feed_stats.keyword_hour_counts(rows, "ka, lo, sol")


def status_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.status_word_count(feed_statuses(spark, table_dir, "text"))


def status_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    return ent.status_urls(feed_statuses(spark, table_dir, "id", "screen_name", "urls"))


def text_with_urls(spark: SparkSession, table_dir: str) -> DataFrame:
    return ent.text_with_urls(feed_statuses(spark, table_dir, "id", "text", "urls"))


def status_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    return ent.status_hashtags(feed_statuses(spark, table_dir, "id", "screen_name", "hashtags"))


def status_mentions(spark: SparkSession, table_dir: str) -> DataFrame:
    return ent.status_mentions(feed_statuses(spark, table_dir, "id", "screen_name", "mentions"))


def status_digest(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "id", "screen_name", "mentions", "in_reply_to_screen_name", "text")
    return ent.status_digest(rows)


def hashtag_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.hashtag_counts(feed_statuses(spark, table_dir, "screen_name", "hashtags"))


def hashtag_reach(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "screen_name", "retweet_count", "hashtags")
    return feed_stats.hashtag_reach(rows)


def top_hashtags_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.top_hashtags_per_hour(feed_statuses(spark, table_dir, "hour", "hashtags"), 10)


def hashtag_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.hashtag_pairs(feed_statuses(spark, table_dir, "hashtags"))


def mention_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.mention_counts(feed_statuses(spark, table_dir, "screen_name", "mentions"))


def url_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.url_counts(feed_statuses(spark, table_dir, "screen_name", "urls"))


def url_domains(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.url_domains(feed_statuses(spark, table_dir, "urls"))


def url_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.url_users(feed_statuses(spark, table_dir, "screen_name", "urls"))


def approx_distinct_authors_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "hour", "screen_name")
    return feed_stats.approx_distinct_authors_per_hour(rows)


def approx_retweet_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "hour", "retweet_count")
    return feed_stats.approx_retweet_quantiles(rows)


def approx_top_hashtags(spark: SparkSession, table_dir: str) -> DataFrame:
    return feed_stats.approx_top_hashtags(feed_statuses(spark, table_dir, "hashtags"))


# ------------------------------------------------------------ graph


def mention_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    return graph.mention_edges(feed_statuses(spark, table_dir, "screen_name", "mentions"))


def reply_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "screen_name", "in_reply_to_screen_name")
    return graph.reply_edges(rows)


def mutual_mentions(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = feed_statuses(spark, table_dir, "screen_name", "mentions")
    return graph.mutual_mentions(graph.mention_edges(rows))


def mention_reach_two_hops(spark: SparkSession, table_dir: str) -> DataFrame:
    return graph.mention_reach_two_hops(feed_statuses(spark, table_dir, "screen_name", "mentions"))


def mention_reach_two_hops_top_k(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 100 authors who reach the most distinct users within two mention hops."""
    return graph.mention_reach_two_hops_top_k(feed_statuses(spark, table_dir, "screen_name", "mentions"), 100)


def approx_mention_reach_two_hops(spark: SparkSession, table_dir: str) -> DataFrame:
    """Two-hop mention reach per author from unioned sketches; needs a reliable checkpoint folder."""
    rows = feed_statuses(spark, table_dir, "screen_name", "mentions")
    return graph.approx_mention_reach_two_hops(rows)


def mention_pagerank(spark: SparkSession, table_dir: str) -> DataFrame:
    """PageRank of the mention graph; needs a reliable checkpoint folder on the session."""
    return graph.mention_pagerank(feed_statuses(spark, table_dir, "screen_name", "mentions"))


def conversation_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Connected users; needs a reliable checkpoint folder on the session."""
    rows = feed_statuses(spark, table_dir, "screen_name", "mentions", "in_reply_to_screen_name")
    return graph.conversation_components(rows)


def reply_threads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Conversations of statuses that reply to one another."""
    rows = feed_statuses(spark, table_dir, "id", "in_reply_to_status_id", "screen_name", "event_time")
    return graph.reply_threads(rows)


def hashtag_communities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hashtag topics from co-occurrence; needs a reliable checkpoint folder on the session."""
    return graph.hashtag_communities(feed_statuses(spark, table_dir, "hashtags"))


def mention_triangles(spark: SparkSession, table_dir: str) -> DataFrame:
    """How tightly each user's contacts know one another."""
    return contacts.mention_triangles(feed_statuses(spark, table_dir, "screen_name", "mentions"))


def mention_cores(spark: SparkSession, table_dir: str) -> DataFrame:
    """How deep each user sits in the dense centre of the mention graph."""
    return contacts.mention_cores(feed_statuses(spark, table_dir, "screen_name", "mentions"))


def reply_depth(spark: SparkSession, table_dir: str) -> DataFrame:
    """Size, depth and branching of every conversation of replies."""
    return threads.reply_depth(feed_statuses(spark, table_dir, "id", "in_reply_to_status_id"))


def item_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sets of three or more items that the same customers order."""
    return orders.item_sets(order_lines(spark, table_dir))
