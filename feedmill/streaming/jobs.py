"""Runnable streaming jobs: landing folder in, archive or table out.

Every job takes the landing folder it reads, the place it writes and a
checkpoint folder, and returns the started ``StreamingQuery``.  With
``available_now=True`` a job processes everything that has landed and
stops, which is how backfills and scheduled catch-up runs use them; run
it again with the same checkpoint and it continues where it stopped.

The ``final_*`` readers give the result a job has produced so far.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.plans.jobs import read_archive
from feedmill.sources.snapshots import SnapshotTable, make_folder
from feedmill.streaming import aggregates as agg
from feedmill.streaming import archive, lifetimes
from feedmill.streaming.sources import feed_stream, text_stream


def _statuses(
    spark: SparkSession, landing_path: str, max_files: int | None, *columns: str
) -> DataFrame:
    return archive.status_filter(feed_stream(spark, landing_path, max_files), columns or None)


def status_hourly_archive(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    max_records_per_file: int = 10000,
    interval: str = "600 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Archive every status of the feed, unchanged, under its creation hour."""
    stamped = archive.stamp_event_time(_statuses(spark, landing_path, max_files_per_trigger, "event_time"))
    return archive.hourly_archive(
        stamped, archive_path, checkpoint_path, max_records_per_file, interval, available_now
    )


def keyword_archive(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    checkpoint_path: str,
    keywords: str | Iterable[str],
    available_now: bool = False,
    max_records_per_file: int = 10000,
    interval: str = "600 seconds",
) -> StreamingQuery:
    """Archive by hour only the statuses whose text holds one of ``keywords``."""
    kept = archive.keyword_filter(_statuses(spark, landing_path, None, "event_time", "text"), keywords)
    return archive.hourly_archive(
        archive.stamp_event_time(kept), archive_path, checkpoint_path, max_records_per_file, interval, available_now
    )


def sample_archive(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    checkpoint_path: str,
    fraction: float = 0.1,
    seed: int = 42,
    available_now: bool = False,
    max_records_per_file: int = 10000,
    interval: str = "600 seconds",
) -> StreamingQuery:
    """Archive by hour a repeatable sample of the statuses, chosen by status id."""
    kept = archive.sample_filter(_statuses(spark, landing_path, None, "event_time", "id"), fraction, seed)
    return archive.hourly_archive(
        archive.stamp_event_time(kept), archive_path, checkpoint_path, max_records_per_file, interval, available_now
    )


def word_count(
    spark: SparkSession, landing_path: str, table_root: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Running word count of landing text files, kept as a complete table."""
    result = agg.running_word_count(text_stream(spark, landing_path))
    return agg.totals_to_snapshots(result, "word", table_root, checkpoint_path, available_now)


def influential_users(
    spark: SparkSession, landing_path: str, table_root: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Running retweet totals per author of the live feed, kept as a complete table."""
    result = agg.running_influential_users(_statuses(spark, landing_path, None, "screen_name", "retweet_count"))
    return agg.totals_to_snapshots(result, "screen_name", table_root, checkpoint_path, available_now)


def item_quantity(
    spark: SparkSession, landing_path: str, table_root: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Running total quantity per item of landing order files, kept as a complete table."""
    result = agg.running_item_quantity(text_stream(spark, landing_path))
    return agg.totals_to_snapshots(result, "item_id", table_root, checkpoint_path, available_now)


def final_totals(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """Complete result so far of a job that keeps running totals."""
    return SnapshotTable(spark, table_root, schema, []).read()


def statuses_per_hour(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    allowance: str = "4 days",
) -> StreamingQuery:
    """Status counts per event hour, each hour appended once its allowance has passed."""
    result = agg.hourly_status_counts(_statuses(spark, landing_path, None, "event_time"), allowance)
    return agg.append_to_parquet(result, output_path, checkpoint_path, available_now)


def hashtag_hour_counts(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    allowance: str = "4 days",
) -> StreamingQuery:
    """Hashtag uses per event hour, each hour appended once its allowance has passed."""
    result = agg.hourly_hashtag_counts(_statuses(spark, landing_path, None, "event_time", "hashtags"), allowance)
    return agg.append_to_parquet(result, output_path, checkpoint_path, available_now)


def final_hourly(spark: SparkSession, output_path: str, checkpoint_path: str) -> DataFrame:
    """Hours already appended plus those still open, for a stopped job at end of input."""
    emitted = spark.read.parquet(output_path)
    still_open = agg.open_groups(spark, checkpoint_path).toDF(*emitted.columns)
    return emitted.unionByName(still_open)


def dedup_statuses(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    redelivery_window_seconds: int = 3600,
) -> StreamingQuery:
    """Pass each status id on once, at its first delivery, into ``output_path``.

    The ids already passed on are kept next to the checkpoint, in
    ``<checkpoint_path>/seen``.
    """
    rows = _statuses(spark, landing_path, None, "id")
    return agg.first_deliveries_to_folder(
        rows, output_path, f"{checkpoint_path}/seen", checkpoint_path, redelivery_window_seconds, available_now
    )


def final_first_deliveries(spark: SparkSession, output_path: str) -> DataFrame:
    """Statuses passed on so far by ``dedup_statuses``."""
    return agg.read_first_deliveries(spark, output_path)


def deletion_delay(
    spark: SparkSession, landing_path: str, table_root: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Find out how long deleted statuses lived, while statuses and notices arrive."""
    feeds = [feed_stream(spark, landing_path) for _ in range(2)]
    return lifetimes.lifetimes_to_table(lifetimes.status_and_notice_pairs(*feeds), table_root, checkpoint_path, available_now)


def author_sessions(
    spark: SparkSession, deliveries_path: str, output_path: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Sessions of each author among the statuses that ``dedup_statuses`` has passed on to ``deliveries_path``."""
    make_folder(spark, deliveries_path)
    passed_on = spark.readStream.schema("id bigint, msg_id bigint, value string, batch string").parquet(deliveries_path)
    rows = archive.status_filter(passed_on.where(F.col("id").isNotNull()).select("value"), ["screen_name", "event_time"])
    return agg.append_to_parquet(lifetimes.author_sessions(rows), output_path, checkpoint_path, available_now)


def final_sessions(spark: SparkSession, output_path: str, checkpoint_path: str) -> DataFrame:
    """Sessions already closed plus those still open, for a stopped job at end of input."""
    return spark.read.parquet(output_path).unionByName(lifetimes.open_sessions(spark, checkpoint_path))


def word_count_upsert(
    spark: SparkSession, landing_path: str, table_root: str, checkpoint_path: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the keyed table's word counts current while text files land."""
    return agg.word_count_upserts(text_stream(spark, landing_path), table_root, checkpoint_path, available_now)


def final_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Every message committed to an hourly archive, with its folder values."""
    return read_archive(spark, archive_path)
