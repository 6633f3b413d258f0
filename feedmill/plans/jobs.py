"""Jobs that read input, compute a result and write it somewhere.

Each job takes its input locations and output location as arguments and
returns the written result read back, so a caller can check or reuse it.
Outputs are never written over silently: plain result folders must not
exist yet, keyed tables get a new snapshot version, and the two layouts
that are meant to be refreshed piecewise (time slots and hourly archive
folders) replace only the partitions the run produces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.numbers import decimal_or_null
from feedmill.functions.times import slot_start, utc_parts
from feedmill.operators import feed_stats, keyed, orders, words
from feedmill.plans.workspace import RunFolder
from feedmill.sources.feed import parse_feed, statuses
from feedmill.sources.files import delimited_scan, read_tsv, text_scan, tsv_sink
from feedmill.sources.orders import ORDER_FIELDS, parse_order_lines, without_carriage_return
from feedmill.sources.snapshots import SnapshotTable, path_exists

ARCHIVE_PARTITIONS = ["year", "month", "day", "hour"]


def epoch_seconds(instant: dt.datetime) -> int:
    """Epoch seconds of an instant; a naive datetime is taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return int(instant.timestamp())


# ------------------------------------------------------------ tab-separated results


def word_count_files(spark: SparkSession, input_paths: str | Sequence[str], output_path: str) -> DataFrame:
    """Count the words of plain text files and write ``word<TAB>count`` lines."""
    counts = words.word_count(text_scan(spark, input_paths))
    tsv_sink(counts, output_path)
    return read_tsv(spark, output_path, [("word", "string"), ("count", "bigint")])


def influential_users(spark: SparkSession, feed: DataFrame, output_path: str) -> DataFrame:
    """Total retweets per author of a raw feed, written as ``screen_name<TAB>retweets`` lines.

    ``feed`` holds raw messages in a ``value`` column; anything that is not
    a status is skipped.
    """
    totals = feed_stats.influential_users(statuses(feed, columns=["screen_name", "retweet_count"]))
    tsv_sink(totals, output_path)
    return read_tsv(spark, output_path, [("screen_name", "string"), ("retweets", "bigint")])


def item_quantity(spark: SparkSession, input_paths: str | Sequence[str], output_path: str) -> DataFrame:
    """Total quantity per item of headerless comma-separated order files, as ``item<TAB>total`` lines.

    Lines are read whole (only line feeds end a line) and split with the
    order-line rules, so a trailing carriage return, quotes and short or
    long lines are handled exactly as in ``parse_order_lines``.
    """
    paths = [input_paths] if isinstance(input_paths, str) else list(input_paths)
    lines = spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")
    totals = orders.item_quantity(parse_order_lines(lines))
    tsv_sink(totals, output_path)
    return read_tsv(spark, output_path, [("item_id", "string"), ("total_quantity", "double")])


def items_bought_together(spark: SparkSession, input_paths: str | Sequence[str]) -> DataFrame:
    """Pairs of items with common customers, from headerless comma-separated order files."""
    return orders.items_bought_together(delimited_scan(spark, input_paths, ORDER_FIELDS))


def keyed_counts_export(spark: SparkSession, cells: DataFrame, output_path: str) -> DataFrame:
    """Readable word counts of a keyed table, written as ``word<TAB>count`` lines."""
    tsv_sink(keyed.stored_counts(cells), output_path)
    return read_tsv(spark, output_path, [("word", "string"), ("count", "bigint")])


# ------------------------------------------------------------ typed status table

STATUS_TABLE_COLUMNS = [
    "msg_id",
    "received_at",
    "value",
    "id",
    "event_time",
    "hour",
    "text",
    "retweet_count",
    "in_reply_to_screen_name",
    "screen_name",
    "hashtags",
    "urls",
    "mentions",
    "retweeted_author",
]


def write_status_table(spark: SparkSession, feed: DataFrame, output_path: str) -> DataFrame:
    """Parse the raw feed once into a typed Parquet table of statuses, by UTC arrival day.

    Every report operator takes a DataFrame of statuses, so running many
    reports over this table instead of the raw feed replaces a JSON parse
    per report with a columnar scan of only the columns each one needs.
    The table is partitioned by the day the messages arrived, so daily
    loads append new folders and reports over a period read only its days.
    """
    parsed = statuses(feed, columns=[c for c in STATUS_TABLE_COLUMNS if c not in feed.columns])
    secs = F.unix_seconds("received_at")
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int")).cast("string")
    (
        parsed.select(*STATUS_TABLE_COLUMNS, day.alias("arrival_day"))
        .hint("rebalance", "arrival_day")
        .write.mode("errorifexists")
        .partitionBy("arrival_day")
        .parquet(output_path)
    )
    return spark.read.parquet(output_path)


MERGED_COLUMNS = ["screen_name", "event_time", "text", "retweet_count", "hashtags"]


def merge_status_feeds(spark: SparkSession, feeds: Sequence[tuple[str, DataFrame]], output_path: str) -> DataFrame:
    """One typed row per status id from several raw feeds, each in its newest version.

    ``feeds`` names the feeds; of versions that arrived at the same time, the
    one of the feed named first counts, then the greatest ``msg_id``.  The
    table goes to ``statuses`` under ``output_path``; messages that are neither a usable
    status nor a notice go to ``rejected`` as received, with their feed.
    """
    messages = reduce(
        DataFrame.unionByName,
        [
            feed.select("msg_id", "received_at", "value", F.lit(name).alias("feed"), F.lit(-i).alias("priority"))
            for i, (name, feed) in enumerate(feeds)
        ],
    )
    parsed = parse_feed(messages, columns=["id", *MERGED_COLUMNS])
    rejected = F.coalesce(~F.col("is_object") | (F.col("is_status") & F.col("id").isNull()), F.lit(True))
    usable = F.col("is_status") & F.col("id").isNotNull()
    # parsed once for both tables; only rejected messages keep their text
    rows = RunFolder(spark, "merged_feeds").store(
        parsed.where(usable | rejected).withColumn("value", F.when(rejected, F.col("value"))).withColumn("rejected", rejected)
    )
    (
        rows.where(~F.col("rejected"))
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*MERGED_COLUMNS), F.struct("received_at", "priority", "msg_id")).alias("newest"),
            F.count(F.lit(1)).alias("deliveries"),
            F.size(F.collect_set("priority")).alias("feeds"),
        )
        .select("id", "newest.*", "deliveries", "feeds")
        .withColumnRenamed("event_time", "created_at")
        .write.parquet(f"{output_path}/statuses")
    )
    rows.where("rejected").select("feed", "msg_id", "value").write.parquet(f"{output_path}/rejected")
    return spark.read.parquet(f"{output_path}/statuses")


# ------------------------------------------------------------ keyed table


def import_cells(spark: SparkSession, cells: DataFrame, table_root: str, buckets: int = 1) -> None:
    """Create a keyed table from existing cells; exact copies are merged.

    Tables that a stream keeps current should have several ``buckets``.
    """
    clean = keyed.distinct_cells(
        cells.select(*keyed.CELL_KEYS, "value", F.col("written_at").cast("timestamp").alias("written_at"))
    )
    keyed.check_update(clean)
    SnapshotTable(spark, table_root, keyed.CELL_SCHEMA, keyed.CELL_KEYS, buckets).merge(clean, lambda stored, new: new)


def read_cells(spark: SparkSession, table_root: str) -> DataFrame:
    """All cells of a keyed table."""
    return SnapshotTable(spark, table_root, keyed.CELL_SCHEMA, keyed.CELL_KEYS).read()


def upsert_into(spark: SparkSession, updates: DataFrame, table_root: str) -> DataFrame:
    """Replace or insert the cells of ``updates`` as a new version of the keyed table.

    The update is validated first (no null or repeated cell keys); it is
    persisted for the check and the write so that computing it (a word
    count over all text, say) happens once.  Until the new version is complete
    readers keep seeing the previous one.
    """
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keyed.check_update(updates)
        SnapshotTable(spark, table_root, keyed.CELL_SCHEMA, keyed.CELL_KEYS).merge(updates, keyed.upsert_cells)
    finally:
        updates.unpersist()
    return read_cells(spark, table_root)


def word_count_table_upsert(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Store each word's count of ``lines.value`` in the keyed table, replacing older counts."""
    cells = keyed.count_cells(words.word_count(lines))
    return upsert_into(spark, cells, table_root).select(*keyed.CELL_KEYS, "value")


# ------------------------------------------------------------ word index


def _index_part(word: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(parts)).cast("int")


def write_word_index(spark: SparkSession, lines: DataFrame, output_path: str, parts: int = 64) -> DataFrame:
    """Write an index of ``(file_name, line_no, value)`` lines by word, and return it read back.

    Words lie in ``parts`` folders by their hash and are sorted within, so a lookup
    opens one folder and reads only the blocks around its word.
    """
    (
        words.word_index(lines)
        .withColumn("part", _index_part(F.col("word"), parts))
        .repartition("part")
        .sortWithinPartitions("part", "word")
        .write.partitionBy("part")
        .parquet(output_path)
    )
    return spark.read.schema(f"{_INDEX_SCHEMA}, part int").parquet(output_path).drop("part")


_INDEX_SCHEMA = "word string, file_name string, count bigint, lines array<int>"


def look_up_word(spark: SparkSession, index_path: str, word: str, parts: int = 64) -> DataFrame:
    """``(file_name, count, lines)`` of one word, from an index written with as many ``parts``."""
    index = spark.read.schema(f"{_INDEX_SCHEMA}, part int").parquet(index_path)
    place = F.col("part") == _index_part(F.lit(word), parts)
    return index.where(place & (F.col("word") == word)).select("file_name", "count", "lines")


# ------------------------------------------------------------ order table

ORDER_TABLE_SCHEMA = (
    "file_name string, line_no int, customer_id string, item_id string, quantity double, price_per_item double"
)
UNUSABLE_SCHEMA = "file_name string, line_no int, line string"
_LINE_KEYS = ["file_name", "line_no"]


def load_order_table(spark: SparkSession, lines: DataFrame, output_path: str) -> DataFrame:
    """Add landed order lines to a typed table and return the whole table.

    ``lines`` has ``line_id``, ``file_name``, ``line_no`` and ``line``.  Of a line that was
    sent several times the greatest ``line_id`` counts, and a later load replaces what
    earlier ones had in the same place, so loading a file again doubles nothing.
    Usable lines go to ``orders`` under ``output_path`` and others unchanged to
    ``unusable``; empty lines are dropped.
    """
    newest = lines.groupBy(*_LINE_KEYS).agg(F.max_by("line", "line_id").alias("line"))
    clean = without_carriage_return(F.col("line"))
    fields = F.split(clean, ",", -1)
    quantity, price = decimal_or_null(F.get(fields, 2)), decimal_or_null(F.get(fields, 3))
    filled = (F.get(fields, 0) != "") & (F.get(fields, 1) != "") & quantity.isNotNull() & price.isNotNull()
    usable = F.coalesce((F.size(fields) == 4) & filled, F.lit(False))
    typed = [F.get(fields, 0).alias("customer_id"), F.get(fields, 1).alias("item_id"), quantity.alias("quantity"), price.alias("price_per_item")]
    loaded = RunFolder(spark, "order_lines").store(newest.select(*_LINE_KEYS, "line", usable.alias("usable"), (clean == "").alias("empty"), *typed))
    for name, schema, mine in (
        ("orders", ORDER_TABLE_SCHEMA, F.col("usable")),
        ("unusable", UNUSABLE_SCHEMA, ~F.col("usable") & ~F.col("empty")),
    ):
        table = SnapshotTable(spark, f"{output_path}/{name}", schema, _LINE_KEYS, buckets=16)
        table.merge(
            loaded,
            lambda stored, new, mine=mine: stored.join(new, _LINE_KEYS, "left_anti").unionByName(
                new.where(mine).select(*stored.columns)
            ),
        )
    return SnapshotTable(spark, f"{output_path}/orders", ORDER_TABLE_SCHEMA, _LINE_KEYS).read()


# ------------------------------------------------------------ time slots


def scheduled_word_count(
    spark: SparkSession,
    lines: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    output_path: str,
    minutes: int = 60,
) -> DataFrame:
    """Word counts per fixed-length slot of landing time in ``[start, end)``.

    ``lines`` has ``landed_at`` and ``value``; the range condition is on
    the raw column, so a Parquet scan pushes it down and skips row groups
    outside the range.  Slots are aligned to ``start``.  Counts are combined map side per (slot, word); the
    ``rebalance`` hint then gathers each slot into few tasks (splitting a
    very busy slot) so every slot folder gets few files.  Results are
    written partitioned by the slot's epoch second, overwriting only the
    slots this run produces, so rerunning one slot leaves the others as
    they were.  Returns the run's slots read back.
    """
    start_s = epoch_seconds(start)
    end_s = epoch_seconds(end)
    slot_s = minutes * 60
    lo = dt.datetime.fromtimestamp(start_s, dt.timezone.utc)
    hi = dt.datetime.fromtimestamp(end_s, dt.timezone.utc)
    in_range = lines.where((F.col("landed_at") >= F.lit(lo)) & (F.col("landed_at") < F.lit(hi)))
    counts = words.word_count_by(in_range, slot_start("landed_at", start_s, slot_s), "slot")
    (
        counts.select("word", "count", F.unix_seconds("slot").alias("slot_epoch"))
        .hint("rebalance", "slot_epoch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot_epoch")
        .parquet(output_path)
    )
    return read_slots(spark, output_path, start, end)


def read_slots(spark: SparkSession, output_path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``(slot, word, count)`` of the stored slots starting in ``[start, end)``."""
    stored = spark.read.schema("word string, count bigint, slot_epoch bigint").parquet(output_path)
    return stored.where(
        (F.col("slot_epoch") >= epoch_seconds(start)) & (F.col("slot_epoch") < epoch_seconds(end))
    ).select(F.timestamp_seconds("slot_epoch").alias("slot"), "word", "count")


# ------------------------------------------------------------ hourly archive


def archive_layout(status_rows: DataFrame) -> DataFrame:
    """``value`` plus zero-padded UTC ``year/month/day/hour`` folder values of each status.

    A status whose creation time is unreadable gets null in all four,
    which Spark files under its default (null) partition.
    """
    return status_rows.select("value", *_folder_values(utc_parts("event_time")))


def _folder_values(parts: dict[str, Column]) -> list[Column]:
    return [F.lpad(parts[c].cast("string"), 4 if c == "year" else 2, "0").alias(c) for c in ARCHIVE_PARTITIONS]


def write_archive(
    laid_out: DataFrame, archive_path: str, max_records_per_file: int, load: str | None = None
) -> None:
    """Write laid-out messages as text lines into their hour folders.

    With ``load`` they go to a ``load=`` subfolder of each hour, and only the
    earlier subfolders of that name are replaced; without it the hour folders
    are replaced whole, subfolders included.  The ``rebalance`` hint lets
    adaptive execution split a very busy hour over several tasks and merge
    quiet ones; files are rolled after ``max_records_per_file`` lines.
    """
    rows = laid_out if load is None else laid_out.withColumn("load", F.lit(load))
    (
        rows.hint("rebalance", *ARCHIVE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("lineSep", "\n")
        .partitionBy(*ARCHIVE_PARTITIONS, *([] if load is None else ["load"]))
        .text(archive_path)
    )


def archive_backfill(
    spark: SparkSession,
    feed: DataFrame,
    archive_path: str,
    max_records_per_file: int = 10000,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild hourly archive folders in one batch from stored raw messages.

    Statuses are written unchanged as text lines under
    ``year=/month=/day=/hour=`` folders.  Only the hour folders this batch
    produces are replaced, so a rerun gives the same archive rather than a
    doubled one.  ``start`` and ``end`` (excluded) restrict it to event times
    in between, and then statuses of unreadable time are left alone.

    The archive may be one that a stream adds to.  Stop the stream first, when
    it has archived all of ``feed``: a message that it only takes up
    afterwards would be archived twice.
    """
    rows = statuses(feed, columns=["event_time"])
    if start is not None:
        rows = rows.where(F.unix_seconds("event_time") >= epoch_seconds(start))
    if end is not None:
        rows = rows.where(F.unix_seconds("event_time") < epoch_seconds(end))
    write_archive(archive_layout(rows), archive_path, max_records_per_file)
    return read_archive(spark, archive_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """``(value, year, month, day, hour)`` of every archived message.

    Rebuilt hours hold their files directly and streamed ones in a subfolder
    per load, so the hour is taken from each file's path as integers; the
    unreadable-time folder reads back as nulls.  Filters on these columns
    leave out files before any is opened.  An archive that nothing was
    written to is empty.  Empty lines, which mark purged hours, are skipped.
    """
    if not path_exists(spark, archive_path):
        return spark.createDataFrame([], "value string, year int, month int, day int, hour int")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(archive_path)
    file = F.col("_metadata.file_path")
    return lines.where(F.col("value") != "").select(
        "value",
        *[F.regexp_extract(file, f"^.*/{c}=([0-9]+)/", 1).try_cast("int").alias(c) for c in ARCHIVE_PARTITIONS],
    )


def purge_archive(spark: SparkSession, archive_path: str, deleted: DataFrame, work_path: str) -> DataFrame:
    """Remove the archived statuses whose ``id`` is in ``deleted``, and return what is left.

    Only hours with such a status are written anew.  Their remaining messages are
    first copied to ``work_path`` and then replace the hours, so nothing is lost if
    that fails midway: the same call again, with the same ``work_path``, completes
    it.  Each new hour also gets an empty line, so that one without any message left
    is replaced too.  Stop streams that add to the archive meanwhile.
    """
    if not path_exists(spark, f"{work_path}/_SUCCESS"):
        archived = statuses(read_archive(spark, archive_path), columns=["id"])
        gone = deleted.select("id").distinct()
        hours = archived.join(gone, "id", "left_semi").select(*ARCHIVE_PARTITIONS).distinct().collect()
        place = F.concat_ws("/", *ARCHIVE_PARTITIONS)
        touched = archived.where(place.isin(["/".join(str(x) for x in h if x is not None) for h in hours]))
        marks = spark.createDataFrame([("", *h) for h in hours], "value string, year int, month int, day int, hour int")
        left = touched.join(gone, "id", "left_anti").select("value", *ARCHIVE_PARTITIONS)
        left.unionByName(marks).write.mode("overwrite").parquet(work_path)
    copied = spark.read.schema("value string, year int, month int, day int, hour int").parquet(work_path)
    write_archive(copied.select("value", *_folder_values({c: F.col(c) for c in ARCHIVE_PARTITIONS})), archive_path, 10000)
    return read_archive(spark, archive_path)


def archive_influential_users(spark: SparkSession, archive_path: str, output_path: str) -> DataFrame:
    """``(screen_name, statuses, retweets)`` per author of the archived statuses.

    The totals are also written as ``screen_name<TAB>retweets`` lines.
    """
    archived = statuses(read_archive(spark, archive_path), columns=["screen_name", "retweet_count"])
    totals = RunFolder(spark, "archive_authors").store(feed_stats.author_totals(archived))
    tsv_sink(totals.select("screen_name", "retweets"), output_path)
    return totals


def archive_hourly_counts(archive: DataFrame) -> DataFrame:
    """``(year, month, day, hour, messages)`` per archive folder."""
    return archive.groupBy(*ARCHIVE_PARTITIONS).agg(F.count(F.lit(1)).alias("messages"))


def archive_range(archive: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``(value, hour)`` of archived messages whose event hour lies in ``[start, end)``.

    The condition is on the folder columns only, so Spark opens just the
    files of the requested hours.
    """
    hour_ts = F.make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0), F.lit("UTC")
    )
    secs = F.unix_seconds(hour_ts)
    in_range = (secs >= epoch_seconds(start)) & (secs < epoch_seconds(end))
    return archive.where(in_range).select("value", hour_ts.alias("hour"))
