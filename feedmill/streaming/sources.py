"""Streaming sources: landing folders that files keep arriving in.

* ``feed_stream``: Parquet files of raw feed messages
  ``(msg_id, received_at, value)``, as a message collector lands them.
* ``text_stream``: plain text files, one row per line.

Both are file sources: Spark records every file it has processed in the
query's checkpoint, so a restarted query resumes with the files that
arrived meanwhile and never reads a file twice.  ``max_files_per_trigger``
bounds the size of one micro-batch (back-pressure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "msg_id bigint, received_at timestamp, value string"


def feed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded DataFrame of raw feed messages landing under ``landing_path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def text_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded DataFrame of the lines (``value``) of text files landing under ``landing_path``.

    Only line feeds end a line, so a carriage return stays in the line.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(landing_path)
