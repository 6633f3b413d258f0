"""Readers for the stored input tables.

The jobs read five Parquet tables kept side by side in one folder:

* ``text_lines``  (line_id, file_name, line_no, landed_at, value)
* ``order_files`` (line_id, file_name, line_no, line)
* ``status_feed`` (msg_id, received_at, value)
* ``tracked_feed`` (msg_id, received_at, value), of a second collector
* ``keyed_cells`` (row_key, family, qualifier, value, written_at)

Parquet gives column pruning and filter pushdown for free.  What it cannot
give is parallelism when a table sits in a handful of large row groups: the
scan then runs in fewer tasks than the cluster has cores, and every
expensive per-row step after it (JSON parsing, tokenizing) is serialised.
``read_table`` spreads such a scan with a round-robin repartition.  On a
large table the scan already has far more splits than cores and nothing is
added.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TEXT_LINES = "text_lines"
ORDER_FILES = "order_files"
STATUS_FEED = "status_feed"
TRACKED_FEED = "tracked_feed"
KEYED_CELLS = "keyed_cells"


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``table_dir``."""
    return os.path.join(table_dir, f"{name}.parquet")


def _scan_partitions(df: DataFrame) -> int | None:
    try:
        return df.rdd.getNumPartitions()
    except Exception:  # e.g. a remote session without RDD access
        return None


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan is narrower."""
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        return df
    parts = _scan_partitions(df)
    if parts is not None and parts < cores:
        return df.repartition(cores)
    return df


def read_table(
    spark: SparkSession,
    table_dir: str,
    name: str,
    columns: list[str] | None = None,
    spread_scan: bool = True,
) -> DataFrame:
    """Read one stored table, optionally projecting ``columns`` before spreading it."""
    df = spark.read.parquet(table_path(table_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return spread(df, spark) if spread_scan else df
