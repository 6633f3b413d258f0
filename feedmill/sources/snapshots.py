"""Keyed tables in plain Parquet that are changed without touching what readers see.

A table is a Parquet folder that Spark partitions by bucket and version::

    <root>/buckets=64/bucket=17/version=3/part-*.parquet

A row's bucket follows from its key.  A change is written as a new version of the
buckets that it falls into, next to the versions that hold their rows so far, and
readers take the newest version of each bucket.  Each version also has a row that
isn't present, so that a bucket which lost its last row has a newest version too.  Spark moves a partition into the
table only when all of a job's files are written, so a failed write leaves the table
as it was.  With one bucket, the default, each version is the complete table and
appears at once.  More buckets save a stream from writing everything anew for a few
changed rows; if it fails while its buckets appear one by one, a replay of the same
changes completes them.

One writer at a time is assumed.  Older versions are kept until a retention job
removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

_PARTITIONS = ["buckets", "bucket", "version"]
_PRESENT = "present"


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that another job will write to, unless it exists."""
    fs, jpath = _file_system(spark, path)
    fs.mkdirs(jpath)


class SnapshotTable:
    """Rows of ``schema`` under ``root``, found by ``keys``.

    ``buckets`` counts only for a new table; an existing one keeps its number.
    Rows can't have columns named ``buckets``, ``bucket``, ``version`` or ``present``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, keys: Sequence[str], buckets: int = 1):
        self.spark, self.root, self.keys, self.buckets = spark, root, list(keys), buckets
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _files(self) -> DataFrame:
        added = [StructField(_PRESENT, BooleanType()), *(StructField(name, IntegerType()) for name in _PARTITIONS)]
        return self.spark.read.schema(StructType([*self.schema, *added])).parquet(self.root)

    def _newest(self) -> tuple[int, dict[int, int]]:
        """The number of buckets, and the newest version of each that was written."""
        if not path_exists(self.spark, self.root):
            return self.buckets, {}
        found = self._files().groupBy("buckets", "bucket").agg(F.max("version")).collect()
        return (found[0][0] if found else self.buckets), {bucket: version for _, bucket, version in found}

    def _rows(self, versions: dict[int, int]) -> DataFrame:
        """Rows of the given version of each bucket; no other file is opened."""
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        wanted = F.create_map(*map(F.lit, chain.from_iterable(versions.items())))
        newest = self._files().where((F.col("version") == wanted[F.col("bucket")]) & F.col(_PRESENT))
        return newest.select(*self.schema.names)

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")

    def read(self) -> DataFrame:
        """All rows as they are now, also if the table changes before they are read."""
        return self._rows(self._newest()[1])

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows that share buckets with ``changes`` by what ``combine`` makes of both.

        ``combine`` gets those stored rows and the changes, and must keep every
        row's key.  With several buckets ``changes`` is used twice, so persist it
        if it is costly.
        """
        count, newest = self._newest()
        touched = {0}
        if count > 1:
            touched = {r[0] for r in changes.select(self._bucket(count)).distinct().collect()}
        rows = combine(self._rows({b: v for b, v in newest.items() if b in touched}), changes).select(*self.schema.names)
        marks = self.spark.createDataFrame([(b,) for b in sorted(touched)], "bucket int").coalesce(1)
        rows = rows.withColumns({_PRESENT: F.lit(True), "bucket": self._bucket(count)}).unionByName(
            marks.withColumn(_PRESENT, F.lit(False)), allowMissingColumns=True
        )
        rows = rows.withColumns({"buckets": F.lit(count), "version": F.lit(max(newest.values(), default=0) + 1)})
        (
            (rows.hint("rebalance", "bucket") if count > 1 else rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*_PARTITIONS)
            .parquet(self.root)
        )
