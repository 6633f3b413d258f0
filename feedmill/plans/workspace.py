"""Where jobs put intermediate and result folders when the caller names none.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``
(the same folder ``DataFrame.checkpoint`` writes to), so every executor
can read what another wrote and nothing lands on one machine's local disk.
Only a session running in local mode, where the one machine is the whole
cluster, gets a fresh temporary folder when none is named.  Each run gets a
fresh, uniquely named subfolder; only a loop's own superseded tables are
removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no reliable checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="feedmill-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` (not created yet)."""
    return f"{shared_root(spark)}/feedmill-runs/{name}-{uuid.uuid4().hex[:12]}"


class RunFolder:
    """Intermediate tables of one run, written as Parquet in the shared folder and read back.

    Reading back cuts the lineage and gives the planner the table's real
    size.  ``replace`` is for loops: it removes the table stored before the
    previous one, which only this object wrote, so disk use stays level.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._count = 0
        self._loop: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back from its files."""
        path = f"{self.root}/{self._count:05d}"
        self._count += 1
        df.write.parquet(path)
        self._loop.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Like ``store``, then drop the previous table that ``df`` was computed from."""
        out = self.store(df)
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._loop.pop(-2))
        hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
        return out
