"""Top-k with ties.

``rank = 1 + number of rows with a strictly greater value``, which is SQL
``rank()`` over a descending order; rows with ``rank <= k`` are kept, so
every row tied at the boundary stays.

The filter on ``rank()`` lets Spark insert a partial ``WindowGroupLimit``
before the exchange: each map task forwards only its own top-k (with
ties) per group, so the final window sees at most ``k`` plus ties rows per
task and group, even for a global ranking or a very large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    value: str,
    k: int,
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of ``df`` whose rank by descending ``value`` is at most ``k``; nulls are left out."""
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    window = window.orderBy(F.col(value).desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_col, F.rank().over(window))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
