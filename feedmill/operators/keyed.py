"""Keyed-table operations: cells addressed by ``(row_key, family, qualifier)``.

The keyed table stores one text ``value`` per cell, like a wide-column
store.  Word counts live in family ``cf``, qualifier ``count``, as decimal
text.  An upsert *replaces* the value of every cell it names and leaves all
other cells alone; it never adds to a stored value, so replaying an upsert
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.numbers import digits_or_null

CELL_KEYS = ["row_key", "family", "qualifier"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, written_at timestamp"
COUNT_FAMILY = "cf"
COUNT_QUALIFIER = "count"


class InvalidUpdate(ValueError):
    """An update names a cell twice or has a null key."""


def check_update(updates: DataFrame, keys: list[str] = CELL_KEYS) -> None:
    """Raise ``InvalidUpdate`` when a key is null or repeated in ``updates``.

    One distributed aggregation over the update; only a count of offending
    keys returns to the driver.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (
        updates.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | null_key)
        .limit(1)
        .count()
    )
    if bad:
        raise InvalidUpdate("update has a null or repeated cell key")


def count_cells(word_counts: DataFrame) -> DataFrame:
    """Cells ``(word, 'cf', 'count', count as decimal text)`` for ``(word, count)`` rows."""
    return word_counts.select(
        F.col("word").alias("row_key"),
        F.lit(COUNT_FAMILY).alias("family"),
        F.lit(COUNT_QUALIFIER).alias("qualifier"),
        F.col("count").cast("string").alias("value"),
    )


def keyed_upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with every row of ``updates`` inserted or replacing the row with its key.

    Rows whose key is absent from ``updates`` survive unchanged; a stored
    value is replaced, never added to.  ``updates`` must hold each key once
    (see ``check_update``).
    """
    survivors = current.join(updates.select(*keys), keys, "left_anti")
    return survivors.unionByName(updates.select(*current.columns))


def newest_totals(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``current`` with the rows of ``changes`` in place of those with the same key.

    Null is a key like any other.  One aggregation over both, combined map
    side; ``changes`` must hold each key once.
    """
    values = [c for c in current.columns if c not in keys]
    both = current.withColumn("_new", F.lit(False)).unionByName(changes.withColumn("_new", F.lit(True)))
    newest = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
    return newest.select(*keys, "_row.*").select(*current.columns)


def upsert_cells(current: DataFrame, updates: DataFrame, written_at=None) -> DataFrame:
    """The table after replacing or inserting every cell of ``updates``.

    ``current`` has ``row_key, family, qualifier, value, written_at``;
    ``updates`` has the first four.  One full outer join on the cell key
    does everything: cells only in ``current`` are kept, cells in
    ``updates`` take the new value, and a cell whose value does not change
    keeps its old ``written_at`` so that a replayed upsert leaves the table
    exactly as it was.  The join shuffles both sides on the cell key;
    adaptive execution turns it into a broadcast when the update turns out
    small at run time.
    """
    stamp = F.current_timestamp() if written_at is None else F.lit(written_at)
    old = current.select(*CELL_KEYS, F.col("value").alias("old_value"), F.col("written_at").alias("old_at"))
    new = updates.select(*CELL_KEYS, F.col("value").alias("new_value"), F.lit(True).alias("touched"))
    joined = old.join(new, CELL_KEYS, "full_outer")
    same = F.col("touched").isNull() | (F.col("old_value").eqNullSafe(F.col("new_value")))
    return joined.select(
        *CELL_KEYS,
        F.when(F.col("touched").isNull(), F.col("old_value")).otherwise(F.col("new_value")).alias("value"),
        F.when(same, F.col("old_at")).otherwise(stamp).alias("written_at"),
    )


def keyed_table_diff(word_counts: DataFrame, current: DataFrame) -> DataFrame:
    """``(word, old_value, new_value, change)`` for every counted word.

    ``change`` is ``insert`` when the word has no count cell, ``same`` when
    the stored text equals the new decimal text exactly, else ``replace``.
    """
    stored = current.where(
        (F.col("family") == COUNT_FAMILY) & (F.col("qualifier") == COUNT_QUALIFIER)
    ).select(F.col("row_key").alias("word"), F.col("value").alias("old_value"))
    stored = stored.dropDuplicates(["word"])
    new = word_counts.select("word", F.col("count").cast("string").alias("new_value"))
    joined = new.join(stored, "word", "left")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("insert"))
        .when(F.col("old_value") == F.col("new_value"), F.lit("same"))
        .otherwise(F.lit("replace"))
    )
    return joined.select("word", "old_value", "new_value", change.alias("change"))


def stored_counts(current: DataFrame) -> DataFrame:
    """``(word, count)`` of count cells whose value is plain ASCII digits fitting 64 bits."""
    return (
        current.where((F.col("family") == COUNT_FAMILY) & (F.col("qualifier") == COUNT_QUALIFIER))
        .select(F.col("row_key").alias("word"), digits_or_null("value").alias("count"))
        .where(F.col("count").isNotNull())
        .dropDuplicates(["word"])
    )


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Cells with exact copies removed; conflicting copies of a key are an error later."""
    return cells.dropDuplicates()
