"""Word counting over lines of text.

All counts are plain ``groupBy`` aggregations, so Spark combines them map
side (partial ``HashAggregate``) before the shuffle: a hot word costs one
row per map task in the exchange, however skewed the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.text import TOKEN_PATTERN, tokens
from feedmill.operators.ranking import top_k_with_ties


def tokenize(df: DataFrame, col: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """One row per token of ``col``, as column ``word``, carrying the ``keep`` columns."""
    carried = [F.col(c) for c in keep]
    return df.select(*carried, F.explode(tokens(col)).alias("word"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """``(word, count)``: occurrences of every token of ``col`` over all rows."""
    return tokenize(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sum_by_key(frames: Iterable[DataFrame], key: str | list[str], value: str) -> DataFrame:
    """Add up ``value`` per ``key`` over partial results, as 64-bit integers.

    The same function merges partial sums and raw pairs: summing any split
    of the input and then summing the parts gives the total.
    """
    frames = list(frames)
    keys = [key] if isinstance(key, str) else list(key)
    merged = frames[0]
    for other in frames[1:]:
        merged = merged.unionByName(other)
    return merged.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(value))


def word_count_by(df: DataFrame, group: Column, name: str, col: str = "value") -> DataFrame:
    """``(name, word, count)``: word counts per value of ``group``."""
    return (
        df.select(group.alias(name), F.explode(tokens(col)).alias("word"))
        .groupBy(name, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def merge_partial_counts(partials: DataFrame) -> DataFrame:
    """Totals per word from partial ``(…, word, count)`` rows."""
    return sum_by_key([partials.select("word", "count")], "word", "count")


def word_file_frequency(lines: DataFrame) -> DataFrame:
    """``(word, count, files)``: occurrences of each word and the files it occurs in.

    Counts are first taken per ``(file_name, word)``, so the distinct-file
    count is a plain count of those pre-aggregated rows and needs no
    separate distinct aggregation.
    """
    per_file = (
        tokenize(lines, "value", keep=["file_name"])
        .groupBy("word", "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("word").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("files")
    )


def words_per_file(lines: DataFrame) -> DataFrame:
    """Size statistics per file: lines, blank lines, tokens, distinct words, landing time.

    Every line adds a mark to its tokens, an empty word if it is blank and else
    null, so the counts per file and word of one pass hold the lines as well.
    """
    mark = F.when(F.coalesce(F.col("value").rlike(TOKEN_PATTERN), F.lit(False)), F.lit(None)).otherwise("")
    per_word = (
        lines.select("file_name", "landed_at", F.explode(F.array_append(tokens("value"), mark)).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed_at"))
    )
    is_mark = F.coalesce(F.col("word") == "", F.lit(True))
    return per_word.groupBy("file_name").agg(
        F.sum(F.when(is_mark, F.col("n")).otherwise(0)).alias("lines"),
        F.sum(F.when(F.col("word") == "", F.col("n")).otherwise(0)).alias("blank_lines"),
        F.sum(F.when(is_mark, 0).otherwise(F.col("n"))).alias("tokens"),
        F.count(F.when(~is_mark, 1)).alias("distinct_words"),
        F.min("landed_at").alias("landed_at"),
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """``(word, count, rank)`` of the ``k`` most frequent words, ties at the boundary kept."""
    return top_k_with_ties(word_count(lines), "count", k)


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(file_name, word, count, files, score, rank)``: the ``k`` most characteristic words of each file.

    The score is the word's count in the file times ``ln(N / files)``, with
    ``files`` of all ``N`` files holding the word; words of every file are
    left out.  Scores that differ by less than one part in 10^9 are ties, so a
    word's rank counts the words whose logarithm is greater by at least that.
    """
    n_files = lines.agg(F.count_distinct("file_name")).scalar()
    per_file = word_count_by(lines, F.col("file_name"), "file_name")
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    scored = (
        per_file.join(spread, "word")
        .withColumn("score", F.col("count") * F.ln(n_files / F.col("files")))
        .where(F.col("score") > 0)
        .withColumn("ln_score", F.ln("score"))
    )
    greater = F.expr(
        "count(1) OVER (PARTITION BY file_name ORDER BY ln_score DESC"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9D PRECEDING)"
    )
    ranked = scored.withColumn("rank", (greater + 1).cast("int")).where(F.col("rank") <= k)
    return ranked.select("file_name", "word", "count", "files", "score", "rank")


def word_index(lines: DataFrame) -> DataFrame:
    """``(word, file_name, count, lines)``: where each word occurs, with the numbers of its lines in order."""
    per_line = tokenize(lines, "value", keep=["file_name", "line_no"]).groupBy("word", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("count"), F.array_sort(F.collect_list("line_no")).alias("lines")
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: exact token total and a HyperLogLog++ estimate of distinct words."""
    return tokenize(lines).agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).alias("distinct_words"),
    )
