"""Tokenizing and word counting on small literal inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedmill.functions.text import keyword_list
from feedmill.operators import words

# Lines made up for the test, with every separator and non-separator the tokenizer must tell apart.
LINES = ["the cat  the", "\tThe cat,\f\"hi\" ", "", None, "a\u000bb c\u00a0d", "the\r\ncat"]

EXPECTED = {"the": 3, "cat": 2, "The": 1, "cat,": 1, '"hi"': 1, "a\u000bb": 1, "c\u00a0d": 1}


def lines_df(spark, rows=LINES):
    return spark.createDataFrame([(v,) for v in rows], "value string")


def test_word_count_splits_on_five_whitespace_characters_only(spark):
    got = {r.word: r["count"] for r in words.word_count(lines_df(spark)).collect()}
    assert got == EXPECTED


def test_counts_add_up_to_token_total(spark):
    df = lines_df(spark)
    total = words.tokenize(df).count()
    assert words.word_count(df).agg(F.sum("count")).first()[0] == total == sum(EXPECTED.values())


def test_sum_by_key_over_any_split_equals_whole(spark):
    df = lines_df(spark).withColumn("i", F.monotonically_increasing_id())
    part_a = words.word_count(df.where(F.col("i") % 2 == 0))
    part_b = words.word_count(df.where(F.col("i") % 2 == 1))
    merged = {r.word: r["count"] for r in words.sum_by_key([part_a, part_b], "word", "count").collect()}
    assert merged == EXPECTED


def test_words_per_file_counts_blank_lines(spark):
    rows = [("f1", "a b", None), ("f1", "  ", None), ("f1", "a", None), ("f2", "", None)]
    df = spark.createDataFrame(rows, "file_name string, value string, landed_at timestamp")
    got = {r.file_name: (r.lines, r.blank_lines, r.tokens, r.distinct_words) for r in words.words_per_file(df).collect()}
    assert got == {"f1": (3, 1, 3, 2), "f2": (1, 1, 0, 0)}


def test_top_words_keeps_ties_at_the_boundary(spark):
    df = lines_df(spark, ["a a a b b c c d"])
    got = {(r.word, r["count"], r.rank) for r in words.top_words(df, 2).collect()}
    assert got == {("a", 3, 1), ("b", 2, 2), ("c", 2, 2)}


def test_keyword_list_trims_lowercases_and_drops_empty():
    assert keyword_list(" London, , Paris ,london") == ["london", "paris"]
    assert keyword_list("") == []
