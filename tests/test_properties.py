"""Generated inputs checked against plain-Python versions of the same rules."""

from __future__ import annotations

import re
from collections import Counter

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedmill.functions.numbers import decimal_or_null
from feedmill.functions.text import tokens, word_runs
from feedmill.operators import keyed, words

# Characters that matter to the rules: the five separators, look-alike
# spaces that are not separators, punctuation, accents, CJK and emoji.
ALPHABET = list(" \t\n\r\f\u000b 　") + list("aZé_9,.\"'#@-+") + ["漢", "字", "😀", "Ä"]
TEXT = st.text(alphabet=st.sampled_from(ALPHABET), max_size=40)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def python_tokens(s: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", s)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: list(r.t) for r in df.select("i", tokens("value").alias("t")).collect()}
    assert got == {i: python_tokens(t) for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_word_count_matches_python_and_ignores_partitioning(spark, texts):
    want = Counter(w for t in texts for w in python_tokens(t))
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    for parts in (1, 3):
        got = {r.word: r["count"] for r in words.word_count(df.repartition(parts)).collect()}
        assert got == dict(want)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_word_runs_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: list(r.w) for r in df.select("i", word_runs("value").alias("w")).collect()}
    assert got == {i: regex.findall(r"[\p{L}\p{Nd}_]+", t.lower()) for i, t in enumerate(texts)}


NUMBERISH = st.text(alphabet=st.sampled_from(list("0123456789 .+-eE,xa")), max_size=8)


def python_decimal(s: str):
    t = s.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) else None


@SETTINGS
@given(st.lists(NUMBERISH, min_size=1, max_size=80))
def test_decimal_reader_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, q string")
    got = {r.i: r.v for r in df.select("i", decimal_or_null("q").alias("v")).collect()}
    assert got == {i: python_decimal(t) for i, t in enumerate(texts)}


LINE = st.text(alphabet=st.sampled_from(list("ab, 1.\"\r")), max_size=16)


def python_fields(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    parts = line.split(",")
    return tuple((parts[i] or None) if i < len(parts) else None for i in range(4))


KEYS = st.text(alphabet=st.sampled_from(list("abcAB é")), min_size=0, max_size=3)


@SETTINGS
@given(st.dictionaries(KEYS, st.integers(0, 9), max_size=25), st.dictionaries(KEYS, st.integers(0, 9), max_size=25))
def test_keyed_upsert_is_a_dict_merge(spark, current, updates):
    cur = spark.createDataFrame(list(current.items()), "k string, v long")
    upd = spark.createDataFrame(list(updates.items()), "k string, v long")
    got = {r.k: r.v for r in keyed.keyed_upsert(cur, upd, ["k"]).collect()}
    assert got == {**current, **updates}
    again = {r.k: r.v for r in keyed.keyed_upsert(keyed.keyed_upsert(cur, upd, ["k"]), upd, ["k"]).collect()}
    assert again == got
