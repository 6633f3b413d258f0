"""Rearranged texts: exact cuts, round trips and the shares of each form."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm.infilling import RankIndex, cut_texts, fill_in_middle, original_text

LETTERS = ["a", "é", "字", "💡", "\n", "\x00", "<", ">", "P", "é"]


def _text(rng: random.Random, size: int) -> str:
    # stretches of one kind of letter bend the curve of offsets most
    return "".join(rng.choice(LETTERS) * rng.randrange(1, 400) for _ in range(size))


def test_index_finds_every_offset():
    rng = random.Random(2)
    data = np.frombuffer(_text(rng, 300).encode(), np.uint8)
    offsets = np.flatnonzero((data & 0xC0) != 0x80)
    index = RankIndex(offsets, np.array([0, 5, 700]))
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert 3 < len(index.starts) < len(offsets) / 50
    assert len(RankIndex(np.arange(10**6), np.array([0])).starts) == 1


def test_cuts_equal_slices():
    rng = random.Random(3)
    texts = ["", "x", "", *(_text(rng, rng.randrange(6)) for _ in range(80)), ""]
    cuts = [sorted(rng.randrange(len(t) + 1) for _ in range(2)) for t in texts]
    got = [[p.decode() for p in pieces] for pieces in cut_texts([t.encode() for t in texts], np.array(cuts))]
    assert got == [[t[:a], t[a:b], t[b:]] for t, (a, b) in zip(texts, cuts)]


def _slow(doc_id: int | None, text: str | None, percent: int, suffix_first: int) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return "plain", text, None, None
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < suffix_first:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a


@pytest.mark.parametrize(("percent", "suffix_first"), [(90, 20), (100, 50), (0, 50)])
def test_documents(spark, percent, suffix_first):
    rng = random.Random(5)
    rows = [(i, _text(rng, rng.randrange(4))) for i in range(400)]
    rows += [(None, "abc"), (None, None), (901, ""), (902, "a<S>b"), (903, "<P" * 9), rows[0], (904, "é" * 2_000_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, output string").repartition(3)
    found = fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first)
    got = found.withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    expected = [(i, t, *_slow(i, t, percent, suffix_first)) for i, t in rows]
    columns = ("doc_id", "text", "form", "output", "prefix_chars", "middle_chars")
    assert Counter(tuple(r[c] for c in columns) for r in got) == Counter(expected)
    assert all(r.restored == (r.text or "") for r in got)
    if percent == 90:
        assert set(Counter(r.form for r in got)) == {"plain", "psm", "spm"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert fill_in_middle(docs).columns == ["doc_id", "text", "form", "output", "prefix_chars", "middle_chars"]
    assert fill_in_middle(docs).collect() == []
