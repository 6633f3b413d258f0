"""Periodic runs against a comparison of every stretch of words with itself."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedmill.llm.periodic_runs import collapse_runs, find_runs


def _slow(words: list, shortest: int = 6, exponent: int = 4) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(shortest, exponent * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: list, runs: list) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts(seed: int, n: int) -> list[list[str]]:
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words: list[str] = []
        while len(words) < rng.randrange(1, 120):
            unit = [rng.choice("abcde") for _ in range(rng.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 16, 17]))]
            words += (unit * rng.randrange(1, 8))[: rng.randrange(1, 90)]
            words += [f"r{rng.randrange(30)}" for _ in range(rng.randrange(4))]
        texts.append(words)
    return texts


@pytest.mark.parametrize(("shortest", "exponent"), [(6, 4), (1, 3), (30, 5)])
def test_equals_all_lags(shortest, exponent):
    texts = _texts(shortest, 300)
    names = {w: i for i, w in enumerate({w for t in texts for w in t})}
    words = np.array([names[w] for t in texts for w in t])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.searchsorted(owner, np.arange(len(texts)))
    expected = [(first[i] + s, n, q) for i, t in enumerate(texts) for s, n, q in _slow(t, shortest, exponent)]
    assert list(map(tuple, find_runs(words, owner, shortest, exponent).tolist())) == expected
    assert len(expected) > 50


def test_documents(spark):
    texts = _texts(9, 60)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(None, "a " * 7), (900, None), (901, ""), (902, " \t\n"), (903, "x\xa0y\x0bx\xa0y \r\n" * 3), rows[0]]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id int, text string, runs string, source int")
    got = collapse_runs(docs.repartition(3)).collect()
    expected = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _slow(words)
        expected.append((doc_id, 5, runs, _collapsed(words, runs)))
    assert sorted(((r.doc_id, r.source, [tuple(x) for x in r.runs], r.collapsed_text) for r in got), key=str) == sorted(
        expected, key=str
    )


def test_long_text_and_empty_table(spark):
    rng = random.Random(1)
    unit = [f"w{rng.randrange(5000)}" for _ in range(40_000)]
    words = ["start", *unit * 5, "end"]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 200_000, 40_000)]
    assert row.collapsed_text == " ".join(["start", *unit, "end"])
    assert collapse_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least 3"):
        collapse_runs(docs, exponent=2)
