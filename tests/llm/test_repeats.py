"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

import pytest

from feedmill.llm.repeats import find_frequent, remove_repeats


def _slow(rows, window):
    first = {}
    words = [(i, (t or "").encode().split()) for i, t in rows]
    for i, ws in words:
        if i is not None:
            for s in range(len(ws) - window + 1):
                key = tuple(ws[s : s + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, ws in words:
        gone = set()
        for s in range(len(ws) - window + 1 if i is not None else 0):
            if first[tuple(ws[s : s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(ws), len(gone), b" ".join(w for j, w in enumerate(ws) if j not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("window", "hot_docs"), [(6, 1_000_000), (7, 1_000_000), (50, 1_000_000), (6, 40), (7, 4), (50, 30)])
def test_equals_all_windows(spark, window, hot_docs):
    rng = random.Random(window)
    passages = [[f"w{rng.randrange(50)}" for _ in range(rng.randrange(window - 1, 3 * window))] for _ in range(6)]
    rows = [(None, " ".join(passages[0])), (900, None), (901, ""), (902, " \t"), (903, "é\xa0x y")]
    for i in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [f"r{rng.randrange(4)}"] * rng.randrange(window * 2)
        rows.append((i * 3 % 80 - 5, rng.choice(" \n\x0b").join(words)))
    rows += rows[-2:]
    docs = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "doc_id bigint, text string, kept_text string, found int")
    got = remove_repeats(docs, window, hot_docs=hot_docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == _slow(rows, window)


def test_only_passages_of_many_documents_are_frequent(spark):
    common, rare = (" ".join(f"{c}{i}" for i in range(9)) for c in "ab")
    rows = [(i, common if i < 30 else rare if i < 33 else f"x{i} " * 9) for i in range(3, 60)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("doc_id", "cast(text as binary) text")
    found = find_frequent(texts, 8, hot_docs=40)
    assert len(found.windows) == 2 and found.first.tolist() == [3, 3]
    assert len(found.runs) == 6


def test_empty(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
