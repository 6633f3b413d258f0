"""Benchmark passages against a search for every window."""

from __future__ import annotations

import random
import re

import pytest

from feedmill.llm import contamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def _slow(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        own = _words(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("letters", ["ab", "abcdef"])
def test_equals_all_windows(spark, letters):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice(letters + "É") + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 14))) for i in range(25)] + [(98, "a b"), (99, None), (100, "!"), (1, "b a a b")]
    rows = [(i, text(rng.randrange(60)), "x") for i in range(150)] + [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, item_ids string")
    item_rows = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    for r in contamination.item_hits(docs, item_rows, window=4).collect():
        assert (r.n_words, r.n_hit, r.item_ids) == _slow(rows[r.doc_id][1] if r.doc_id < 900 else None, items, 4)


def test_spans_are_cut_from_the_text(spark):
    items = spark.createDataFrame([(1, "One two, three four")], "item_id bigint, text string")
    docs = spark.createDataFrame([("So: ONE-two three. Four!\n Yes é",), (None,), ("one two",)], "text string")
    got = contamination.item_hits(docs, items, window=3, clean=True).collect()
    assert [r.clean_text for r in got] == ["So: !\n Yes é", None, "one two"]


def test_items_in_several_parts(spark, monkeypatch):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice("abcd") for _ in range(n))
    items = [(i, text(rng.randrange(2, 12))) for i in range(30)]
    rows = [(i, text(rng.randrange(50))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    item_rows = spark.createDataFrame(items, "item_id bigint, text string")
    whole = {r.doc_id: r for r in contamination.item_hits(docs, item_rows, window=5, clean=True).collect()}
    monkeypatch.setattr(contamination, "PART_BYTES", 40)
    monkeypatch.setattr(contamination, "HELD_BYTES", 1000)
    got = contamination.item_hits(docs, item_rows, window=5, clean=True).collect()
    assert {r.doc_id: r for r in got} == whole
    assert all((r.n_words, r.n_hit, r.item_ids) == _slow(r.text, items, 5) for r in got)


def test_empty(spark):
    items = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    docs = spark.createDataFrame([("a b c",)], "text string")
    assert contamination.item_hits(docs.limit(0), items).collect() == []
    assert contamination.item_hits(docs, items.limit(0)).first().n_hit == 0
