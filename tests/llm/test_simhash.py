"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from feedmill.llm import simhash


def _slow_fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _slow_groups(prints, reach):
    parent = {i: i for i in prints}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= reach:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("shard_size", [20, 50_000])
def test_groups_equal_all_pairs(spark, shard_size):
    rng = random.Random(3)
    words = ["Ab", "cd", "Äe", "f g", "hij", "k", "lm", "no"]
    texts = [None, "", " \t\n", "one", "one two", "A B C", "a b\x0bc"]
    for _ in range(60):
        base = [rng.choice(words) + str(rng.randrange(9)) for _ in range(rng.randrange(3, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, fingerprint string")
    got = {
        r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id)
        for r in simhash.near_duplicate_groups(docs, shard_size=shard_size).collect()
    }
    prints = {i: _slow_fingerprint(t) for i, t in rows}
    groups = _slow_groups(prints, 2)
    assert got == {i: (prints[i], groups[i]) for i in prints}


def test_tree_keeps_every_close_pair():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 300, np.uint64)
    near = centres ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    dense = centres[0] ^ (np.arange(600, dtype=np.uint64))
    points = np.unique(np.concatenate([centres, near, dense]))
    prints = {int(p): int(p) for p in points}
    links = [(int(a), int(b)) for src, dst in simhash.link_points(points, 2) for a, b in zip(src, dst)]
    parent = {p: p for p in prints}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        assert (a ^ b).bit_count() <= 64
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    assert {p: find(p) for p in prints} == _slow_groups(prints, 2)


def test_empty_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()) == [
        (0, 4), (4, 4), (4, 4)
    ]
