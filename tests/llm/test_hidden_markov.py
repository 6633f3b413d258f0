"""The hidden Markov model against sums over all state paths, and on held-out texts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from math import isclose, log10

import numpy as np

from feedmill.llm import hidden_markov as hm


def _states(k, rng):
    part = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    return hm.States(part(k), part(k, k), part(k, hm.CLASSES))


def _paths(m, seen):
    """Each path of states and its probability together with the classes."""
    for path in product(range(len(m.start)), repeat=len(seen)):
        p = m.start[path[0]] * m.emit[path[0], seen[0]]
        for i in range(1, len(seen)):
            p *= m.move[path[i - 1], path[i]] * m.emit[path[i], seen[i]]
        yield path, p


def test_forward_and_expected_counts_equal_all_paths():
    rng = np.random.default_rng(3)
    m = _states(3, rng)
    sequences = [rng.integers(0, 9, n) for n in (4, 1, 5, 1, 2)]
    want = [np.log(sum(p for _, p in _paths(m, s))) for s in sequences]
    assert np.allclose(hm.forward_scores(m, sequences), want)
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((3, hm.CLASSES))
    for seen, total in zip(sequences, np.exp(want)):
        for path, p in _paths(m, seen):
            start[path[0]] += p / total
            for i, s in enumerate(path):
                emit[s, seen[i]] += p / total
                if i:
                    move[path[i - 1], s] += p / total
    got = hm.expected_counts(m, hm._blocks(sequences))
    assert np.allclose(got, np.concatenate([start, move.ravel(), emit.ravel()]))


def test_scores(spark):
    rng = random.Random(1)
    vocabularies = [[f"{x}{i}" for i in range(40)] for x in "AB"]
    texts = [" ".join(rng.choices(rng.choice(vocabularies), k=rng.randrange(1, 90))) for _ in range(300)]
    texts += [None, "", "neverseen A1", "a1 a1"]
    rows = [(i, t, i % 10 == 0 or i >= 300) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, test boolean")
    got = hm.score_texts(docs, "test", states=2).collect()
    assert len(got) == len(rows) + 1
    words = [(t or "").lower().split() + ["</s>"] for t in texts]
    counts = Counter(w for i, _, held in rows if not held for w in words[i])
    total = sum(counts.values())
    for r in got:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert isclose(r.base_score, base, rel_tol=1e-9)
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)


def test_frequent_words_change_nothing(spark, monkeypatch):
    rows = [(i, " ".join(f"w{j * j % (i + 2)}" for j in range(i)), i % 4 == 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, test boolean")
    results = []
    for limit in (5, 1000):
        monkeypatch.setattr(hm, "FREQUENT", limit)
        results.append({r.doc_id: (r.n_known, round(r.score, 8)) for r in hm.score_texts(docs, "test", 2, 2).collect()})
    assert results[0] == results[1]


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, True)], "doc_id bigint, text string, test boolean")
    assert {r.doc_id: (r.n_tokens, r.n_known, r.base_score) for r in hm.score_texts(docs, "test").collect()} == {
        1: (3, 0, 0.0), 2: (1, 0, 0.0)
    }
    assert hm.score_texts(docs.limit(0), "test").collect() == []
