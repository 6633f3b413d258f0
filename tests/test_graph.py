"""Graph analytics against brute-force computations."""

from __future__ import annotations

import random
from threading import Timer

import numpy as np

from feedmill.operators import graph
from feedmill.operators.ranking import top_k_with_ties
from feedmill.plans import reports


def statuses_df(spark, rows):
    return spark.createDataFrame(rows, "screen_name string, mentions array<string>, in_reply_to_screen_name string")


# Small made-up mention graph: a cycle, a dangling node, a self-mention and an isolated author.
SMALL = [
    ("a", ["b", "c"], None),
    ("b", ["c"], "a"),
    ("c", ["a"], None),
    ("d", ["c", "d", None], None),
    ("e", [], None),
    ("c", ["f"], None),
]


def brute_pagerank(nodes, edges, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[x]] for x in idx if x not in out)
        for a, bs in out.items():
            for b in bs:
                new[idx[b]] += d * r[idx[a]] / len(bs)
        r = new + d * dangling / n
    return {x: r[i] for x, i in idx.items()}


def graph_of(rows):
    nodes, edges = set(), set()
    for author, mentions, _ in rows:
        nodes.add(author)
        for m in mentions:
            if m is None:
                continue
            nodes.add(m)
            if m != author:
                edges.add((author, m))
    return nodes, edges


def test_pagerank_small(spark):
    got = {r.screen_name: r.rank for r in graph.mention_pagerank(statuses_df(spark, SMALL)).collect()}
    want = brute_pagerank(*graph_of(SMALL))
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) / want[k] < 1e-4


def test_two_hop_reach_small(spark):
    got = {r.screen_name: (r.direct, r.two_hop) for r in graph.mention_reach_two_hops(statuses_df(spark, SMALL)).collect()}
    assert got == {"a": (2, 3), "b": (1, 3), "c": (2, 3), "d": (1, 3), "e": (0, 0)}


def hub_statuses(spark, n):
    """Made-up graph: n authors mention two hubs with n names each, so 2 n n paths lead through these."""
    rows = spark.range(n).selectExpr("concat('a', id)", "array('hub1', 'hub2', concat('a', id + 1))")
    for hub, start in (("hub1", 0), ("hub2", n // 2)):
        names = f"transform(sequence({start}, {start + n - 1}), x -> concat('a', x))"
        rows = rows.union(spark.range(1).selectExpr(f"'{hub}'", names))
    return rows.toDF("screen_name", "mentions")


def counts_within(spark, seconds, compute):
    """Rows for each (direct, two_hop) of the result; its jobs are cancelled when the time is up."""
    limit = Timer(seconds, spark.sparkContext.cancelAllJobs)
    limit.start()
    try:
        return sorted(tuple(r) for r in compute().groupBy("direct", "two_hop").count().collect())
    finally:
        limit.cancel()


def test_two_hop_reach_lists_no_paths_through_hubs(spark):
    n = 20_000
    got = counts_within(spark, 100, lambda: graph.mention_reach_two_hops(hub_statuses(spark, n)))
    # authors reach both hubs and a0 to a29999 without themselves
    assert got == [(3, 3 * n // 2 + 1, n), (n, n + 1, 1), (n, n + 2, 1)]


def test_widest_reach_lists_no_paths_through_hubs(spark):
    n = 20_000
    got = counts_within(spark, 100, lambda: graph.mention_reach_two_hops_top_k(hub_statuses(spark, n), 5))
    assert got == [(3, 3 * n // 2 + 1, n)]


def test_two_hop_reach_is_the_same_with_any_number_of_hubs(spark):
    rng = random.Random(5)
    rows = [(f"u{int(60 * rng.random() ** 2)}", [f"u{int(80 * rng.random() ** 2)}"], None) for _ in range(200)]
    nodes, edges = graph_of(rows)
    near = {a: {c for b, c in edges if b == a} for a in nodes}
    want = {a: (len(near[a]), len(near[a].union(*(near[b] for b in near[a])) - {a})) for a, _, _ in rows}
    for hubs in (1, 6, 60):
        got = graph.mention_reach_two_hops(statuses_df(spark, rows), hubs).collect()
        assert {r.screen_name: (r.direct, r.two_hop) for r in got} == want and len(got) == len(want)


def test_components_small(spark):
    got = {r.screen_name: (r.component, r.size) for r in graph.conversation_components(statuses_df(spark, SMALL)).collect()}
    big = ("a", 5)
    assert got == {"a": big, "b": big, "c": big, "d": big, "f": big, "e": ("e", 1)}


def test_components_long_chain(spark):
    rows = [(f"n{i:03d}", [f"n{i + 1:03d}"], None) for i in range(40)]
    got = {r.screen_name: r.component for r in graph.conversation_components(statuses_df(spark, rows)).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 41


def test_mutual_mentions(spark):
    rows = [("a", ["b", "b"], None), ("b", ["a"], None), ("c", ["a"], None)]
    edges = graph.mention_edges(statuses_df(spark, rows))
    assert [tuple(r) for r in graph.mutual_mentions(edges).collect()] == [("a", "b", 2, 1)]


def test_pagerank_and_components_on_stored_feed(spark, sf001):
    st = reports.feed_statuses(spark, sf001, "screen_name", "mentions", "in_reply_to_screen_name").collect()
    rows = [(r.screen_name, list(r.mentions), r.in_reply_to_screen_name) for r in st]
    want = brute_pagerank(*graph_of(rows), iters=200)
    got = {r.screen_name: r.rank for r in reports.mention_pagerank(spark, sf001).collect()}
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-3

    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for author, mentions, reply in rows:
        find(author)
        for m in mentions + [reply]:
            if m is not None:
                a, b = find(author), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    want_comp = {x: (min(g), len(g)) for g in members.values() for x in g}
    got_comp = {r.screen_name: (r.component, r.size) for r in reports.conversation_components(spark, sf001).collect()}
    assert got_comp == want_comp


def test_hashtag_communities_cover_every_hashtag(spark, sf001):
    comm = reports.hashtag_communities(spark, sf001).collect()
    counts = reports.hashtag_counts(spark, sf001).collect()
    assert {r.hashtag for r in comm} == {r.hashtag for r in counts}
    sizes: dict[str, int] = {}
    for r in comm:
        sizes[r.community] = sizes.get(r.community, 0) + 1
    assert all(sizes[r.community] == r.size for r in comm)
    assert all(r.community in {c.hashtag for c in comm} for r in comm)


def test_hashtag_communities_split_by_co_occurrence(spark):
    # Made-up statuses: two pairs of tags that always travel together, one loner.
    rows = [(["a", "b"],)] * 3 + [(["c", "d"],)] * 3 + [(["e"],)] + [(["a", "c"],)]
    st = spark.createDataFrame(rows, "hashtags array<string>")
    got = {r.hashtag: (r.community, r.size) for r in graph.hashtag_communities(st).collect()}
    assert got["a"][0] == got["b"][0] and got["c"][0] == got["d"][0]
    assert got["a"][0] != got["c"][0]
    assert got["e"] == ("e", 1)


def test_sketched_two_hop_reach_matches_exact_on_small_graphs(spark):
    got = {r.screen_name: (r.direct, r.two_hop) for r in graph.approx_mention_reach_two_hops(statuses_df(spark, SMALL)).collect()}
    assert got == {"a": (2, 3), "b": (1, 3), "c": (2, 3), "d": (1, 3), "e": (0, 0)}


def test_sketched_two_hop_reach_within_two_percent(spark, sf001):
    exact = {r.screen_name: r.two_hop for r in reports.mention_reach_two_hops(spark, sf001).collect()}
    approx = {r.screen_name: r.two_hop for r in reports.approx_mention_reach_two_hops(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= max(1, 0.02 * n)


def test_widest_reach_equals_ranking_everyone(spark, sf001):
    statuses = reports.feed_statuses(spark, sf001, "screen_name", "mentions")
    for k in (1, 7, 100, 10_000):
        got = sorted(graph.mention_reach_two_hops_top_k(statuses, k).collect())
        assert got == sorted(top_k_with_ties(graph.mention_reach_two_hops(statuses), "two_hop", k).collect())
    assert graph.mention_reach_two_hops_top_k(statuses.limit(0), 5).collect() == []
