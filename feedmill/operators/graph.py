"""Who-mentions-whom graph analytics on DataFrames.

Edges come from statuses: an author mentions a screen name, or replies to
one.  The iterative algorithms (PageRank, connected components, label
propagation) keep node and edge tables as DataFrames and loop on the
driver only over iteration numbers; no row is collected.  Every few
iterations the state is written with ``checkpoint()`` to the session's
reliable checkpoint folder, which cuts the lineage so that a lost
executor recomputes one block of iterations, not the whole history.

Scale notes:

* Edge tables are pre-aggregated to one row per distinct pair before any
  join, so repeated mentions never multiply join output.
* Joins between edges and per-node state use the node key on both sides;
  a hub node (a very popular account) makes one large join partition,
  which adaptive execution splits (``spark.sql.adaptive.skewJoin``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.components import NotConverged, component_roots, connected_components
from feedmill.operators.feed_stats import hashtag_pairs
from feedmill.operators.ranking import top_k_with_ties
from feedmill.plans.workspace import RunFolder, shared_root


def _non_null(arr: str) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def mention_edges(statuses: DataFrame) -> DataFrame:
    """``(author, mentioned, mentions)``: mention counts per directed pair, self-mentions kept."""
    return (
        statuses.select(
            F.col("screen_name").alias("author"), F.explode(_non_null("mentions")).alias("mentioned")
        )
        .groupBy("author", "mentioned")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def reply_edges(statuses: DataFrame) -> DataFrame:
    """``(author, reply_to, replies)``: statuses of each author replying to each name."""
    return (
        statuses.where(F.col("in_reply_to_screen_name").isNotNull())
        .groupBy(F.col("screen_name").alias("author"), F.col("in_reply_to_screen_name").alias("reply_to"))
        .agg(F.count(F.lit(1)).alias("replies"))
    )


def mutual_mentions(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, a_to_b, b_to_a)`` for pairs mentioning each other, ``user_a < user_b``.

    ``edges`` is the output of ``mention_edges``.  Both sides of the join
    are keyed by the unordered pair, so each pair meets only itself.
    """
    fwd = edges.where(F.col("author") < F.col("mentioned")).select(
        F.col("author").alias("user_a"), F.col("mentioned").alias("user_b"), F.col("mentions").alias("a_to_b")
    )
    back = edges.where(F.col("author") > F.col("mentioned")).select(
        F.col("mentioned").alias("user_a"), F.col("author").alias("user_b"), F.col("mentions").alias("b_to_a")
    )
    return fwd.join(back, ["user_a", "user_b"])


def directed_pairs(statuses: DataFrame) -> DataFrame:
    """``(src, dst)``: distinct author-to-mentioned pairs without self-loops."""
    return (
        mention_edges(statuses)
        .where(F.col("author") != F.col("mentioned"))
        .select(F.col("author").alias("src"), F.col("mentioned").alias("dst"))
    )


def _authors_and_pairs(statuses: DataFrame) -> DataFrame:
    """``(src, dst)``: every author once with a null ``dst``, plus its distinct mention pairs.

    One pass over the statuses yields both the node list and the edge list
    of the mention graph, reduced to distinct rows; self-mentions are left
    out.  It is checkpointed so the graph algorithms read this small table
    instead of parsing the feed again for every use.
    """
    targets = F.filter("mentions", lambda x: x.isNotNull() & (x != F.col("screen_name")))
    rows = statuses.select(
        F.col("screen_name").alias("src"),
        F.explode(F.array_union(F.array(F.lit(None).cast("string")), targets)).alias("dst"),
    )
    return _checkpointed(rows.distinct())


def mention_reach_two_hops(statuses: DataFrame, hubs: int = 60) -> DataFrame:
    """``(screen_name, direct, two_hop)`` for every author.

    ``two_hop`` counts distinct names reachable over one or two edges, the
    author excluded.  Most paths lead through a few hubs, names that many
    mention and that mention many, so these paths aren't listed.  Each author
    has a bit mask of the hubs it mentions (``via``) and each name one of the
    hubs that mention it (``by``); what a set of hubs reaches together is
    counted once for all authors with that set.  Other paths are listed, apart
    from those to names that one of the author's hubs reaches too.
    """
    base = _authors_and_pairs(statuses)
    edges = base.where(F.col("dst").isNotNull())
    mentioned = edges.groupBy(F.col("dst").alias("hub")).agg(F.count(F.lit(1)).alias("into"))
    mentioning = edges.groupBy(F.col("src").alias("hub")).agg(F.count(F.lit(1)).alias("out"))
    busiest = mentioned.join(mentioning, "hub").orderBy(F.desc(F.col("into") * F.col("out")), "hub").limit(hubs)
    bits = base.sparkSession.createDataFrame(
        [(r.hub, 1 << i) for i, r in enumerate(busiest.collect())], "hub string, bit bigint"
    )
    by = _checkpointed(
        edges.join(F.broadcast(bits), F.col("src") == F.col("hub"))
        .groupBy(F.col("dst").alias("name"))
        .agg(F.bit_or("bit").alias("by"))
    )
    authors = _checkpointed(
        base.join(F.broadcast(bits), F.col("dst") == F.col("hub"), "left")
        .groupBy("src")
        .agg(F.count("dst").alias("direct"), F.coalesce(F.bit_or("bit"), F.lit(0)).alias("via"))
        .join(by, F.col("src") == F.col("name"), "left")
        .select("src", "direct", "via", F.col("by").bitwiseAND(F.col("via")).alias("back"))
    )
    shared = F.col("via").bitwiseAND(F.coalesce("by", F.lit(0)))
    through_hubs = (
        authors.select("via").distinct()
        .join(F.broadcast(by.groupBy("by").agg(F.count(F.lit(1)).alias("names"))), shared != 0)
        .groupBy("via")
        .agg(F.sum("names").alias("through_hubs"))
    )
    first = edges.join(authors.select("src", "via"), "src")
    ends = edges.join(by, F.col("dst") == F.col("name"), "left").select("src", "dst", "by")
    second = ends.join(F.broadcast(bits), F.col("src") == F.col("hub"), "left_anti").select(
        F.col("src").alias("mid"), F.col("dst").alias("far"), "by"
    )
    listed = (
        first.join(second, (F.col("dst") == F.col("mid")) & (F.col("far") != F.col("src")) & (shared == 0))
        .select("src", F.col("far").alias("dst"))
        .unionByName(ends.join(authors.select("src", "via"), "src").where(shared == 0).select("src", "dst"))
        .distinct()
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("listed"))
    )
    itself = F.when(F.col("back") != 0, 1).otherwise(0)
    return (
        authors.join(through_hubs, "via", "left")
        .join(listed, "src", "left")
        .select(
            F.col("src").alias("screen_name"),
            "direct",
            (F.coalesce("through_hubs", F.lit(0)) + F.coalesce("listed", F.lit(0)) - itself).alias("two_hop"),
        )
    )


def mention_reach_two_hops_top_k(statuses: DataFrame, k: int = 100) -> DataFrame:
    """``(screen_name, direct, two_hop, rank)`` of the ``k`` authors with the widest reach, ties kept."""
    return top_k_with_ties(mention_reach_two_hops(statuses), "two_hop", k)


def approx_mention_reach_two_hops(statuses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(screen_name, direct, two_hop)`` with ``two_hop`` estimated from sketches.

    Instead of listing every path ``a -> b -> c``, each name ``b`` gets one
    HyperLogLog sketch of the names it mentions (a few kilobytes at most,
    exact for small sets).  Each author's sketch of its own mentions is
    unioned with the sketches of the names it mentions, so the work per
    author grows with its out-degree only and a hub is shipped to its
    mentioners as one small sketch, not as all of its edges.  The author
    itself is taken out when a two-step cycle leads back to it.
    """
    return _two_hop_estimates(_authors_and_pairs(statuses), lg_config_k)


def _two_hop_estimates(base: DataFrame, lg_config_k: int) -> DataFrame:
    edges = base.where(F.col("dst").isNotNull())
    own = edges.groupBy("src").agg(F.hll_sketch_agg("dst", lg_config_k).alias("sk"))
    via = (
        edges.join(own.select(F.col("src").alias("dst"), F.col("sk").alias("next")), "dst")
        .select("src", F.col("next").alias("sk"))
    )
    union = (
        own.unionByName(via)
        .groupBy("src")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("reach"))
    )
    back = (
        edges.alias("e")
        .join(edges.alias("r"), (F.col("e.dst") == F.col("r.src")) & (F.col("r.dst") == F.col("e.src")))
        .select(F.col("e.src").alias("src"))
        .distinct()
        .withColumn("cycle", F.lit(1))
    )
    direct = base.groupBy("src").agg(F.count("dst").alias("direct"))
    return (
        direct.join(union, "src", "left")
        .join(back, "src", "left")
        .select(
            F.col("src").alias("screen_name"),
            F.col("direct").cast("bigint").alias("direct"),
            F.greatest(F.coalesce("reach", F.lit(0)) - F.coalesce("cycle", F.lit(0)), F.lit(0))
            .cast("bigint")
            .alias("two_hop"),
        )
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-4,
    max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """``(node, rank)``: PageRank with the rank of dangling nodes spread over all nodes.

    ``nodes`` has one column ``node``; ``edges`` has distinct ``(src, dst)``
    pairs between nodes.  The ranks solve
    ``r(v) = (1-d)/N + d * (sum_{u->v} r(u)/outdeg(u) + D/N)`` with ``D`` the
    rank held by nodes without out-edges, and sum to 1.

    Because the jump and the dangling mass are both spread uniformly, ``r``
    is proportional to the solution ``x`` of the same equation without the
    ``D/N`` term, so the loop iterates ``x <- (1-d)/N + d * P^T x`` and
    normalises once at the end.  Each iteration is one join (edges with the
    current values) and one aggregation over the contributions plus a zero
    row per node, so nodes without in-edges need no extra join and no
    global sum is taken.  Every ``check_every`` iterations ``x`` is checkpointed and the
    largest relative change since the previous check is measured; the loop
    stops when it falls below ``tol``.  Changes shrink by at least
    ``damping ** check_every`` per check, so the relative error left after
    stopping is below ``tol`` for the defaults.
    """
    nodes = _checkpointed(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = _checkpointed(
        edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
    )
    base = (1.0 - damping) / n
    x = _checkpointed(nodes.withColumn("x", F.lit(1.0 / n)))
    previous = x
    zeros = nodes.select("node", F.lit(0.0).alias("c"))
    for i in range(1, max_iter + 1):
        contrib = weighted.join(x.select(F.col("node").alias("src"), "x"), "src").select(
            F.col("dst").alias("node"), (F.col("x") * F.col("w")).alias("c")
        )
        x = (
            contrib.unionByName(zeros)
            .groupBy("node")
            .agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("x"))
        )
        if i % check_every == 0 or i == max_iter:
            x = _checkpointed(x)
            change = (
                x.join(previous.select("node", F.col("x").alias("old")), "node")
                .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("old")))
                .first()[0]
            )
            previous = x
            if change is not None and change < tol:
                break
    else:
        raise NotConverged(f"ranks still change after {max_iter} iterations")
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def mention_pagerank(statuses: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(screen_name, rank)``: PageRank over authors and mentioned names."""
    base = _authors_and_pairs(statuses)
    edges = base.where(F.col("dst").isNotNull())
    nodes = base.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    return pagerank(nodes, edges, damping).select(F.col("node").alias("screen_name"), "rank")


def conversation_components(statuses: DataFrame) -> DataFrame:
    """``(screen_name, component, size)`` over the mention and reply graph."""
    targets = F.array_union(
        F.array(F.lit(None).cast("string"), F.col("in_reply_to_screen_name")), _non_null("mentions")
    )
    base = _checkpointed(
        statuses.select(F.col("screen_name").alias("src"), F.explode(targets).alias("dst")).distinct()
    )
    edges = base.where(F.col("dst").isNotNull())
    nodes = base.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("screen_name"), "component", "size"
    )


def reply_threads(statuses: DataFrame) -> DataFrame:
    """``(thread, statuses, authors, first_created, last_created)`` of statuses joined by replies.

    A reply links two ids, also when the feed lacks the older one.  A thread
    is named by its smallest id and has at least two statuses of the feed.
    The parsed rows are stored once for the links and the totals.
    """
    rows = RunFolder(statuses.sparkSession, "reply_threads").store(
        statuses.where(F.col("id").isNotNull()).select("id", "in_reply_to_status_id", "screen_name", "event_time")
    )
    links = rows.where(F.col("in_reply_to_status_id").isNotNull())
    roots = component_roots(links.select(F.col("id").alias("src"), F.col("in_reply_to_status_id").alias("dst")))
    return (
        rows.join(roots.withColumnRenamed("node", "id"), "id", "left")
        .groupBy(F.coalesce("component", "id").alias("thread"))
        .agg(
            F.count_distinct("id").alias("statuses"),
            F.count_distinct("screen_name").alias("authors"),
            F.min("event_time").alias("first_created"),
            F.max("event_time").alias("last_created"),
        )
        .where(F.col("statuses") >= 2)
    )


def label_propagation(
    nodes: DataFrame, weighted_edges: DataFrame, max_iter: int = 200
) -> DataFrame:
    """``(node, label)``: weighted label propagation communities.

    In each round half of the nodes, another half every time, adopt the label
    carrying the largest total edge weight among their neighbours, counting
    their own current label with the weight of their strongest edge; ties go to
    the smallest label.  Neighbours that would swap labels for ever thus move
    one after the other.  Ends when no node at all prefers another label, and
    raises ``NotConverged`` if that takes more than ``max_iter`` rounds.
    """
    both = weighted_edges.select("src", "dst", "w").unionByName(
        weighted_edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
    )
    folder = RunFolder(nodes.sparkSession, "labels")
    both = folder.store(both)
    self_w = folder.store(both.groupBy(F.col("src").alias("node")).agg(F.max("w").alias("w")))
    labels = folder.store(nodes.select("node").distinct().withColumn("label", F.col("node")))
    for i in range(max_iter):
        votes = both.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label", "w"
        )
        own = labels.join(self_w, "node").select("node", "label", "w")
        score = votes.unionByName(own).groupBy("node", "label").agg(F.sum("w").alias("score"))
        chosen = score.groupBy("node").agg(
            F.min_by("label", F.struct(-F.col("score"), F.col("label"))).alias("best")
        )
        moves = F.pmod(F.xxhash64("node", F.lit(i // 2)) + i, F.lit(2)) == 0
        voted = folder.replace(
            labels.join(chosen, "node", "left")
            .withColumn("wants", F.coalesce(F.col("best") != F.col("label"), F.lit(False)))
            .select("node", F.when(F.col("wants") & moves, F.col("best")).otherwise(F.col("label")).alias("label"), "wants")
        )
        labels = voted.select("node", "label")
        if voted.where("wants").isEmpty():
            return labels
    raise NotConverged(f"labels still change after {max_iter} rounds")


def hashtag_communities(
    statuses: DataFrame, min_statuses: int = 2, min_jaccard: float = 0.02
) -> DataFrame:
    """``(hashtag, community, size, uses)``: topics from hashtag co-occurrence.

    Two hashtags are linked when at least ``min_statuses`` statuses carry
    both and their Jaccard similarity (statuses with both over statuses
    with either) is at least ``min_jaccard``; the similarity is the edge
    weight.  Weighting by similarity rather than raw co-occurrence keeps a
    few very popular hashtags from pulling everything into one community.
    Label propagation then groups the hashtags, and each community is named
    by its most used hashtag (smallest name on ties).  Hashtags without a
    strong enough link form their own community.

    The per-status hashtag lists are checkpointed once, so the feed is read
    a single time for the counts, the pairs and the graph.
    """
    tagged = _checkpointed(
        statuses.select(_non_null("hashtags").alias("hashtags")).where(F.size("hashtags") > 0)
    )
    uses = tagged.select(F.explode("hashtags").alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("uses")
    )
    carried = tagged.select(F.explode(F.array_distinct("hashtags")).alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("carried")
    )
    pairs = hashtag_pairs(tagged)
    edges = (
        pairs.where(F.col("statuses") >= min_statuses)
        .join(carried.select(F.col("hashtag").alias("tag_a"), F.col("carried").alias("na")), "tag_a")
        .join(carried.select(F.col("hashtag").alias("tag_b"), F.col("carried").alias("nb")), "tag_b")
        .select(
            F.col("tag_a").alias("src"),
            F.col("tag_b").alias("dst"),
            (F.col("statuses") / (F.col("na") + F.col("nb") - F.col("statuses"))).alias("w"),
        )
        .where(F.col("w") >= min_jaccard)
    )
    labels = label_propagation(uses.select(F.col("hashtag").alias("node")), edges)
    named = labels.join(uses.select(F.col("hashtag").alias("node"), "uses"), "node")
    names = named.groupBy("label").agg(
        F.min_by("node", F.struct(-F.col("uses"), F.col("node"))).alias("community"),
        F.count(F.lit(1)).alias("size"),
    )
    return named.join(names, "label").select(F.col("node").alias("hashtag"), "community", "size", "uses")
