"""Near-duplicate documents by SimHash fingerprints and a tree of vantage points.

Every text gets a 64-bit fingerprint; documents whose fingerprints differ in
at most ``reach`` bits are linked, and linked documents form groups.

Equal fingerprints are first reduced to one row.  A tree of vantage points
then splits the distinct fingerprints by their Hamming distance to a chosen
one.  Two fingerprints within ``reach`` of each other have distances to any
vantage point that differ by at most ``reach`` (the triangle inequality), so
only the band just above a split radius is copied into the lower side; every
close pair still shares a leaf, and all other branches are pruned.  The upper
levels of the tree, laid out from a bounded sample, name the shards; each
shard grows its own lower levels.  The sample only balances the shards: any
vantage points and radii give the same links.

A leaf returns a forest of its linked fingerprints, never all pairs, so a
large group of near copies costs as many rows as it has fingerprints.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.components import component_roots
from feedmill.plans.workspace import RunFolder

_TILE = 1 << 20
_BLOCK = 128

#: Levels of the tree that names the shards, and sampled fingerprints for each shard: a million in all at most.
_LEVELS = 14
_SAMPLED = 64


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased word shingles; 0 for a null text or one without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits in a bigint."""

    def compute(batches):
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def _split(points: np.ndarray, vantage: np.uint64, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points below the radius with the boundary band, and of those at or above it."""
    distance = np.bitwise_count(points ^ vantage).astype(np.int16)
    return distance < radius + reach, distance >= radius


def _choose(points: np.ndarray) -> tuple[np.uint64, int]:
    vantage = points[len(points) // 2]
    return vantage, max(1, int(np.median(np.bitwise_count(points ^ vantage))))


def shard_tree(sample: np.ndarray, depth: int, reach: int):
    """Nested ``(vantage, radius, lower, upper)`` with ``None`` for a shard."""
    if depth <= 0 or len(sample) < 2:
        return None
    vantage, radius = _choose(sample)
    low, high = _split(sample, vantage, radius, reach)
    return (
        vantage,
        radius,
        shard_tree(sample[low], depth - 1, reach),
        shard_tree(sample[high], depth - 1, reach),
    )


def route(tree, points: np.ndarray, reach: int, name: int = 1):
    """Yield ``(shard, points)`` for every shard that some of the points belong in."""
    if tree is None or not len(points):
        if len(points):
            yield name, points
        return
    low, high = _split(points, tree[0], tree[1], reach)
    yield from route(tree[2], points[low], reach, name * 2)
    yield from route(tree[3], points[high], reach, name * 2 + 1)


def _link_block(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all points of a leaf, a tile of rows at a time, and return a forest of the links."""
    labels = np.arange(len(points))
    rows = max(1, _TILE // len(points))
    changed = True
    while changed:
        changed = False
        for i in range(0, len(points), rows):
            near = np.bitwise_count(points[i : i + rows, None] ^ points[None, :]) <= reach
            low = np.where(near, labels[None, :], len(points)).min(1)
            changed |= bool((low < labels[i : i + rows]).any())
            labels[i : i + rows] = low
        labels = labels[labels]
    linked = labels != np.arange(len(points))
    return points[linked], points[labels[linked]]


def link_points(points: np.ndarray, reach: int):
    """Yield arrays of links that connect all points within ``reach`` bits of each other."""
    if len(points) <= _BLOCK:
        yield _link_block(points, reach)
        return
    for candidate in (points, points[::-1], points[len(points) // 3 :]):
        vantage, radius = _choose(candidate)
        low, high = _split(points, vantage, radius, reach)
        if max(low.sum(), high.sum()) < 0.9 * len(points):
            yield from link_points(points[low], reach)
            yield from link_points(points[high], reach)
            return
    yield _link_block(points, reach)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, reach: int = 2, seed: int = 42, shard_size: int = 50_000
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per document with its group.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own for one without near copies.  Null and empty texts share
    the fingerprint 0.  Rows with a null ``doc_id`` keep their fingerprint;
    their group is named by the smallest id that has one, null if none has.
    Repeated rows stay repeated.  An empty input gives an empty result.
    """
    spark = docs.sparkSession
    folder = RunFolder(spark, "simhash")
    prints = folder.store(fingerprints(docs, shingle, seed))
    distinct = folder.store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    total = distinct.count()
    depth = min(_LEVELS, int(np.ceil(np.log2(max(1, total / shard_size)))))
    one_in = max(1, total // (_SAMPLED << depth))
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(one_in)) == 0
    sample = [r[0] for r in distinct.where(chosen).select("fingerprint").collect()] if depth else []
    tree = shard_tree(np.sort(np.array(sample, np.int64)).view(np.uint64), depth, reach)

    def assign(batches):
        for batch in filter(len, batches):
            shards, members = zip(*route(tree, batch.column(0).to_numpy().view(np.uint64), reach))
            names = np.repeat(np.array(shards, np.int64), [len(m) for m in members])
            points = np.concatenate(members).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(points)], names=["shard", "fingerprint"])

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(pdf["fingerprint"].to_numpy().view(np.uint64))
        src, dst = (np.concatenate(x) for x in zip(*link_points(points, reach)))
        return pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    links = (
        distinct.select("fingerprint")
        .mapInArrow(assign, "shard bigint, fingerprint bigint")
        .groupBy("shard")
        .applyInPandas(link, "src bigint, dst bigint")
    )
    roots = component_roots(links).withColumnsRenamed({"node": "fingerprint", "component": "root"})
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
