"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree hashes each vector to a long string of bits, one per random
hyperplane, and keeps the strings sorted.  A query descends to the vectors
that share the longest prefix with its own string.  Then it climbs in all trees
at once, one bit at a time, until the prefixes are short enough to cover the
candidates wanted.  These are compared exactly.

The index is built in blocks: each task sorts the vectors of its own part of
the table, so the vectors are never shuffled or gathered.  The queries are
sent to all blocks in groups of bounded size, and the nearest of each block
are merged.

How many candidates are wanted depends on how well the data separate.  That
share is measured before the search, on a bounded sample compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 40_000
QUERY_ROWS = 50_000
SAMPLE_ROWS = 8_000


class Forest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, bits: int, seed: int):
        self.vectors, self.trees, self.bits = vectors, trees, bits
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits))
        self.centre = vectors.mean(0)
        hashes = self._hash(vectors)
        self.order = np.argsort(hashes, 0, kind="stable").astype(np.int32)
        self.hashes = np.take_along_axis(hashes, self.order, 0)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        places = 1 << np.arange(self.bits - 1, -1, -1)
        parts = [
            ((part - self.centre) @ self.planes > 0).reshape(len(part), self.trees, self.bits) @ places
            for part in np.array_split(vectors, len(vectors) // 2_000 + 1)
        ]
        return np.concatenate(parts)

    def candidates(self, queries: np.ndarray, wanted: int):
        """Yield for each query the places of the vectors under its shortest prefixes, ``wanted`` at least."""
        own = self._hash(queries)
        wanted = min(wanted, len(self.vectors))
        bounds = np.empty((self.bits + 1, 2, len(queries), self.trees), np.int64)
        for depth in range(self.bits + 1):
            free = self.bits - depth
            low = own >> free << free
            for tree in range(self.trees):
                ends = (low[:, tree], low[:, tree] + (1 << free))
                bounds[depth, :, :, tree] = [np.searchsorted(self.hashes[:, tree], x, "left") for x in ends]
        for i in range(len(queries)):
            for depth in range(self.bits, -1, -1):
                low, high = bounds[depth, :, i]
                if (high - low).sum() < wanted:
                    continue
                found = np.zeros(len(self.vectors), bool)
                for tree, (a, b) in enumerate(zip(low, high)):
                    found[self.order[a:b, tree]] = True
                if np.count_nonzero(found) >= wanted:
                    break
            yield np.flatnonzero(found)


def _first_of_repeats(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Places of the rows that don't repeat an id and vector before them, in order."""
    places: dict[tuple[int, bytes], int] = {}
    for at, (i, vector) in enumerate(zip(ids.tolist(), vectors + 0.0)):  # makes -0.0 and 0.0 the same
        places.setdefault((i, vector.tobytes()), at)
    return np.fromiter(places.values(), np.int64, len(places))


def _nearest(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the ``k`` nearest vectors, ties to the smaller id."""
    distances = np.sqrt(((vectors - query) ** 2).sum(1))
    if len(distances) > k:
        near = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
    else:
        near = np.arange(len(distances))
    near = near[np.lexsort((ids[near], distances[near]))][:k]
    return near, distances[near]


def candidate_share(sample: np.ndarray, k: int, recall: float, trees: int, bits: int, seed: int) -> float:
    """The smallest share of candidates that finds ``recall`` of the true neighbours within the sample."""
    if len(sample) <= 10 * k:
        return 1.0
    forest, ids = Forest(sample, trees, bits, seed), np.arange(len(sample))
    queries = np.arange(0, len(sample), max(1, len(sample) // 200))
    true = [set(_nearest(sample, ids, sample[q], k + 1)[0]) - {q} for q in queries]
    for share in (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8):
        found = forest.candidates(sample[queries], int(share * len(sample)))
        hits = [len(t.intersection(c)) / max(len(t), 1) for t, c in zip(true, found)]
        if np.mean(hits) >= recall:
            return share
    return 1.0


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, empty or zero and has finite components only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(finite & F.exists(column, lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame, query: str, k: int = 10, recall: float = 0.97, trees: int = 32, bits: int = 16, seed: int = 42
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each row that meets ``query``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``query`` is a SQL condition
    on ``vec_id``.  ``score`` is the Euclidean distance in double precision.  A
    row is not its own neighbour; ties go to the smaller id.  Unusable vectors
    take no part.  Of rows that repeat an id, one per id and vector counts.
    Vectors of another length than most raise an error.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if(F.expr(query))).first()
    groups = max(1, -(-asked // QUERY_ROWS))
    one_in = max(1, -(-total // SAMPLE_ROWS))
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(one_in)) == 0
    sampled = rows.where(chosen).distinct().orderBy("vec_id").collect()
    share = candidate_share(np.array([r[1] for r in sampled]), k, recall, trees, bits, seed)

    def search(group: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group
        asking = rows.where(F.expr(query) & own).distinct().orderBy("vec_id").toPandas()
        sent = spark.sparkContext.broadcast((asking["vec_id"].to_numpy(), np.array(asking["embedding"].tolist())))

        def block(ids: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
            query_ids, queries = sent.value
            first = _first_of_repeats(ids, data)
            ids, data = ids[first], data[first]
            forest = Forest(data, trees, bits, seed)
            found = []
            for start in range(0, len(queries), 1_000):
                part = slice(start, start + 1_000)
                wanted = max(int(share * len(data)), 20 * k)
                for q, vector, places in zip(query_ids[part], queries[part], forest.candidates(queries[part], wanted)):
                    places = places[ids[places] != q]
                    near, distances = _nearest(data[places], ids[places], vector, k)
                    found.append((np.full(len(near), q), ids[places][near], distances))
            columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
            return pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

        def scan(batches):
            ids, data, size = [], [], 0
            for batch in batches:
                ids.append(batch.column(0).to_numpy())
                data.append(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1))
                size += batch.num_rows
                if size >= BLOCK_ROWS:
                    yield block(np.concatenate(ids), np.concatenate(data))
                    ids, data, size = [], [], 0
            if size:
                yield block(np.concatenate(ids), np.concatenate(data))

        return rows.mapInArrow(scan, "query_id bigint, vec_id bigint, score double") if len(asking) else None

    searches = [s for s in map(search, range(groups)) if s is not None]
    if not searches:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    found = searches[0]
    for more in searches[1:]:
        found = found.unionByName(more)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
