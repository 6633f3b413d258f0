"""Remove passages that repeat across documents.

A passage of ``window`` words or more that starts in an earlier document (a
smaller id) is removed from the later ones.

Search goes by anchors.  Every document is cut into non-overlapping blocks of
half a window, so each shared window contains a whole block of either
document.  The blocks are indexed by hash, and every run of the same length in
any document probes the index.  Around the hits, full windows are compared:
those whose words also start in an earlier document are marked, and marked
windows that overlap join into maximal repeats.

Blocks and probes meet in shards by hash.  A shard gets them as packed arrays,
about five bytes per word, and reports each hit once per document however many
copies there are.  Short hashes may let a false hit through; the comparison of
windows by their full 64-bit hash weeds these out.

A passage that very many documents share, such as a licence, would still fill
one shard.  A sample of the documents shows which these are.  They skip the
shards: their first document is found by an aggregation that combines within
each task, and sent to the executors, which mark the other documents.  What the
sample misses goes through the shards, so it changes no result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.text import hash_words, in_chunks, rolling_hashes
from feedmill.plans.workspace import RunFolder

_PACKED = "shard int, hashes binary, docs binary, marks binary"
_ARROW = pa.schema([("shard", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("marks", pa.binary())])


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash would stand in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


class Frequent(NamedTuple):
    """Hashes of block-long runs and of windows that very many documents have, and each window's first document."""

    runs: np.ndarray
    windows: np.ndarray
    first: np.ndarray

    def later(self, hashes: np.ndarray, doc_id: int) -> np.ndarray:
        """Places of the windows among ``hashes`` that an earlier document has."""
        at, known = _find(self.windows, hashes)
        return np.flatnonzero(known)[self.first[at[known]] < doc_id]


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _window_hashes(runs: np.ndarray, starts: np.ndarray, rest: int) -> np.ndarray:
    """Hashes of the windows from ``starts``, each made of the runs at its two ends."""
    full = runs[starts] * np.uint64(0x9E3779B97F4A7C15) + runs[starts + rest]
    return full ^ (full >> np.uint64(29))


def find_frequent(texts: DataFrame, window: int, hot_docs: int) -> Frequent:
    """What about ``hot_docs`` documents or more share, judged by a sample of ``(doc_id, text)``."""
    block = window // 2
    rest = window - block
    one_in = max(1, hot_docs // 64)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)

    def hashed(batch: pa.RecordBatch):
        """Hashes of the runs and of the windows of each document that has any."""
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            runs = rolling_hashes(hash_words((text.as_py() or b"").split()), block)
            if len(runs) > rest:
                yield doc_id, runs, _window_hashes(runs, np.arange(len(runs) - rest), rest)

    def count(batches):
        for batch in batches:
            for _, runs, windows in hashed(batch):
                found = [np.unique(_short(runs)).astype(np.int64), np.unique(windows).view(np.int64)]
                is_window = np.repeat([False, True], [len(x) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(is_window), pa.array(np.concatenate(found))], names=["is_window", "hash"]
                )

    shared = (
        sample.mapInArrow(count, "is_window boolean, hash bigint")
        .groupBy("is_window", "hash")
        .count()
        .where(F.col("count") >= max(2, hot_docs // one_in // 2))
        .toPandas()
    )
    of_windows = shared["is_window"].astype(bool)
    runs = np.sort(shared["hash"][~of_windows].to_numpy(np.int64).astype(np.uint32))
    windows = np.sort(shared["hash"][of_windows].to_numpy(np.int64).view(np.uint64))
    if not len(windows):
        return Frequent(runs, windows, np.empty(0, np.int64))
    sent = texts.sparkSession.sparkContext.broadcast(windows)

    def holders(batches):
        """The smallest document of each batch that has the window."""
        for batch in batches:
            first = np.full(len(sent.value), np.iinfo(np.int64).max)
            for doc_id, _, own in hashed(batch):
                at, known = _find(sent.value, own)
                first[at[known]] = np.minimum(first[at[known]], doc_id)
            at = np.flatnonzero(first < np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(first[at])], names=["at", "doc_id"])

    found = texts.mapInArrow(holders, "at bigint, doc_id bigint").groupBy("at").agg(F.min("doc_id").alias("doc_id"))
    return Frequent(runs, windows, found.toPandas().sort_values("at")["doc_id"].to_numpy(np.int64))


def _squeeze(values: np.ndarray) -> bytes:
    """Differences of the values byte by byte, so that their many zero bytes compress away."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _expand(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _deal(shard: np.ndarray, docs: np.ndarray, values: np.ndarray, marks: np.ndarray | None) -> pd.DataFrame:
    """Entries as one packed row for each shard that they fall into."""
    order = np.argsort(shard.astype(np.uint16) if shard.max(initial=0) < 1 << 16 else shard, kind="stable")
    names, starts = np.unique(shard[order], return_index=True)
    rows = [
        (int(name), values[at].tobytes(), _squeeze(docs[at]), b"" if marks is None else marks[at].tobytes())
        for name, at in zip(names, np.split(order, starts[1:]))
    ]
    return pd.DataFrame(rows, columns=["shard", "hashes", "docs", "marks"])


def _deal_hashes(found: list[tuple[int, np.ndarray, np.ndarray]], shards: int, kind: type) -> pa.RecordBatch:
    """Entries ``(doc_id, hashes, marks)`` dealt by hash, of which ``kind`` says how many bits to keep."""
    found.sort(key=lambda x: x[0])
    hashes = np.concatenate([np.empty(0, np.uint64), *(h for _, h, _ in found)])
    docs = np.repeat(np.array([d for d, _, _ in found], np.int64), [len(h) for _, h, _ in found])
    marks = np.concatenate([np.empty(0, found[0][2].dtype if found else np.uint8), *(m for _, _, m in found)])
    shard = ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int64)
    short = hashes if kind is np.uint64 else (hashes >> np.uint64(32)).astype(kind)
    return pa.RecordBatch.from_pandas(_deal(shard, docs, short, marks), _ARROW, preserve_index=False)


def _entries(pdf: pd.DataFrame, kind: type, mark: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(pdf["hashes"]), kind),
        np.concatenate([_expand(x) for x in pdf["docs"]]),
        np.frombuffer(b"".join(pdf["marks"]), mark),
    )


def _by_document(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row per document with all that was found for it."""
    values, docs, _ = _entries(pdf, np.uint32, np.uint8)
    order = np.argsort(docs, kind="stable")
    ids, starts = np.unique(docs[order], return_index=True)
    return pd.DataFrame({"_doc": ids, "_found": [x.tobytes() for x in np.split(values[order], starts[1:])]})


def _shared(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by hash, and in that order the smallest document with each entry's hash."""
    order = np.lexsort((docs, hashes))
    first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    sizes = np.diff(first, append=len(order))
    return order, np.repeat(docs[order][first], sizes)


def _deal_back(docs: np.ndarray, values: np.ndarray, shards: int) -> pd.DataFrame:
    """What was found, dealt by document."""
    order = np.argsort(docs, kind="stable")
    return _deal(docs[order] % shards, docs[order], values[order], None)


def _anchors(pdf: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Runs that equal an indexed block and occur in several documents."""
    hashes, docs, marks = _entries(pdf, np.uint32, np.uint8)
    hit = np.isin(hashes, np.unique(hashes[marks == 1]))
    hashes, docs = hashes[hit], docs[hit]
    order, first = _shared(hashes, docs)
    several = np.unique(hashes[order][docs[order] != first])
    keep = np.isin(hashes, several)
    return _deal_back(docs[keep], hashes[keep], shards)


def _later(pdf: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Starts of the windows whose words also start in an earlier document."""
    hashes, docs, starts = _entries(pdf, np.uint64, np.uint32)
    order, first = _shared(hashes, docs)
    later = docs[order] > first
    return _deal_back(docs[order][later], starts[order][later], shards)


def _python(value: pa.Scalar):
    return value.as_py()


def _covered(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``width`` from any of the starts."""
    change = np.zeros(n + width + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change)[:n] > 0


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_chars: int = 16_000_000, hot_docs: int = 1_000_000
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every row.

    Words are separated by space and the control characters 9 to 13.
    ``kept_text`` has the words that are left, joined by one space.  A null or
    empty text has no words.  Rows with a null ``doc_id`` are kept whole and
    compared with nothing; rows that repeat an id are treated alike.  Input
    columns named like the added ones are replaced.

    Passages of about ``hot_docs`` documents or more are kept out of the shards.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    spark = docs.sparkSession
    block = window // 2
    rest = window - block
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chars // shard_chars))
    folder = RunFolder(spark, "repeats")
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("text").cast("binary"))
    frequent = spark.sparkContext.broadcast(find_frequent(texts, window, hot_docs))
    names = docs.columns
    doc_at, text_at = names.index("doc_id"), names.index("text")

    def index(batches):
        for batch in batches:
            rows = ((i, t.as_py() or b"") for i, t in zip(batch.column(0).to_pylist(), batch.column(1)))
            for chunk in in_chunks(((i, t, len(t)) for i, t in rows), 1 << 22):
                found = []
                for doc_id, text, _ in chunk:
                    words = text.split()
                    if len(words) >= window:
                        hashes = rolling_hashes(hash_words(words), block)
                        marks = (np.arange(len(hashes)) % block == 0).view(np.uint8)
                        rare = ~_find(frequent.value.runs, _short(hashes))[1]
                        found.append((doc_id, hashes[rare], marks[rare]))
                yield _deal_hashes(found, shards, np.uint32)

    def extend(batches):
        shared = frequent.value
        for batch in batches:
            columns = zip(*(batch.column(i) for i in (doc_at, text_at, len(names))))
            rows = ((i, (t or "").encode(), hits or b"") for i, t, hits in (map(_python, row) for row in columns))
            rows = (row for row in rows if row[0] is not None and (row[2] or len(shared.runs)))
            for chunk in in_chunks(((i, t, hits, len(t)) for i, t, hits in rows), 1 << 22):
                found = []
                for doc_id, text, hits, _ in chunk:
                    runs = rolling_hashes(hash_words(text.split()), block)
                    anchors = np.concatenate([np.frombuffer(hits, np.uint32), shared.runs])
                    at = np.flatnonzero(np.isin(_short(runs), anchors))
                    starts = np.flatnonzero(_covered(len(runs), at, rest + 1)[rest:])
                    full = _window_hashes(runs, starts, rest)
                    rare = ~_find(shared.windows, full)[1]
                    found.append((doc_id, full[rare], starts[rare].astype(np.uint32)))
                yield _deal_hashes(found, shards, np.uint64)

    def remove(batches):
        shared = frequent.value
        for batch in batches:
            out = []
            columns = zip(*(batch.column(i) for i in (doc_at, text_at, len(names))))
            for doc_id, text, hits in (map(_python, row) for row in columns):
                words = (text or "").encode().split()
                total = len(words)
                starts = np.frombuffer(hits or b"", np.uint32).astype(np.int64)
                if len(shared.windows) and total >= window and doc_id is not None:
                    runs = rolling_hashes(hash_words(words), block)
                    full = _window_hashes(runs, np.arange(total - window + 1), rest)
                    starts = np.concatenate([starts, shared.later(full, doc_id)])
                if len(starts):
                    gone = _covered(total, starts, window)
                    words = [w for w, g in zip(words, gone) if not g]
                out.append((total, total - len(words), b" ".join(words).decode()))
            types = (pa.int64(), pa.int64(), pa.string())
            new = [pa.array([x[i] for x in out], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(names)], *new], names=[*names, "n_words", "n_removed", "kept_text"]
            )

    def met(packed: DataFrame, compare) -> DataFrame:
        """What ``compare`` finds in each shard, as one row per document."""
        found = packed.groupBy("shard").applyInPandas(lambda pdf: compare(pdf, shards), _PACKED)
        return found.groupBy("shard").applyInPandas(_by_document, "_doc bigint, _found binary")

    def joined(found: DataFrame) -> DataFrame:
        return docs.join(found, docs["doc_id"] == found["_doc"], "left").select(*(docs[f"`{n}`"] for n in names), "_found")

    hits = folder.store(met(texts.mapInArrow(index, _PACKED), _anchors))
    later = met(joined(hits).mapInArrow(extend, _PACKED), _later)
    number = F.lit(0).cast("bigint")
    added = (number.alias("n_words"), number.alias("n_removed"), F.lit("").alias("kept_text"))
    return joined(later).mapInArrow(remove, docs.select("*", *added).schema)
