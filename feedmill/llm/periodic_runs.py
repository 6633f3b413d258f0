"""Find stretches of text that repeat with a period, and collapse them to their first period.

A run is a stretch of words that repeats every ``period`` words, at least
``exponent`` times over, and that no neighbouring word continues.  Each of its
words therefore occurs at least ``exponent`` times in it.  Words that occur less
often in a text can't be part of a run and split the text into segments; in
these, further words are too rare, and so on until nothing changes.  Ordinary
text falls apart within a few rounds.

What survives is scanned for lags: the distance from each block of words to the
next equal block.  Inside a run with period ``q``, blocks of ``q`` to ``2q - 1``
words recur after exactly ``q`` words, so a run shows as a stretch of equal lags.
Blocks double in length from scan to scan, which covers every period; the cost
grows with the length of the segments times its logarithm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.text import batch_slices

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SLICE_BYTES = 1 << 23


def split_by_frequency(words: np.ndarray, texts: np.ndarray, shortest: int, exponent: int) -> list[np.ndarray]:
    """Positions of the words that may be part of a run, as arrays of whole segments in order.

    ``words`` numbers the distinct words and ``texts`` tells which text each one
    is from.  Segments are stretches of consecutive positions within a text.
    """
    at, segment = np.arange(len(words)), texts
    stable = []
    while len(at):
        _, word, counts = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        often = counts[word] >= exponent
        split = np.zeros(segment[-1] + 1, bool)
        split[segment[~often]] = True
        stable.append(at[~split[segment]])
        left = often & split[segment]
        at, segment = at[left], segment[left]
        if len(at):
            begins = (np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)
            segment = np.cumsum(begins) - 1
            long = np.bincount(segment)[segment] >= shortest
            at, segment = at[long], segment[long]
    return stable


def scan_lags(names: np.ndarray, segments: np.ndarray, shortest: int, exponent: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in ``names``.

    Equal words have equal names.  ``segments`` numbers the segment of each;
    the last name of a segment must occur nowhere else.
    """
    found = [np.empty((0, 3), np.int64)]
    at = np.arange(len(names))
    block = 1
    while len(at):
        order = np.argsort(names, kind="stable")
        new_name = np.diff(names[order], prepend=-1) != 0
        lag = np.zeros(len(at), np.int64)
        lag[order[:-1]] = np.where(new_name[1:], 0, np.diff(order))
        lag[(lag <= block // 2) | (lag > block)] = 0
        edges = np.flatnonzero(np.diff(lag, prepend=-1, append=-1))
        starts, stops = edges[:-1], edges[1:]
        period = lag[starts]
        length = stops - starts - 1 + block + period
        runs = (period > 0) & (length >= np.maximum(shortest, exponent * period))
        found.append(np.stack([at[starts], length, period], axis=1)[runs])
        # blocks of twice the length are named by the names of their halves
        half = np.empty(len(at), np.int64)
        half[order] = np.cumsum(new_name)
        names = half * (len(at) + 1)
        names[:-block] += half[block:]
        block *= 2
        long = np.bincount(segments)[segments] > exponent * (block // 2 + 1)
        at, names, segments = at[long], names[long], segments[long]
    return np.concatenate(found)


def find_runs(words: np.ndarray, texts: np.ndarray, shortest: int = 6, exponent: int = 4) -> np.ndarray:
    """Rows ``(start, length, period)`` of the runs of every text, by start and period."""
    pieces = split_by_frequency(words, texts, shortest, exponent)
    at = np.sort(np.concatenate([np.empty(0, np.int64), *pieces]))
    if not len(at):
        return np.empty((0, 3), np.int64)
    segments = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(texts[at], prepend=-1) != 0)) - 1
    last = np.flatnonzero(np.diff(segments, append=-1))
    names = np.insert(words[at], last + 1, words.max() + 1 + np.arange(len(last)))
    runs = scan_lags(names, np.insert(segments, last + 1, segments[last]), shortest, exponent)
    runs[:, 0] = np.insert(at, last + 1, -1)[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array, shortest: int, exponent: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    found = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    pieces, owners = pc.list_flatten(found), pc.list_parent_indices(found)
    real = pc.greater(pc.binary_length(pieces), 0)
    pieces, owner = pieces.filter(real), owners.filter(real).to_numpy().astype(np.int64)
    words = pieces.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(words, owner, shortest, exponent) if len(words) else np.empty((0, 3), np.int64)
    firsts = np.searchsorted(owner, np.arange(len(texts) + 1))
    run_owner = owner[runs[:, 0]]

    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[firsts]
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.filter(pa.array(kept)))
    columns = [pa.array(x) for x in (runs[:, 0] - firsts[run_owner], runs[:, 1], runs[:, 2])]
    places = np.searchsorted(run_owner, np.arange(len(texts) + 1))
    structs = pa.StructArray.from_arrays(columns, fields=list(_RUN))
    return pa.ListArray.from_arrays(pa.array(places, pa.int32()), structs), pc.binary_join(lists, " ")


def collapse_runs(docs: DataFrame, shortest: int = 6, exponent: int = 4) -> DataFrame:
    """Replace ``text`` by ``runs`` and ``collapsed_text`` in every row.

    ``runs`` lists each run of at least ``shortest`` words that holds its period
    ``exponent`` times (3 or more): its first word, counted from 0, its length
    and its smallest period in words, by start and period.  ``collapsed_text``
    is the text's words, joined by one space, without those that a run has
    after its first period.  Words are cut at ASCII white space and compared
    exactly.

    Null and empty texts have no runs and an empty collapsed text.  Whole texts
    are searched however long they are; a text takes some 100 bytes of memory a
    word.  Repeated rows and null ids are kept, and input columns named like the
    new ones are replaced.
    """
    if exponent < 3:
        raise ValueError("exponent must be at least 3")
    docs = docs.drop("runs", "collapsed_text")
    kept = [c for c in docs.columns if c != "text"]
    text_at = docs.columns.index("text")
    runs = F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    schema = docs.select(*(F.col(f"`{c}`") for c in kept), runs.alias("runs"), F.lit("").alias("collapsed_text")).schema

    def search(batches):
        for batch in batches:
            for part in batch_slices(batch, text_at, _SLICE_BYTES):
                columns = [c for i, c in enumerate(part.columns) if i != text_at]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *_collapse(part.column(text_at), shortest, exponent)], names=schema.names
                )

    return docs.mapInArrow(search, schema)
