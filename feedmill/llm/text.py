"""Words and their hashes, shared by the operators that compare texts.

Texts reach Python as UTF-8 bytes: ``bytes.split`` then cuts exactly at
space and the control characters 9 to 13, and ``bytes.lower`` changes only
A to Z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def hash_words(words: list[bytes]) -> np.ndarray:
    """XXH64 of each word, as unsigned 64-bit integers."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is a usable hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes, in order.

    The polynomial of each run is the difference of two prefix sums, modulo
    2^64, so the cost per run does not depend on ``width``.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power = np.full(len(hashes), _BASE, np.uint64)
    power[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(power))])
    back = np.full(n, _INVERSE, np.uint64)
    back[0] = 1
    return mix((sums[width:] - sums[:n]) * np.cumprod(back))


def in_chunks(rows: Iterable[tuple], limit: int) -> Iterator[list[tuple]]:
    """Group rows whose last field is their size into lists of about ``limit`` in total.

    A row larger than the limit stands alone, so memory follows the limit
    or the longest single text.
    """
    chunk: list[tuple] = []
    total = 0
    for row in rows:
        if chunk and total + row[-1] > limit:
            yield chunk
            chunk, total = [], 0
        chunk.append(row)
        total += row[-1]
    if chunk:
        yield chunk


def batch_slices(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the texts of ``column`` reach about ``limit`` bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    group = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, stop in zip(cuts, [*cuts[1:], len(sizes)]):
        yield batch.slice(start, stop - start)


def id_remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a stable way to hold rows out."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(divisor))
