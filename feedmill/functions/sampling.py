"""Repeatable sampling by key.

A row is kept when the first 8 hex digits of ``md5("<seed>:<key>")``, read as
an unsigned 32-bit number, fall below ``fraction * 2**32``.  The decision
depends only on the key, so every copy of a record gets the same answer on
any executor, in batch and in a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def sample_bucket(key: Column | str, seed: int) -> Column:
    """Unsigned 32-bit number taken from the MD5 digest of ``"<seed>:<key>"``."""
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_sample(key: Column | str, fraction: float, seed: int) -> Column:
    """True when the key is in the sample; null keys are never in it."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    col = F.col(key) if isinstance(key, str) else key
    return col.isNotNull() & (sample_bucket(col, seed) < F.lit(fraction * TWO_POW_32))
