"""Column expressions for cutting text into words.

Two notions of "word" are used across the library:

* tokens: maximal runs of characters other than the five whitespace
  delimiters space, tab, line feed, carriage return and form feed.  Case,
  punctuation, no-break space and vertical tab stay inside a token, so
  ``"cat,"`` and ``"Cat"`` are different words.  This is the classic
  word-count tokenizer.
* word runs: lower-cased maximal runs of Unicode letters, decimal digits
  and underscore, used to match keywords as whole words.

Both are JVM-side regular expressions, so they stay inside whole-stage
code generation and never send rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five token delimiters: space, tab, line feed, carriage return, form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Letters, decimal digits and underscore, for whole-word keyword matching.
WORD_RUN_PATTERN = r"[\p{L}\p{Nd}_]+"


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; empty for null or blank text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def word_runs(text: Column | str) -> Column:
    """Array of the lower-cased letter/digit/underscore runs of ``text``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(col), F.lit(WORD_RUN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def keyword_list(keywords: str | Iterable[str]) -> list[str]:
    """Normalise a keyword argument.

    A string is split at commas; every entry is trimmed and lower-cased and
    empty entries are dropped.  Order is kept and repeats removed.
    """
    parts = keywords.split(",") if isinstance(keywords, str) else list(keywords)
    out: list[str] = []
    for part in parts:
        word = part.strip().lower()
        if word and word not in out:
            out.append(word)
    return out
