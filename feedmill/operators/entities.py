"""Per-status entity lists: URLs, hashtags, mentions, and a who-addressed-whom line.

Input is a DataFrame of statuses from ``feedmill.sources.feed.statuses``.
Everything here is a projection or a ``posexplode`` of arrays already in
the row: no shuffle, no Python, one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that count as blank around a URL: U+0000 to U+0020.
_NON_BLANK = r"[^\x00-\x20]"

# Fixed pieces of the output lines: the gap between a text and its URLs, the
# separator after the author of a digest line, and the separator before its text.
URL_GAP = "    "
DIGEST_AFTER_AUTHOR = " >>>>> "
DIGEST_BEFORE_TEXT = " --------------- "


def kept_urls(urls: Column | str = "urls") -> Column:
    """The expanded URLs that are non-null and hold a character above U+0020, untrimmed."""
    col = F.col(urls) if isinstance(urls, str) else urls
    return F.filter(col, lambda u: u.isNotNull() & u.rlike(_NON_BLANK))


def _null_as_word(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def status_urls(statuses: DataFrame) -> DataFrame:
    """``(id, screen_name, pos, url)``: kept URLs of each status in entity order."""
    return statuses.select(
        "id", "screen_name", F.posexplode(kept_urls()).alias("pos", "url")
    )


def text_with_urls(statuses: DataFrame) -> DataFrame:
    """``(id, text_with_urls)``: text, four spaces, then each kept URL and a space.

    Only statuses with at least one kept URL appear.
    """
    return (
        statuses.select("id", "text", kept_urls().alias("_urls"))
        .where(F.size("_urls") > 0)
        .select(
            "id",
            F.concat(
                _null_as_word(F.col("text")),
                F.lit(URL_GAP),
                F.concat_ws("", F.transform("_urls", lambda u: F.concat(u, F.lit(" ")))),
            ).alias("text_with_urls"),
        )
    )


def status_hashtags(statuses: DataFrame) -> DataFrame:
    """``(id, screen_name, pos, hashtag)``: hashtag entities in order, prefixed with ``#``."""
    return statuses.select(
        "id", "screen_name", F.posexplode("hashtags").alias("pos", "tag")
    ).select("id", "screen_name", "pos", F.concat(F.lit("#"), F.col("tag")).alias("hashtag"))


def status_mentions(statuses: DataFrame) -> DataFrame:
    """``(id, screen_name, pos, mention)``: mentioned screen names in order, repeats kept."""
    return statuses.select(
        "id", "screen_name", F.posexplode("mentions").alias("pos", "mention")
    )


def status_digest(statuses: DataFrame) -> DataFrame:
    """``(id, screen_name, mentions, reply_to, text, line)``: who addressed whom.

    ``line`` is the author, `` >>>>> ``, each mention followed by a space,
    one more space, the reply target or ``null``, `` --------------- ``, and
    the text (``null`` when missing).  Nothing is trimmed or case-folded.
    """
    mentions_part = F.concat_ws(
        "", F.transform("mentions", lambda m: F.concat(_null_as_word(m), F.lit(" ")))
    )
    line = F.concat(
        F.col("screen_name"),
        F.lit(DIGEST_AFTER_AUTHOR),
        mentions_part,
        F.lit(" "),
        _null_as_word(F.col("in_reply_to_screen_name")),
        F.lit(DIGEST_BEFORE_TEXT),
        _null_as_word(F.col("text")),
    )
    return statuses.select(
        "id",
        "screen_name",
        "mentions",
        F.col("in_reply_to_screen_name").alias("reply_to"),
        "text",
        line.alias("line"),
    )
