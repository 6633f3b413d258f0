"""Time expressions for status creation times and hourly layouts.

Everything here is independent of ``spark.sql.session.timeZone``: hours and
calendar fields are derived from epoch seconds, so a session in a zone with
a half-hour offset still files a status under its UTC hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creation times look like "Fri Mar 01 00:18:32 +0000 2024".  Spark refuses to
# parse the day-of-week field, so it is checked by this pattern and cut off
# before parsing the rest with CREATED_AT_REST_FORMAT.
WEEKDAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
CREATED_AT_REST_FORMAT = "MMM dd HH:mm:ss Z yyyy"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(text: Column | str) -> Column:
    """UTC instant of a ``EEE MMM dd HH:mm:ss Z yyyy`` string, or null when unreadable."""
    col = _col(text)
    return F.when(
        col.rlike(WEEKDAY_PREFIX),
        F.try_to_timestamp(F.substring(col, 5, 64), F.lit(CREATED_AT_REST_FORMAT)),
    )


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def slot_start(ts: Column | str, origin_epoch_seconds: int, slot_seconds: int) -> Column:
    """Start of the fixed-length slot holding ``ts``; slots are aligned to ``origin``."""
    secs = F.unix_seconds(_col(ts))
    offset = secs - F.lit(origin_epoch_seconds)
    return F.timestamp_seconds(secs - F.pmod(offset, F.lit(slot_seconds)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of the instant."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, day and hour of the instant in UTC, as integer columns."""
    col = _col(ts)
    day = utc_day(col)
    secs = F.unix_seconds(col)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": (F.pmod(secs, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int"),
    }


def epoch_millis_text(ts: Column | str) -> Column:
    """Epoch milliseconds of the instant as decimal text."""
    return F.unix_millis(_col(ts)).cast("string")
