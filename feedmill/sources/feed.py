"""Typed view of the raw status feed.

Each feed message is one line of text: a status as a JSON object, a notice
(``delete``, ``limit``, ``scrub_geo``, ``warning``), or junk.  ``parse_feed``
parses every message exactly once with ``from_json`` against a narrow
schema that holds only the fields the jobs read, and derives:

* ``is_status``: the message is a single JSON object whose
  ``user.screen_name`` is not null, whatever its type;
* typed fields: integer ``id``, ``retweet_count`` (a JSON integer or a
  string of decimal digits, else null), creation ``event_time`` and its UTC
  ``hour``, and the hashtag, URL and mention lists.

Parsing is permissive: a field of an unexpected JSON type becomes null and
the rest of the message still parses, and a line that is not JSON at all
becomes a row with every field null.  A number, boolean or object given
where a string belongs (author, text, reply target) is null as well; the
rare values that look like one are checked against a variant parse.  A malformed line therefore never
fails a job; it simply is not a status.

The parse sits in a ``Generate`` node (``inline(array(struct))``) so that a
filter on a parsed field cannot be pushed below it and re-run the parser.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmill.functions.numbers import integer_or_null
from feedmill.functions.times import hour_start, parse_created_at

_STR = T.StringType()


def _list_of(field: str) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(field, _STR)]))


# The fields of a feed message that the jobs read.  retweet_count is read as
# text because it arrives as a number or as a string; notices are read as
# text only to see whether their key is present.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", _STR),
        T.StructField("text", _STR),
        T.StructField("lang", _STR),
        T.StructField("retweet_count", _STR),
        T.StructField("in_reply_to_screen_name", _STR),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("user", T.StructType([T.StructField("screen_name", _STR)])),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField("hashtags", _list_of("text")),
                    T.StructField("urls", _list_of("expanded_url")),
                    T.StructField("user_mentions", _list_of("screen_name")),
                ]
            ),
        ),
        T.StructField(
            "delete",
            T.StructType(
                [T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))]
            ),
        ),
        T.StructField("limit", _STR),
        T.StructField("scrub_geo", _STR),
        T.StructField("warning", _STR),
        T.StructField(
            "retweeted_status",
            T.StructType([T.StructField("user", T.StructType([T.StructField("screen_name", _STR)]))]),
        ),
        T.StructField("_corrupt_record", _STR),
    ]
)

# Strict JSON: no single-quoted strings, no NaN or Infinity literals.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# JSON insignificant whitespace around the document.
_JSON_WS = " \t\n\r"

MESSAGE_KINDS = ("malformed", "status", "delete", "limit", "scrub_geo", "warning", "other")


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def is_json_object_text(value: Column) -> Column:
    """True when the text, without surrounding JSON whitespace, is one braced value and no more.

    ``from_json`` ignores anything after the first complete value.  Inside
    valid JSON a closing brace is followed by a comma, a bracket or another
    brace, and every one has an opening brace, unless they stand in a string;
    only rows that break this are parsed again, as the sole element of a list
    and as a field of an object: text that closes the one early is wrong in the
    other.  Objects joined by commas keep to it, as lists of objects do, so where
    one object follows another the elements of that list are counted.
    """
    body = F.btrim(value, F.lit(_JSON_WS))
    listed = F.concat(F.lit("["), value, F.lit("]"))
    single = F.coalesce(F.json_array_length(listed) == 1, F.lit(False))
    field = F.try_parse_json(F.concat(F.lit('{"a":'), value, F.lit("}")))
    alone = single & F.try_parse_json(listed).isNotNull() & field.isNotNull()
    opened, closed = (F.length(F.replace(body, F.lit(brace), F.lit(""))) for brace in "{}")
    odd = (opened != closed) | body.rlike(r"\}\s*([^\s,\]}]|\]\s*,\s*[\[{])")
    return (
        body.startswith("{")
        & body.endswith("}")
        & F.when(odd, alone)
        .when(body.rlike(r"\}\s*,\s*\{"), single)
        .otherwise(F.lit(True))
    )


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is one syntactically valid JSON object.

    ``parsed`` is the permissive ``from_json`` of ``value``.  It marks a
    corrupt record both for a syntax error and for a field of an unexpected
    type; only for those rare rows is the text parsed a second time, as a
    variant, to tell the two apart.
    """
    return (
        is_json_object_text(value)
        & parsed.isNotNull()
        & F.when(
            parsed["_corrupt_record"].isNotNull(), F.try_parse_json(value).isNotNull()
        ).otherwise(F.lit(True))
    )


# How Spark's JSON reader prints a number, boolean, object or array read into a string field.
_NON_STRING_TOKEN = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false)$|^[\[{]"

# Variant type names of JSON integers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _json_type(value: Column, path: str) -> Column:
    """Variant type name of the value at ``path`` (a second parse; used only on rare rows)."""
    return F.schema_of_variant(F.variant_get(F.try_parse_json(value), path, "variant"))


def _string_or_null(text: Column, value: Column, path: str) -> Column:
    """``text`` when the field at ``path`` is a JSON string, else null.

    The reader renders numbers, booleans, objects and arrays as text in a
    string field; only text that looks like one of those is checked again
    against the actual JSON type.
    """
    return F.when(
        text.rlike(_NON_STRING_TOKEN),
        F.when(_json_type(value, path) == "STRING", text),
    ).otherwise(text)


def _retweet_count(text: Column, value: Column) -> Column:
    """A JSON integer or a string of digits as a 64-bit integer, else null.

    Read as text, a JSON integer and a string of digits look alike; only a
    leading minus sign needs the JSON type to decide (allowed for an
    integer, not for a digit string).
    """
    number = integer_or_null(text)
    return F.when(
        text.startswith("-"),
        F.when(_json_type(value, "$.retweet_count").isin(*_INTEGER_TYPES), number),
    ).otherwise(number)


def _field_list(arr: Column, field: str, value: Column, path: str) -> Column:
    """The string ``field`` of every element of the list at ``path``; null where it is no JSON string.

    As in ``_string_or_null``, only lists with text that looks like another
    type are read again with their actual types.
    """
    texts = F.transform(arr, lambda e: e[field])
    typed = F.transform(
        F.try_variant_get(F.try_parse_json(value), path, "array<variant>"),
        lambda e: F.when(
            F.schema_of_variant(F.try_variant_get(e, f"$.{field}", "variant")) == "STRING",
            F.try_variant_get(e, f"$.{field}", "string"),
        ),
    )
    doubtful = F.exists(texts, lambda t: F.coalesce(t.rlike(_NON_STRING_TOKEN), F.lit(False)))
    return F.coalesce(F.when(doubtful, typed).otherwise(texts), _empty_strings())


def _has_key(parsed: Column, value: Column, key: str) -> Column:
    """True when the message has the top-level ``key``, whatever its value."""
    named = F.when(value.contains(f'"{key}"'), F.array_contains(F.json_object_keys(value), key))
    return parsed.isNotNull() | F.coalesce(named, F.lit(False))


# For each parsed column, the message fields it is read from.
_SOURCES: dict[str, tuple[str, ...]] = {
    "id": ("id",),
    "created_at_text": ("created_at",),
    "event_time": ("created_at",),
    "hour": ("created_at",),
    "text": ("text",),
    "lang": ("lang",),
    "retweet_count": ("retweet_count",),
    "in_reply_to_screen_name": ("in_reply_to_screen_name",),
    "in_reply_to_status_id": ("in_reply_to_status_id",),
    "screen_name": (),
    "hashtags": ("entities.hashtags",),
    "urls": ("entities.urls",),
    "mentions": ("entities.user_mentions",),
    "deleted_id": ("delete",),
    "has_delete": ("delete",),
    "has_limit": ("limit",),
    "has_scrub_geo": ("scrub_geo",),
    "has_warning": ("warning",),
    "retweeted_author": ("retweeted_status",),
}

PARSED_COLUMNS = tuple(_SOURCES)


def message_schema(columns: Iterable[str] | None = None) -> T.StructType:
    """The part of ``MESSAGE_SCHEMA`` needed to derive ``columns`` (all when None).

    The author and the corrupt-record marker are always included, since
    every parsed row needs them to decide whether it is a status.  A
    narrower schema lets the JSON parser skip whole subtrees.
    """
    if columns is None:
        return MESSAGE_SCHEMA
    wanted = {"user", "_corrupt_record"}
    nested: dict[str, set[str]] = {}
    for c in columns:
        if c not in _SOURCES:
            raise ValueError(f"unknown parsed column {c!r}; expected one of {PARSED_COLUMNS}")
        for path in _SOURCES[c]:
            top, _, sub = path.partition(".")
            wanted.add(top)
            if sub:
                nested.setdefault(top, set()).add(sub)
    fields = []
    for f in MESSAGE_SCHEMA.fields:
        if f.name not in wanted:
            continue
        if f.name in nested:
            inner = [g for g in f.dataType.fields if g.name in nested[f.name]]
            f = T.StructField(f.name, T.StructType(inner))
        fields.append(f)
    return T.StructType(fields)


def parse_feed(
    feed: DataFrame, value_col: str = "value", columns: Iterable[str] | None = None
) -> DataFrame:
    """Add ``is_object``, ``is_status`` and the parsed, typed columns of every message.

    ``columns`` names the parsed columns wanted (default: all of
    ``PARSED_COLUMNS``); only the message fields they need are parsed.
    The input columns are carried along unchanged.
    """
    wanted = list(PARSED_COLUMNS if columns is None else dict.fromkeys(columns))
    value = F.col(value_col)
    parsed = F.from_json(value, message_schema(wanted), JSON_OPTIONS)
    keep = [F.col(c) for c in feed.columns]
    one = feed.select(*keep, F.inline(F.array(F.struct(parsed.alias("m")))))
    m = F.col("m")
    is_object = is_json_object(value, m)
    named = m["user"]["screen_name"]

    def derive(name: str) -> Column:
        if name in ("id", "in_reply_to_status_id"):
            return m[name]
        if name == "created_at_text":
            return m["created_at"]
        if name == "event_time":
            return parse_created_at(m["created_at"])
        if name == "hour":
            return hour_start(parse_created_at(m["created_at"]))
        if name in ("text", "lang"):
            return _string_or_null(m[name], value, f"$.{name}")
        if name == "retweet_count":
            return _retweet_count(m["retweet_count"], value)
        if name == "in_reply_to_screen_name":
            return _string_or_null(m["in_reply_to_screen_name"], value, "$.in_reply_to_screen_name")
        if name == "screen_name":
            return _string_or_null(named, value, "$.user.screen_name")
        if name == "hashtags":
            return _field_list(m["entities"]["hashtags"], "text", value, "$.entities.hashtags")
        if name == "urls":
            return _field_list(m["entities"]["urls"], "expanded_url", value, "$.entities.urls")
        if name == "mentions":
            return _field_list(m["entities"]["user_mentions"], "screen_name", value, "$.entities.user_mentions")
        if name == "deleted_id":
            return m["delete"]["status"]["id"]
        if name == "retweeted_author":
            return m["retweeted_status"]["user"]["screen_name"]
        key = name.removeprefix("has_")
        return _has_key(m[key], value, key)

    return one.select(
        *keep,
        is_object.alias("is_object"),
        (is_object & named.isNotNull()).alias("is_status"),
        *[derive(c).alias(c) for c in wanted],
    )


def statuses(feed: DataFrame, value_col: str = "value", columns: Iterable[str] | None = None) -> DataFrame:
    """Only the status messages of ``feed``, with the parsed ``columns`` (default all).

    Notices, blank lines, junk and cut-off JSON are dropped; redelivered
    statuses stay as separate rows.
    """
    return parse_feed(feed, value_col, columns).where(F.col("is_status"))


def message_kind() -> Column:
    """Kind of a parsed message; the first matching rule wins."""
    return (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("is_status"), F.lit("status"))
        .when(F.col("has_delete"), F.lit("delete"))
        .when(F.col("has_limit"), F.lit("limit"))
        .when(F.col("has_scrub_geo"), F.lit("scrub_geo"))
        .when(F.col("has_warning"), F.lit("warning"))
        .otherwise(F.lit("other"))
    )


def drop_malformed(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Only the messages that are one valid JSON object; blank, junk and cut-off lines are skipped."""
    parsed = parse_feed(messages, value_col, columns=[])
    return parsed.where(F.col("is_object")).select(*messages.columns)


def tweet_scan(spark, paths, columns: Iterable[str] | None = None) -> DataFrame:
    """Statuses of JSON-lines files (one message per line), with the parsed ``columns``.

    Only line feeds end a message, so a carriage return stays inside it.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("lineSep", "\n").text(path_list)
    return statuses(lines, columns=columns)
