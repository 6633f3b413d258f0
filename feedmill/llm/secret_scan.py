"""Find credentials in texts by pattern and by decoding what looks encoded.

Three patterns name likely secrets: an assignment to a name like ``password``, an
access key id, and a long run of hexadecimal digits.  Beside these, runs of base64
or hexadecimal digits that could begin a private key are decoded and read as one,
and three dotted parts as a signed token.  Only data whose structure holds all the
way through is reported: every nested length must fit, a key must have the fields of
its kind, and a token's header must name its algorithm.  So random data, public keys
and images are passed over, and keys without a telling name are still found.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_MIN_ASSIGNED = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_LINE_BREAK = re.compile(r"(?:\\r)?(?:\\n|\r?\n)[ \t]*")
_MORE_BASE64 = rf"[A-Za-z0-9+/]{{14,}}(?:{_LINE_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}"

#: How a DER sequence and an OpenSSH key begin in base64, on one or more lines, and in hexadecimal digits.
#: Each starts a run of digits; that is tested after the first letters, which are quick to search for.
_ENCODED_KEYS = (
    re.compile(r"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\nM))[A-P]" + _MORE_BASE64),
    re.compile(r"b3B(?:(?<![A-Za-z0-9+/]b3B)|(?<=\\nb3B))lbnNzaC1rZXktdjE" + _MORE_BASE64),
)
_HEX_KEYS = (
    re.compile(r"30(?<![0-9A-Fa-f]30)[0-9A-Fa-f]{60,}"),
    re.compile(r"6[Ff](?<![0-9A-Fa-f]6[Ff])70656[Ee]737368[0-9A-Fa-f]{60,}"),
)
_TOKEN = re.compile(
    r"ey(?<![A-Za-z0-9_.-]ey)([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+(?![A-Za-z0-9_-]|\.[A-Za-z0-9_-])"
)

_OPENSSH = b"openssh-key-v1\0"

# DER tags of the fields that make up private keys
_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _der_value(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and stop of the value at ``at``, or None where no definite length stands."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start : start + width], "big"), start + width
    return data[at], start, start + size


def _der_fields(data: bytes, start: int, stop: int) -> list[tuple[int, int, int]] | None:
    """The values that fill ``data[start:stop]`` exactly, or None."""
    fields = []
    while start < stop:
        field = _der_value(data, start)
        if field is None or field[2] > stop:
            return None
        fields.append(field)
        start = field[2]
    return fields


def _is_private_key(data: bytes) -> bool:
    """True for one DER sequence with the fields of an RSA, DSA, EC or wrapped private key."""
    outer = _der_value(data, 0)
    if outer is None or outer[0] != _SEQUENCE or outer[2] != len(data):
        return False
    fields = _der_fields(data, outer[1], outer[2])
    if not fields or fields[0][0] != _INTEGER or fields[0][2] - fields[0][1] != 1:
        return False
    tags = [tag for tag, _, _ in fields]
    version = data[fields[0][1]]
    if set(tags) == {_INTEGER}:
        return version == 0 and len(tags) in (6, 9) and all(b > a for _, a, b in fields)
    if version == 1 and tags[1] == _OCTETS:
        return fields[1][2] - fields[1][1] >= 16 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    if version in (0, 1) and tags[1:3] == [_SEQUENCE, _OCTETS]:
        algorithm = _der_fields(data, fields[1][1], fields[1][2])
        return bool(algorithm) and algorithm[0][0] == _OID and fields[2][2] - fields[2][1] >= 16
    return False


def _openssh_size(data: bytes) -> int | None:
    """Bytes that an OpenSSH private key at the start of ``data`` takes, or None."""
    at, count = len(_OPENSSH), 0
    # cipher, key derivation and its options; then the number of keys, each public key, and the private part
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    count, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    if not 1 <= count <= 16:
        return None
    for _ in range(count + 1):
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if not size or at > len(data):
            return None
    return at


def key_size(data: bytes) -> int | None:
    """Length of the private key at the start of ``data``, or None if there is none."""
    if data.startswith(_OPENSSH):
        return _openssh_size(data)
    outer = _der_value(data, 0)
    if outer is None or outer[2] > len(data) or not _is_private_key(data[: outer[2]]):
        return None
    return outer[2]


def _keys(text: str) -> Iterator[tuple[int, int]]:
    for match in chain.from_iterable(p.finditer(text) for p in _ENCODED_KEYS):
        lines, at = [], match.start()
        for gap in _LINE_BREAK.finditer(text, at, match.end()):
            lines.append((at, gap.start()))
            at = gap.end()
        lines.append((at, match.end()))
        digits = "".join(text[a:b] for a, b in lines).rstrip("=")
        size = key_size(_decoded(digits, b"+/"))
        if size:
            left = -(-size * 4 // 3)
            for start, stop in lines:
                if left <= stop - start:
                    end = start + left
                    while end < match.end() and text[end] == "=":
                        end += 1
                    yield match.start(), end
                    break
                left -= stop - start
    for match in chain.from_iterable(p.finditer(text) for p in _HEX_KEYS):
        digits = match[0]
        size = key_size(bytes.fromhex(digits[: len(digits) // 2 * 2]))
        if size:
            yield match.start(), match.start() + 2 * size


def _decoded(digits: str, last_two: bytes) -> bytes:
    """Bytes of unpadded base64; a single digit left over holds none."""
    if len(digits) % 4 == 1:
        digits = digits[:-1]
    return base64.b64decode(digits + "=" * (-len(digits) % 4), last_two)


def _decoded_object(part: str) -> dict | None:
    """The JSON object in URL-safe base64, or None."""
    try:
        value = json.loads(_decoded(part, b"-_"))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    for match in _TOKEN.finditer(text):
        header = _decoded_object("ey" + match[1])
        if header and isinstance(header.get("alg"), str) and _decoded_object(match[2]) is not None:
            yield match.span()


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets in code points, by start and then in the order of ``KINDS``."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _MIN_ASSIGNED]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("private_key", *span) for span in _keys(text)]
    found += [("signed_token", *span) for span in _tokens(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``secrets`` in every row: ``kind``, ``start`` and ``end`` of each span.

    ``start`` and ``end`` (excluded) count code points.  Spans of one pattern don't
    overlap, those of different kinds may: a key assigned to ``secret`` is an
    assignment and a private key.  Null and empty texts have no secrets.  Whole
    texts are searched, however long.  Repeated rows and null ids are kept, and an
    input column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    text_at = docs.columns.index("text")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    none = F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>")
    schema = docs.select(*kept, none.alias("secrets")).schema
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text.as_py() or "")]
                for text in batch.column(text_at)
            ]
            columns = [c for i, c in enumerate(batch.columns) if i != text_at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, spans)], names=schema.names)

    return docs.mapInArrow(scan, schema)
