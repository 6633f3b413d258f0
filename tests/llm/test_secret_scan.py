"""Secrets in texts: the patterns against plain matching, and encoded keys and tokens.

All keys, tokens and passwords here are made up for the tests.
"""

from __future__ import annotations

import base64
import json
import random
import re

import pytest

from feedmill.llm.secret_scan import find_secrets, key_size, secret_spans

RNG = random.Random(4)


def _der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body)
    if size < 128:
        return bytes([tag, size]) + body
    width = (size.bit_length() + 7) // 8
    return bytes([tag, 0x80 | width]) + size.to_bytes(width, "big") + body


def _number(size: int) -> bytes:
    return _der(2, b"\x01" + RNG.randbytes(size - 1))


ZERO, ONE = _der(2, b"\0"), _der(2, b"\1")
ALGORITHM = _der(0x30, _der(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01"), b"\x05\0")
RSA = _der(0x30, ZERO, _number(129), _number(3), _number(128), *[_number(65) for _ in range(5)])
EC = _der(0x30, ONE, _der(4, RNG.randbytes(32)), _der(0xA0, _der(6, b"\x2a\x86\x48\xce\x3d\x03\x01\x07")))
WRAPPED = _der(0x30, ZERO, ALGORITHM, _der(4, RSA))
PUBLIC = _der(0x30, ALGORITHM, _der(3, b"\0" + _der(0x30, _number(129), _number(3))))


def _string(data: bytes) -> bytes:
    return len(data).to_bytes(4, "big") + data


OPENSSH = b"openssh-key-v1\0" + b"".join(map(_string, (b"none", b"none", b""))) + b"\0\0\0\1" + _string(RNG.randbytes(51)) + _string(RNG.randbytes(136))


def _token(header: dict, claims: dict) -> str:
    parts = [json.dumps(header).encode(), json.dumps(claims).encode(), RNG.randbytes(32)]
    return ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in parts)


def _found(text: str, kind: str) -> list[str]:
    return [text[a:b] for k, a, b in secret_spans(text) if k == kind]


@pytest.mark.parametrize("key", [RSA, EC, WRAPPED, OPENSSH])
def test_private_keys_in_any_form(key):
    plain = base64.b64encode(key).decode()
    lines = [plain[i : i + 64] for i in range(0, len(plain), 64)]
    for sep in ("\n", "\r\n", "\\n", "\n  "):
        body = sep.join(lines)
        text = f"é💡 -----BEGIN PRIVATE KEY-----{sep}{body}{sep}-----END PRIVATE KEY-----"
        assert _found(text, "private_key") == [body]
    assert _found(f"x={plain}", "private_key") == [plain]
    assert _found(f"key {key.hex()}, {key.hex().upper()}!", "private_key") == [key.hex(), key.hex().upper()]


def test_text_after_a_key_is_no_part_of_it():
    key = _der(0x30, ONE, _der(4, RNG.randbytes(31)))  # 36 bytes: no padding ends the base64 digits
    plain = base64.b64encode(key).decode()
    assert _found(f"{plain}\nand then prose", "private_key") == [plain]


def test_what_only_looks_like_a_key():
    for data in (PUBLIC, RSA[:-1], RSA[:4] + b"\xff" + RSA[5:], _der(0x30, ZERO, ZERO), b"0" + RNG.randbytes(90)):
        assert key_size(data) is None
        assert not _found(base64.b64encode(data).decode(), "private_key")
    assert key_size(OPENSSH[:-1]) is None and key_size(b"") is None and key_size(b"openssh-key-v1\0") is None
    assert not _found("x" + base64.b64encode(EC).decode(), "private_key")


def test_signed_tokens():
    good = _token({"alg": "HS256", "typ": "JWT"}, {"sub": "someone"})
    assert _found(f"Authorization: Bearer {good}.", "signed_token") == [good]
    for text in (
        _token({"typ": "JWT"}, {"sub": "someone"}),
        _token({"alg": 5}, {"sub": "someone"}),
        good.rsplit(".", 1)[0],
        "eyes.open.wide",
        "ey" + "x" * 50 + ".abc.def",
        f"a{good}",
        f"{good}.more",
    ):
        assert not _found(text, "signed_token")


def test_patterns_equal_plain_matching():
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([a-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = [("assign", assign, 12, 2), ("access", re.compile("AKIA[A-Z0-9]+"), 18, 0), ("hex", re.compile("[0-9a-f]+"), 16, 0)]
    rng = random.Random(8)
    parts = ["password", "ToKen", "api_key", "apikey", "secret", ":", "=", " ", '"', "'", "AKIA", "ABCDEFGH", "0123456789", "abcdef", "xyz_", "é", "ſecret", "\n", "toKen"]
    hits = 0
    for _ in range(12_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        expected = [(m.start(), n, m.end()) for n, (_, p, size, group) in enumerate(kinds) for m in p.finditer(text) if len(m[group]) >= size]
        assert secret_spans(text) == [(kinds[n][0], a, b) for a, n, b in sorted(expected)]
        hits += len(expected)
    assert hits > 500


def test_documents(spark):
    long = "word " * 200_000 + "password=hunter2hunter2"
    rows = [(1, "💡 token: abcdefghijkl"), (None, None), (3, ""), (1, "💡 token: abcdefghijkl"), (4, long)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, secrets string")
    got = sorted(((r.doc_id, [tuple(s) for s in r.secrets]) for r in find_secrets(docs).collect()), key=str)
    span = [("assign", 2, 21)]
    assert got == sorted([(1, span), (1, span), (None, []), (3, []), (4, [("assign", 1_000_000, 1_000_023)])], key=str)
    assert find_secrets(docs.limit(0)).collect() == []
