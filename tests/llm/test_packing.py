"""Packed pieces add up to the tokens of every document."""

from __future__ import annotations

import os
import random
import zlib
from array import array

import pytest

from feedmill.llm import packing

WORDS = ["Hello", "wor'ld", "É", "don't", "á", "x\x1cy", "<|endoftext|>", "123", "　", "\xa0b", "ΑΣ", "💡", "\x85", "Straße,'s", "ÀÉ''S", "a×b÷c", "it'LL...42", "ªº", "İx"]


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_round_trip(spark, tokenizer_file):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    rows = [(i, rng.choice([" ", "\n", "  "]).join(rng.choices(WORDS, k=rng.randrange(400)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, " ".join(rng.choices(WORDS, k=9000)))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, ids string").repartition(3)
    window = 256
    got = packing.pack(docs, tokenizer_file, window=window, open_windows=4).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in rows:
        ids = array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    fills = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        fills.append(at)
    assert max(fills) == window and sum(f < window for f in fills) <= 1


def test_forgotten_words_are_encoded_again(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encode = packing.WordEncoder(file.read(), remembered=5)
    texts = [f"word{i} same" for i in range(40)]
    assert [encode([t])[0] for t in texts] == encode(texts)


def test_nulls_and_empty(spark, tokenizer_file):
    docs = spark.createDataFrame([(None, "a"), (None, None), (3, "a")], "doc_id bigint, text string")
    got = packing.pack(docs, tokenizer_file).collect()
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in got) == [(0, 1), (0, 2), (3, 2)]
    assert packing.pack(docs.limit(0), tokenizer_file).collect() == []
