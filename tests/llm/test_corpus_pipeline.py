"""The stages in a row on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def tables(spark, scratch):
    rng = random.Random(9)
    text = lambda n: " ".join(f"{rng.choice('abcdefg')}{rng.choice('xyz')}{rng.randrange(999)}" for _ in range(n))
    passage, item = text(60), text(20)
    rows = [(i, text(80)) for i in range(40)]
    rows += [(100, rows[0][1]), (101, f"{text(30)} {passage}"), (102, f"{passage} {text(30)}"), (103, f"{text(40)} {item}")]
    rows += [(104, None), (105, "12 34"), (106, "")]
    docs = [(i, t, None if i % 7 == 0 else "aa", "s", len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id: r for r in docs.collect()})
    assert set(kept[0]) == {*range(40), 100, 101, 102, 103} and kept[0][7].lang == "aa"
    assert set(kept[1]) == set(kept[0]) - {100}
    assert {i for i in kept[2] if kept[2][i].text != kept[1][i].text} == {102} and len(kept[2][102].text.split()) == 30
    assert {i for i in kept[3] if kept[3][i].text != kept[2][i].text} == {103}
    assert all(r.n_chars == len(r.text) for r in kept[3].values())
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.collect()} == set(kept[3])
