"""Language identification on made-up languages, with rows held out."""

from __future__ import annotations

import random

import numpy as np

from feedmill.llm import language

SYLLABLES = {"aa": "ka to mi re su", "bb": "sch ung ein pf ä", "cc": "eau que ment é oi", "dd": "the ing an of wh"}


def _text(rng, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, x, rng.randrange(5, 80)), x) for i in range(75) for x in SYLLABLES]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id bigint, text string, lang string, score double")
    odd = [(None, "aa"), ("x", None), ("", "bb")]
    model = language.fit_languages(docs.select("text", "lang").union(spark.createDataFrame(odd, "text string, lang string")))
    fresh = [(_text(rng, x, 12), x) for _ in range(50) for x in SYLLABLES] + [(None, "und"), ("", "und"), ("12 ½²① !?", "und")]
    found = language.identify_languages(spark.createDataFrame(fresh, "text string, score string"), model).collect()
    right = [r.lang_pred == want for r, (_, want) in zip(found, fresh)]
    assert np.mean(right) > 0.98 and all(right[-3:])
    assert all(0 <= r.score <= 1 for r in found)


def test_prediction_ignores_neighbouring_texts():
    rng = random.Random(4)
    counts = {}
    for lang in SYLLABLES:
        features, _ = language.trigram_features([_text(rng, lang, 500)])
        counts[lang] = np.bincount(features, minlength=language.FEATURES)
    model = language.LanguageModel(counts)
    texts = [_text(rng, x, 3) for x in SYLLABLES for _ in range(5)] + ["a", ""]
    together = model.predict(texts, 0.02)
    assert [model.predict([t], 0.02)[0] for t in texts] == together


def test_codewords_differ_in_several_bits():
    for n in (3, 4, 6, 7, 30):
        code = language.codewords(n)
        distance = (code[:, None] != code[None]).sum(-1) + 99 * np.eye(n, dtype=int)
        assert distance.min() >= 2 and (n < 4 or distance.min() >= 4)


def test_few_or_no_languages(spark):
    texts = spark.createDataFrame([("abc",), ("1",)], "text string")
    assert language.identify_languages(texts.limit(0), language.fit_languages(texts.selectExpr("text", "text lang"))).collect() == []
    for rows, want in (([], "und"), ([("abc", "aa")], "aa")):
        model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
        assert [r.lang_pred for r in language.identify_languages(texts, model).collect()] == [want, "und"]
