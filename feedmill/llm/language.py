"""Language identification with error-correcting output codes.

Every language has a codeword of several bits.  One binary classifier per bit
looks at the character trigrams of a text and votes for the languages whose
bit is set or for the others.  The votes are compared with every codeword;
a wrong bit costs the more the surer the classifier was and the better it
separates its two sides, so a few wrong votes are outvoted.  The nearest
codeword names the language, and a second one that is almost as near flags
the text as ambiguous.

Trigram counts per language are summed over all labelled texts by Spark.
Only their totals, ``FEATURES`` numbers per language, reach the driver.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.text import in_chunks

FEATURES = 1 << 15
UNDETERMINED = "und"

_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
_ASCII = np.array([i if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; fractions, superscripts and circled digits are none."""
    return any(m[0].isalpha() for m in _LETTER_OR_NUMBER.finditer(text))


def trigram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in a row, and where each text starts.

    Characters of ASCII that aren't letters count as spaces.  Feature 0 is
    no trigram: it stands where two spaces start one, and at text borders.
    """
    padded = [f" {t.lower()}  " for t in texts]
    codes = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    hashed = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    features = np.maximum(hashed >> np.uint32(17), 1).astype(np.int32)
    features[(a == 32) & (b == 32)] = 0
    return features, np.cumsum([0, *map(len, padded[:-1])])


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language: all distinct splits for few languages, else well-spaced random ones."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 6:
        columns = [c for c in product((1, -1), repeat=languages) if -1 in c and c[0] == 1]
        return np.array(columns, np.float64).T
    bits, rng = 10 * int(np.ceil(np.log2(languages))), np.random.default_rng(languages)
    tries = [np.where(rng.random((languages, bits)) < 0.5, -1.0, 1.0) for _ in range(200)]
    return max(tries, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages)))


class LanguageModel:
    """Binary trigram classifiers and the codewords that their votes are decoded with."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages))
        share = np.array([counts[x] + 0.5 for x in self.languages]).reshape(-1, FEATURES)
        share /= share.sum(1, keepdims=True)
        ones, zeros = (self.code > 0).astype(float), (self.code < 0).astype(float)
        high = ones.T @ share / np.maximum(ones.sum(0), 1)[:, None]
        low = zeros.T @ share / np.maximum(zeros.sum(0), 1)[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            weights = np.nan_to_num(np.log(high / low), posinf=0, neginf=0)
        self.typical = np.maximum(((high - low) * weights).sum(1) / 2, 1e-9)
        weights[:, 0] = 0
        self.weights = np.ascontiguousarray(weights.T, np.float32)

    def losses(self, texts: list[str]) -> np.ndarray:
        """Loss of every codeword for every text, weighted by how well each bit separates."""
        features, starts = trigram_features(texts)
        votes = np.add.reduceat(self.weights[features], starts, 0, np.float64)
        known = np.add.reduceat(features > 0, starts, 0, np.int64)
        margins = votes / np.maximum(known, 1)[:, None] / self.typical
        wrong = np.logaddexp(0, -4 * margins[:, None, :] * self.code[None])
        return wrong @ (self.typical / self.typical.sum())

    def predict(self, texts: list[str], gap: float) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1, and whether another codeword is almost as near."""
        none = (UNDETERMINED, 0.0, False)
        if not self.languages or not texts:
            return [none] * len(texts)
        if len(self.languages) == 1:
            return [(self.languages[0], 1.0, False) if has_letter(t) else none for t in texts]
        loss = self.losses(texts)
        best = loss.argmin(1)
        chance = np.exp(4 * (loss.min(1, keepdims=True) - loss))
        score = 1 / chance.sum(1)
        close = np.partition(loss, 1, 1)[:, 1] - loss.min(1) < gap
        return [
            (self.languages[b], float(s), bool(c)) if has_letter(t) else none
            for t, b, s, c in zip(texts, best, score, close)
        ]


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text`` and ``lang``; rows with a null in either are left out."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = ((lang, t, len(t)) for lang, t in zip(*(c.to_pylist() for c in batch.columns)))
            for chunk in in_chunks(rows, 1 << 20):
                features, starts = trigram_features([t for _, t, _ in chunk])
                ends = [*starts[1:], len(features)]
                for lang in {x[0] for x in chunk}:
                    own = [features[a:b] for (x, _, _), a, b in zip(chunk, starts, ends) if x == lang]
                    found = np.bincount(np.concatenate(own), minlength=FEATURES)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at), pa.array(found[at])], names=["lang", "feature", "n"]
            )

    counted = (
        labelled.select("lang", "text")
        .dropna()
        .mapInArrow(count, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
    )
    counts: dict[str, np.ndarray] = {}
    for row in counted.toLocalIterator():
        counts.setdefault(row.lang, np.zeros(FEATURES))[row.feature] = row.n
    return LanguageModel(counts)


def identify_languages(docs: DataFrame, model: LanguageModel, gap: float = 0.02) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every row, judged by its whole ``text`` alone.

    A null text or one without a letter is ``und`` with score 0.  Columns of
    these names in the input are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def predict(batches):
        for batch in batches:
            rows = ((t or "", len(t or "")) for t in batch.column(at).to_pylist())
            found = [x for chunk in in_chunks(rows, 1 << 19) for x in sent.value.predict([t for t, _ in chunk], gap)]
            new = [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *new], names=[*batch.schema.names, "lang_pred", "score", "ambiguous"]
            )

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return docs.mapInArrow(predict, schema.schema)
