"""Hidden Markov language model trained and applied by Spark.

Words fall into ``CLASSES`` classes by hash.  Latent states emit classes and
follow each other with learned probabilities; within its class, a word is
drawn by its smoothed count.  Every class keeps a share for words never seen,
so the model gives any text a probability, and those of all next words sum to
one.

Counts of words cover all training texts and stay in Spark.  Training is
Baum-Welch: each pass goes over all training texts in parallel, adds up the
expected counts of starts, transitions and emissions, and sets the parameters
anew.  For that, texts are cut into blocks of ``BLOCK`` words, computed side
by side.  Scores come from the scaled forward recursion over each whole text.

Frequent words have their counts sent to the executors, at most
``FREQUENT`` of them; the others are joined with the table of counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.text import hash_words, in_chunks
from feedmill.plans.workspace import RunFolder

CLASSES = 1 << 12
BLOCK = 128
FREQUENT = 200_000
_END = xxhash.xxh64_intdigest(b"\n")
_UNSEEN = 0.1


@dataclass
class States:
    """Probabilities of first states, of the next state, and of each class in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def padded(self) -> np.ndarray:
        """Emissions by class, with a last row for padding that says nothing about the state."""
        return np.vstack([self.emit.T, np.ones(len(self.start))])


def token_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the lower-cased words of a text and of the end after them."""
    return np.append(hash_words((text or b"").lower().split()), np.uint64(_END))


def expected_counts(states: States, blocks: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions over blocks of classes, in one flat array.

    ``blocks`` has a row per sequence; ``CLASSES`` stands for padding at its end.
    """
    emit, k = states.padded(), len(states.start)
    steps, n = blocks.shape[1], len(blocks)
    forward, scale = np.empty((steps, n, k)), np.empty((steps, n, 1))
    at = np.broadcast_to(states.start, (n, k))
    for t in range(steps):
        at = (at @ states.move if t else at) * emit[blocks[:, t]]
        scale[t] = at.sum(1, keepdims=True)
        at = forward[t] = at / scale[t]
    moves, back = np.zeros((k, k)), np.ones((n, k))
    for t in range(steps - 1, 0, -1):
        ahead = back * emit[blocks[:, t]] / scale[t]
        moves += forward[t - 1].T @ (ahead * (blocks[:, t] < CLASSES)[:, None])
        forward[t] *= back
        back = ahead @ states.move.T
    forward[0] *= back
    seen = blocks.T.ravel()
    emitted = [np.bincount(seen, forward[:, :, i].ravel(), CLASSES + 1)[:CLASSES] for i in range(k)]
    return np.concatenate([forward[0].sum(0), (moves * states.move).ravel(), np.concatenate(emitted)])


def _updated(counts: np.ndarray, k: int, prior: np.ndarray) -> States:
    start, move, emit = np.split(counts, [k, k + k * k])
    start, move, emit = start + 1, move.reshape(k, k) + 1, emit.reshape(k, CLASSES) + prior * 100
    return States(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def _blocks(sequences: list[np.ndarray]) -> np.ndarray:
    joined = [np.pad(s, (0, -len(s) % BLOCK), constant_values=CLASSES) for s in sequences]
    return np.concatenate(joined).reshape(-1, BLOCK)


def forward_scores(states: States, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each sequence's probability, by the scaled forward recursion."""
    emit = states.padded()
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    lengths = np.array([len(sequences[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    seen = np.concatenate([sequences[i] for i in order])
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    at, total = np.broadcast_to(states.start, (len(order), len(states.start))), np.zeros(len(order))
    for t, n in enumerate(running):
        at = (at[:n] @ states.move if t else at[:n]) * emit[seen[starts[:n] + t]]
        scale = at.sum(1)
        total[:n] += np.log(scale)
        at = at / scale[:, None]
    out = np.empty(len(order))
    out[order] = total
    return out


def _counted(training: DataFrame) -> DataFrame:
    """``(token, n)``: how often each hashed word, and the end, occurs in the training texts."""

    def count(batches):
        for batch in batches:
            for chunk in in_chunks(((t, len(t)) for t in (x.as_py() or b"" for x in batch.column(0))), 1 << 24):
                tokens, n = np.unique(np.concatenate([token_hashes(t) for t, _ in chunk]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], names=["token", "n"])

    texts = training.select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens in order of their hash, and their counts; ``FREQUENT`` at most."""
    size = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["size"]
    found = [] if least is None else counts.where(size >= least).collect()
    table = np.array([(r.token, r.n) for r in found], np.int64).reshape(-1, 2)
    tokens = table[:, 0].copy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], table[order, 1]


def score_texts(
    docs: DataFrame, held_out: str, states: int = 8, passes: int = 4, first_docs: int = 1_000, seed: int = 42
) -> DataFrame:
    """Train on the rows where column ``held_out`` is false and score all.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``.  Tokens are the lower-cased words of the text and an end.
    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single smoothed word counts.  Null and empty texts are an end alone.
    Without training rows both scores treat all words as unseen.  Repeated rows
    are scored each.

    The first parameters come from about ``first_docs`` texts, then ``passes`` passes
    over all training texts set them.
    """
    spark = docs.sparkSession
    folder = RunFolder(spark, "markov")
    texts = docs.select("doc_id", F.col(held_out).alias("held_out"), F.col("text").cast("binary"))
    counts = folder.store(_counted(texts.where(~F.col("held_out"))))
    by_class = counts.groupBy(F.col("token").bitwiseAND(F.lit(CLASSES - 1)).alias("class")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")
    )
    known, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_class.collect():
        known[row["class"]], words[row["class"]] = row["n"], row["words"]
    total, vocabulary = int(known.sum()), int(words.sum())
    mass = known + _UNSEEN * (words + 1)
    prior = mass / mass.sum()
    frequent = spark.sparkContext.broadcast(_frequent(counts))
    class_mass = np.log10(mass)

    def encode(batches):
        tokens, n = frequent.value
        logs = np.log10(n + _UNSEEN)
        for batch in batches:
            rows = []
            for text in batch.column(3):
                hashes = token_hashes(text.as_py())
                classes = (hashes & np.uint64(CLASSES - 1)).astype(np.uint16)
                at = np.minimum(np.searchsorted(tokens, hashes), max(len(tokens) - 1, 0))
                found = tokens[at] == hashes if len(tokens) else np.zeros(len(hashes), bool)
                rows.append(
                    (
                        len(hashes),
                        int(found.sum()),
                        float(logs[at[found]].sum()),
                        float(class_mass[classes].sum()),
                        classes.tobytes(),
                        hashes[~found].tobytes(),
                    )
                )
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.binary())
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=names)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "log_counts", "log_classes", "classes", "rare"]
    encoded = folder.store(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
            encode,
            "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_frequent bigint, log_counts double, "
            "log_classes double, classes binary, rare binary",
        )
    )
    model = spark.sparkContext.broadcast(_train(encoded, prior, states, passes, first_docs, seed))

    def rare_tokens(batches):
        for batch in batches:
            data = [np.frombuffer(x.as_py(), np.int64) for x in batch.column(1)]
            rows = np.repeat(batch.column(0).to_numpy(), [len(x) for x in data])
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate(data))], names=["row", "token"])

    rare = (
        encoded.where(F.length("rare") > 0)
        .select("row", "rare")
        .mapInArrow(rare_tokens, "row bigint, token bigint")
        .join(counts, "token", "left")
        .groupBy("row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + _UNSEEN)).alias("log_rare"))
    )

    def forward(batches):
        for batch in batches:
            rows = ((np.frombuffer(x.as_py(), np.uint16), len(x.as_py())) for x in batch.column(7))
            scores = [forward_scores(model.value, [s for s, _ in chunk]) for chunk in in_chunks(rows, 1 << 24)]
            log_states = pa.array(np.concatenate(scores) / np.log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], log_states], names=[*names[:7], "log_states"])

    scored = encoded.select(*names[:8]).mapInArrow(
        forward,
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_frequent bigint, log_counts double, "
        "log_classes double, log_states double",
    )
    per_token = float(np.log10(total + _UNSEEN * (vocabulary + 1)))
    counted = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.lit(per_token)).alias("base_score"),
        (counted - F.col("log_classes") + F.col("log_states")).alias("score"),
    )


def _train(encoded: DataFrame, prior: np.ndarray, k: int, passes: int, first_docs: int, seed: int) -> States:
    """Baum-Welch over all training rows, from parameters fitted to a few of them."""
    spark = encoded.sparkSession
    training = encoded.where(~F.col("held_out")).select("row", "classes")
    one_in = max(1, training.count() // first_docs)
    chosen = F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(one_in)) == 0
    first = training.where(chosen).select("row", F.substring("classes", 1, 8 * BLOCK))
    rng = np.random.default_rng(seed)
    move = np.full((k, k), 0.1 / k) + 0.9 * np.eye(k)
    emit = prior * rng.gamma(4.0, 0.25, (k, CLASSES))
    now = States(np.full(k, 1 / k), move, emit / emit.sum(1, keepdims=True))
    few = [np.frombuffer(r[1], np.uint16) for r in sorted(first.collect())]
    for _ in range(20 if few else 0):
        now = _updated(expected_counts(now, _blocks(few)), k, prior)

    for _ in range(passes if few else 0):
        sent = spark.sparkContext.broadcast(now)

        def expect(batches, sent=sent):
            total = np.zeros(k + k * k + k * CLASSES)
            for batch in batches:
                rows = (np.frombuffer(x.as_py(), np.uint16) for x in batch.column(0))
                for chunk in in_chunks(((s, len(s)) for s in rows), 1 << 18):
                    total += expected_counts(sent.value, _blocks([s for s, _ in chunk]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "n"])

        added = training.select("classes").mapInArrow(expect, "at bigint, n double").groupBy("at").agg(F.sum("n"))
        counts = np.zeros(k + k * k + k * CLASSES)
        for at, n in added.toPandas().itertuples(index=False):
            counts[at] = n
        now = _updated(counts, k, prior)
    return now
